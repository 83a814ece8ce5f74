"""Bring a side table to every task in blocks of bounded size."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, functions as F


def bounded_blocks(table: DataFrame, weight: Column, limit: int) -> Iterator[list[Row]]:
    """Yield the distinct rows of ``table`` in lists that weigh about ``limit`` at most.

    The table is weighed first. One that fits comes as one list; a larger one is split by a
    hash of its rows, so a caller that handles one list at a time needs bounded memory.
    """
    rows = table.distinct()
    total = rows.agg(F.sum(weight)).first()[0] or 0
    count = max(1, math.ceil(total / limit))
    if count == 1:
        yield rows.collect()
        return
    for block in range(count):
        yield rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(count)) == block).collect()
