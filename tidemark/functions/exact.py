"""Exact sums of decimal numbers of any size and scale.

One decimal type can't hold both very large and very fine amounts. So a number is kept as two: its ``whole`` part and the ``rest``
behind the decimal point, both with its sign. Each is summed on its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 28
WHOLE, REST = "decimal(38,0)", f"decimal({DECIMALS},{DECIMALS})"
# A sum of rests: room for a billion of them.
REST_SUM = f"decimal(37,{DECIMALS})"


def exact_number(text: Column) -> Column:
    """A written number as ``whole`` and ``rest``; null if it has over 38 digits before or 28 behind the point."""
    return exact_parts(plain_number(text))


def plain_number(text: Column) -> Column:
    """A written number without an exponent; null if it has one and no decimal type holds it."""
    # Numbers with an exponent come from doubles, whose 17 digits one of three types holds, unless they are tiny.
    value = text.try_cast("double")
    fits = F.coalesce(*[F.when(F.abs(value) < limit, text.try_cast(kind).cast("string"))
                        for limit, kind in ((1e9, f"decimal(38,{DECIMALS})"), (1e23, "decimal(38,14)"), (1e38, WHOLE))])
    return F.when(~text.contains("E"), text).when(fits.cast("double") == value, fits)


def exact_parts(plain: Column) -> Column:
    """A number written without an exponent as ``whole`` and ``rest``."""
    digits = F.rtrim(F.when(plain.contains("."), F.substring_index(plain, ".", -1)).otherwise(""), F.lit("0"))
    rest = F.concat(F.when(plain.startswith("-"), "-0.").otherwise("0."), digits).try_cast(REST)
    whole = F.substring_index(plain, ".", 1).try_cast(WHOLE)
    return F.when(whole.isNotNull() & (F.length(digits) <= DECIMALS), F.struct(whole.alias("whole"), rest.alias("rest")))


def carried(whole: Column, rest: Column) -> tuple[Column, Column]:
    """The same number with a rest of at least 0 and below 1, so that equal numbers have equal parts."""
    return F.try_add(whole, F.floor(rest).cast(WHOLE)), F.pmod(rest, F.lit(1))


def as_double(whole: Column, rest: Column) -> Column:
    """The nearest double or one beside it. It is 0 only if the number is, and its sign is the number's."""
    whole, rest = carried(whole, rest)
    opposed = (whole < 0) & (rest > 0)  # then -1 and 0.9 become 0 and -0.1
    return F.when(opposed, (whole + 1).cast("double") + (rest - 1).cast("double")).otherwise(whole.cast("double") + rest.cast("double"))


def minus(a: Column, b: Column) -> Column:
    """The difference of two exact numbers; null if either is or if it is too large."""
    whole = F.try_subtract(a["whole"], b["whole"])
    return F.when(whole.isNotNull(), F.struct(whole.alias("whole"), (a["rest"] - b["rest"]).cast(REST_SUM).alias("rest")))
