"""URL allow and block rules, matched by a sorted sweep over reversed hosts.

A host written from its last label to its first (``org.example.www.``) sorts directly after its
parent domains, so the hosts that a rule covers form one interval of the sorted order. Sorted
hosts are swept once, next to the sorted rules, with a stack of the rule hosts whose interval is
open. Only the rules on the stack are then tried on the paths of that host.
"""

import string
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.blocks import bounded_blocks

RULES_PER_BLOCK = 200_000


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


class RuleSweep:
    """Rules sorted by reversed host; per host, its rule paths and their distinct lengths."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        by_host: dict[str, dict[str, tuple[str, str]]] = defaultdict(dict)
        for host, path, verdict in sorted(rules):
            by_host[reversed_host(host)].setdefault(path, (host + path, verdict))
        self.hosts = sorted((key, paths, sorted({len(p) for p in paths}, reverse=True))
                            for key, paths in by_host.items())

    def active(self, keys: list[str]) -> Iterator[list]:
        """For each of the sorted ``keys``, the open rule hosts, outermost first."""
        stack, following = [], 0
        for key in keys:
            while following < len(self.hosts) and self.hosts[following][0] <= key:
                while stack and not self.hosts[following][0].startswith(stack[-1][0]):
                    stack.pop()
                stack.append(self.hosts[following])
                following += 1
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            yield stack

    def judge(self, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        """The winning (rule, verdict) of each row, or nulls."""
        rows_of: dict[str, list[int]] = defaultdict(list)
        for row, host in enumerate(hosts):
            rows_of[reversed_host(host)].append(row)
        found: list[tuple] = [(None, None)] * len(hosts)
        keys, paths = sorted(rows_of), paths.tolist()
        for key, stack in zip(keys, self.active(keys)):
            for row in rows_of[key] if stack else ():
                found[row] = next((at[paths[row][:n]] for _, at, lengths in reversed(stack) for n in lengths
                                   if paths[row][:n] in at), (None, None))
        return pd.DataFrame(found, columns=["rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               rules_per_block: int = RULES_PER_BLOCK) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all subdomains when
    the path starts with the rule's path; the longest host wins, then the longest path, and among
    equal rules the first verdict by name. A row that no rule fits, such as one without a URL,
    has a null rule and the ``default`` verdict. Rules with a null field are ignored. Columns of
    ``pages`` that have one of the four names are replaced. More rules than fit in one block are
    tried block by block.
    """
    complete = rules.select("host", "path", "verdict").na.drop()
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)),
                                "rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")})
    rule_host = F.length(F.regexp_extract("rule", "^[^/]*", 0))
    for block in bounded_blocks(complete, F.lit(1), rules_per_block):
        sweep = pages.sparkSession.sparkContext.broadcast(RuleSweep([tuple(r) for r in block]))

        @F.pandas_udf("rule string, verdict string")
        def best(host: pd.Series, path: pd.Series) -> pd.DataFrame:
            return sweep.value.judge(host, path)

        new = F.col("_best")
        new_host = F.length(F.regexp_extract(new["rule"], "^[^/]*", 0))
        better = new["rule"].isNotNull() & (
            F.col("rule").isNull() | (new_host > rule_host)
            | ((new_host == rule_host) & (F.length(new["rule"]) > F.length("rule")))
            | ((new["rule"] == F.col("rule")) & (new["verdict"] < F.col("verdict"))))
        judged = (judged.withColumn("_best", best("host", "path"))
                  .withColumns({"rule": F.when(better, new["rule"]).otherwise(F.col("rule")),
                                "verdict": F.when(better, new["verdict"]).otherwise(F.col("verdict"))})
                  .drop("_best"))
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
