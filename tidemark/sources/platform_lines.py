"""Coding-platform event lines: routing to topics and typed records by token position.

The same functions serve a batch table and a streaming DataFrame: they are projections and
filters over a text column and a line id, with no state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import evaluate_once, finite_number, space_tokens, strip_ws, token, whole_number

TOPICS = ("problem", "competition", "solution")
# A line reading exactly this after stripping is an end marker: it is neither routed nor counted.
END_MARKER = "EOF"
# Token count of each fixed-width record kind.
PROBLEM_TOKENS = 9
COMPETITION_TOKENS = 11
SOLUTION_MIN_TOKENS = 3

RECORD_COLUMNS = ["line_id", "kind", "user_id", "competition_id", "category", "difficulty", "status",
                  "language", "runtime", "time_taken", "upvotes"]


def topics_of(message: Column) -> Column:
    """Topics a message is published to: its kind's topic (by prefix) and always 'solution'."""
    return (F.when(message.startswith("problem"), F.array(F.lit("problem"), F.lit("solution")))
            .when(message.startswith("competition"), F.array(F.lit("competition"), F.lit("solution")))
            .otherwise(F.array(F.lit("solution"))))


def route_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row per (line, topic): ``line_id, topic, message``; end markers are dropped."""
    message = strip_ws(F.col(text_col))
    staged = lines.select("line_id", message.alias("message")).where(F.col("message") != END_MARKER)
    return staged.select("line_id", F.explode(topics_of(F.col("message"))).alias("topic"), "message")


def _tokenised(lines: DataFrame, text_col: str, carried: Sequence[str] = ()) -> DataFrame:
    staged = evaluate_once(lines.select("line_id", *carried, F.col(text_col).alias("_raw")),
                           space_tokens(F.col("_raw")).alias("_t"))
    return staged.select("line_id", *carried, "_raw", "_t", F.get("_t", 0).alias("kind"), F.size("_t").alias("_n"))


def _reason() -> Column:
    kind, n, t = F.col("kind"), F.col("_n"), F.col("_t")
    count_ok = (F.when(kind == "problem", n == PROBLEM_TOKENS)
                .when(kind == "competition", n == COMPETITION_TOKENS)
                .otherwise(n >= SOLUTION_MIN_TOKENS))
    empty = F.exists(t, lambda x: x == "")
    bad_upvotes = (kind == "solution") & whole_number(F.element_at(t, -1)).isNull()
    return (F.when(~count_ok, "token_count")
            .when(empty, "empty_token")
            .when(bad_upvotes, "upvotes"))


def _field(kind: str, index: int) -> Column:
    return F.when(F.col("kind") == kind, token(F.col("_t"), index))


def parse_platform_records(lines: DataFrame, text_col: str = "line", more: Sequence[str] = ()) -> DataFrame:
    """Typed problem, competition and solution records; other kinds are ignored.

    ``more`` names further columns: ``problem_id`` (null for solutions of three tokens, which have none), ``message``
    (the stripped line), or columns of ``lines`` to carry along.
    """
    carried = [c for c in more if c not in ("problem_id", "message")]
    t = _tokenised(lines, text_col, carried).where(F.col("kind").isin(*TOPICS))
    p, c = "problem", "competition"
    problem_id = F.coalesce(_field(p, 2), _field(c, 3),
                            F.when(F.col("_n") > SOLUTION_MIN_TOKENS, _field("solution", 2)))
    further = {"problem_id": problem_id, "message": strip_ws(F.col("_raw"))}
    return (t.where(_reason().isNull())
            .select("line_id", "kind", *[further.get(name, F.col(name)).alias(name) for name in more],
                    F.coalesce(_field(p, 1), _field(c, 2), _field("solution", 1)).alias("user_id"),
                    _field(c, 1).alias("competition_id"),
                    F.coalesce(_field(p, 3), _field(c, 4)).alias("category"),
                    F.coalesce(_field(p, 4), _field(c, 5)).alias("difficulty"),
                    F.coalesce(_field(p, 6), _field(c, 7)).alias("status"),
                    F.coalesce(_field(p, 7), _field(c, 8)).alias("language"),
                    finite_number(F.coalesce(_field(p, 8), _field(c, 9))).alias("runtime"),
                    finite_number(_field(c, 10)).alias("time_taken"),
                    F.when(F.col("kind") == "solution", whole_number(F.element_at("_t", -1))).alias("upvotes")))


def platform_line_rejects(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Problem, competition and solution lines that cannot be parsed, with the first reason."""
    t = _tokenised(lines, text_col).where(F.col("kind").isin(*TOPICS))
    return (t.select("line_id", F.col("_raw").alias("line"), "kind", _reason().alias("reason"))
            .where(F.col("reason").isNotNull()))
