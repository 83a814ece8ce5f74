"""Column expressions for raw text lines: stripping, tokenising and number tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
# 'NaN', 'inf', hexadecimal and Java's '3d' suffix are not numbers here. The patterns end with
# \z (end of text), since Java's $ would also accept a trailing line break.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number with an optional sign.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.btrim(col, F.lit(" \t\n\v\f\r"))


def ws_tokens(col: Column) -> Column:
    """Split on runs of white space, ignoring it at both ends; a blank line has no tokens."""
    stripped = strip_ws(col)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"\s+"))


def space_tokens(col: Column) -> Column:
    """Split stripped text on every single space, keeping empty tokens between double spaces."""
    return F.split(strip_ws(col), " ")


def finite_number(text: Column) -> Column:
    """The double value of ``text`` when it reads as a finite decimal number, else null."""
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_number(text: Column) -> Column:
    """The bigint value of ``text`` when it is a whole number that fits, else null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def token(tokens: Column, index: int) -> Column:
    """Token ``index`` (0-based), or null past the end."""
    return F.get(tokens, index)


def evaluate_once(df, *named: Column):
    """Add columns computed exactly once per row.

    Catalyst pushes filters below projections by substituting the projected expressions, so
    an expensive column (a tokenisation, a JSON parse) referenced by several later filters
    and projections would be recomputed for each reference. Computing it inside a one-row
    generator makes it an output of that generator, which later operators read instead of
    recomputing.
    """
    return df.select("*", F.inline(F.array(F.struct(*named))))
