"""White-space tokenising and number rules against plain Python on many generated strings."""

import math
import random

from pyspark.sql import functions as F

from tidemark.functions.text import finite_number, space_tokens, strip_ws, ws_tokens

ALPHABET = ["a", "b", "7", ".", "-", " ", " ", "\t", "\n", "\r", "e", "+"]


def generated(count, seed):
    rng = random.Random(seed)
    return [("".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 12))),) for _ in range(count)]


def test_tokens_match_python_split(spark):
    rows = generated(400, 3)
    df = spark.createDataFrame(rows, "s string")
    got = df.select("s", ws_tokens(F.col("s")).alias("t"), strip_ws(F.col("s")).alias("stripped"),
                    space_tokens(F.col("s")).alias("u")).collect()
    for r in got:
        assert list(r.t) == r.s.split()
        assert r.stripped == r.s.strip(" \t\n\r\f\v")
        assert list(r.u) == r.s.strip(" \t\n\r\f\v").split(" ")


def python_number(text):
    """Finite decimal numbers only: digits with an optional fraction, sign and exponent."""
    body = text[1:] if text[:1] in "+-" else text
    mantissa, _, exponent = body.partition("e") if "e" in body else body.partition("E")
    if exponent or body.endswith(("e", "E")):
        if not exponent.lstrip("+-").isdigit() or exponent.count("+") + exponent.count("-") > 1 \
                or (exponent[:1] not in "+-" and not exponent[:1].isdigit()):
            return None
    whole, dot, frac = mantissa.partition(".")
    if not (whole.isdigit() or (whole == "" and frac.isdigit())) or (frac and not frac.isdigit()):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def test_number_rule_matches_python(spark):
    rows = generated(600, 5) + [(t,) for t in ["3", "2.5", "-1.0", "+.5", "5.", "1e3", "1E-2", "NaN", "inf",
                                              "two", "", "1e", "1e+", ".", "-", "1e400", "3d", "0x10"]]
    got = spark.createDataFrame(rows, "s string").select("s", finite_number(F.col("s")).alias("v")).collect()
    for r in got:
        assert r.v == python_number(r.s), r.s
