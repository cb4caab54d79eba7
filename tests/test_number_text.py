"""Number-to-text rules against Python's own shortest and rounded forms."""

import numpy as np
from pyspark.sql import functions as F

from tablesight.functions.text import display_number, shortest_double_text


def shortest(v: float) -> str:
    s = np.format_float_positional(v, unique=True, trim="0")
    return s if "." in s else s + ".0"


def test_shortest_double_text_matches_shortest_repr(spark):
    rng = np.random.default_rng(11)
    vals = list(rng.normal(size=5000) * 10.0 ** rng.integers(-8, 19, size=5000))
    vals += list(np.round(rng.uniform(-1e4, 1e4, 2000), 2))
    vals += [2.82879384806159e17, 1e7, 1e-5, 0.1 + 0.2, 123456789012.5, -0.0, 1e16, 9007199254740993.0]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = [r[0] for r in df.select(shortest_double_text(F.col("v"))).collect()]
    bad = [(v, g) for v, g in zip(vals, got) if g != shortest(v)]
    assert not bad, bad[:5]


def test_display_number_half_even_from_binary(spark):
    vals = [1234.5, 0.125, 0.135, -1234.5, 2.675, 1e7, 0.005]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(display_number(F.col("v"))).collect()]
    # Python's format rounds the exact binary value half-even, as the rule asks.
    assert got == [f"{v:,.2f}" for v in vals] + [None, None]
