"""Selected ranks against sorted values, on continuous, tied and extreme data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveylens.functions import ranks

PROBS = [0, 0.1, 0.25, 1 / 3, 0.5, 0.9, 1]


def samples():
    rnd = np.random.default_rng(4)
    n = 20_000
    return {
        "continuous": rnd.normal(0, 1, n), "one value": np.full(n, 7.0), "two values": rnd.integers(0, 2, n) * 1.0,
        "heavy tail": np.exp(rnd.normal(0, 40, n)), "half ties": np.where(rnd.random(n) < 0.5, 3.25, rnd.random(n) * 9),
        "extreme": np.array([-math.inf, -1.7e308, -5e-324, 0.0, 5e-324, 1.0, 1.7e308, math.inf]),
        "single": np.array([2.5]), "close": 1 + rnd.integers(0, 50, n) * 2.0 ** -52,
    }


@pytest.fixture(scope="module")
def rows(spark):
    out = [(k, float(x)) for k, v in samples().items() for x in v]
    out += [("continuous", None), ("single", float("nan")), ("missing", None), (None, 1.0), (None, 2.0)]
    return spark.createDataFrame(out, "name string, x double").repartition(5)


def test_ranks_equal_a_sort(spark, rows):
    got = {r["name"]: r for r in ranks.discrete_quantiles(rows, ["name"], "x", PROBS).collect()}
    want = {**samples(), None: np.array([1.0, 2.0])}
    assert set(got) == set(want)
    for name, values in want.items():
        ordered = np.sort(values)
        assert got[name]["n"] == len(values)
        assert got[name]["quantiles"] == [ordered[max(1, math.ceil(p * len(values))) - 1] for p in PROBS], name


def test_interpolation_equals_numpy(spark, rows):
    finite = {k: v for k, v in samples().items() if k != "extreme"}
    got = {r["name"]: r["quantiles"] for r in ranks.interpolated_quantiles(
        rows.where(F.col("name").isin(list(finite))), ["name"], "x", PROBS).collect()}
    for name, values in finite.items():
        assert np.allclose(got[name], np.quantile(values, PROBS), rtol=1e-12, atol=0), name


def test_weights_count_as_rows(spark):
    counts = spark.createDataFrame([(1.0, 3), (5.0, 1), (9.0, 96)], "x double, rows long")
    assert ranks.discrete_quantiles(counts, [], "x", [0.03, 0.04, 0.05], "rows").first()["quantiles"] == [1, 5, 9]


def test_columns_without_values(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "`a b` int, c double")
    row = ranks.column_quantiles(df, ["a b", "c"], [0.5, 1], interpolated=True).first()
    assert row["a b"] == [1.5, 2] and row["c"] == [None, None]
    assert ranks.column_quantiles(df.limit(0), ["c"], [0.5]).first()["c"] == [None]
