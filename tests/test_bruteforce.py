"""Measures checked against direct computations on small generated tables with NULLs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from surveylens.functions import columns
from surveylens.operators import association, clean, profile


def _rows(seed: int, n: int = 60):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        a = rng.choice([0, 1, 2, 3, 3, None])
        b = rng.choice([1, 1, 2, 5, None])
        c = rng.choice([0, 2, 4])
        out.append((i, a, b, c))
    return out


def _pairs_complete(rows, i, j):
    return [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]


def _avg_ranks(xs):
    order = sorted(range(len(xs)), key=lambda k: xs[k])
    ranks = [0.0] * len(xs)
    k = 0
    while k < len(order):
        m = k
        while m + 1 < len(order) and xs[order[m + 1]] == xs[order[k]]:
            m += 1
        for q in range(k, m + 1):
            ranks[order[q]] = (k + m) / 2 + 1
        k = m + 1
    return ranks


def _pearson(xs, ys):
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    return sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None


def _tau_b(pairs):
    n = len(pairs)
    s = 0
    for i in range(n):
        for j in range(i + 1, n):
            dx = pairs[i][0] - pairs[j][0]
            dy = pairs[i][1] - pairs[j][1]
            s += (dx * dy > 0) - (dx * dy < 0)
    n0 = n * (n - 1) / 2

    def ties(vals):
        counts = {}
        for v in vals:
            counts[v] = counts.get(v, 0) + 1
        return sum(t * (t - 1) / 2 for t in counts.values())

    n1 = ties([p[0] for p in pairs])
    n2 = ties([p[1] for p in pairs])
    den = (n0 - n1) * (n0 - n2)
    return s / math.sqrt(den) if den > 0 else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_correlations(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id int, a int, b int, c int")
    sp = {(r.col_a, r.col_b): r for r in association.spearman_matrix(df, ["a", "b", "c"]).collect()}
    kd = {(r.col_a, r.col_b): r for r in association.kendall_matrix(df, ["a", "b", "c"]).collect()}
    idx = {"a": 1, "b": 2, "c": 3}
    for x in "abc":
        for y in "abc":
            pairs = _pairs_complete(rows, idx[x], idx[y])
            rho = _pearson(_avg_ranks([p[0] for p in pairs]), _avg_ranks([p[1] for p in pairs]))
            tau = _tau_b(pairs)
            assert sp[(x, y)].rows == len(pairs) and kd[(x, y)].rows == len(pairs)
            for got, want in [(sp[(x, y)].rho, rho), (kd[(x, y)].tau_b, tau)]:
                assert (got is None and want is None) or math.isclose(got, want, abs_tol=1e-9)


def test_results_do_not_depend_on_partitioning(spark):
    rows = _rows(5, 200)
    df = spark.createDataFrame(rows, "id int, a int, b int, c int")
    one = sorted(association.kendall_matrix(df.coalesce(1), ["a", "b"]).collect())
    many = sorted(association.kendall_matrix(df.repartition(7), ["a", "b"]).collect())
    assert one == many
    h1 = sorted(profile.histogram(df.coalesce(1), ["a", "c"], bins=5).collect())
    h2 = sorted(profile.histogram(df.repartition(5), ["a", "c"], bins=5).collect())
    assert h1 == h2


def test_histogram_rows_sum_to_non_null_count(spark):
    rows = _rows(9, 100)
    df = spark.createDataFrame(rows, "id int, a int, b int, c int")
    h = {r.column_name: r.total for r in profile.histogram(df, ["a", "b"], bins=20)
         .groupBy("column_name").agg({"rows": "sum"}).withColumnRenamed("sum(rows)", "total")
         .collect()}
    assert h["a"] == sum(1 for r in rows if r[1] is not None)
    assert h["b"] == sum(1 for r in rows if r[2] is not None)


def test_constant_column_histogram_is_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    rows = profile.histogram(df, ["x"], bins=4).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5 and sum(r.rows for r in rows) == 2


def test_sample_is_keyed_and_stable(spark):
    df = spark.createDataFrame([(i % 500, i) for i in range(2000)], "k long, v long")
    a = sorted(r.k for r in clean.sample_rows(df.repartition(3), "k", 0.1, 42).collect())
    b = sorted(r.k for r in clean.sample_rows(df.coalesce(1), "k", 0.1, 42).collect())
    c = sorted(r.k for r in clean.sample_rows(df, "k", 0.1, 43).collect())
    assert a == b and a != c
    kept = set(a)
    # Repeated keys are kept together.
    assert len(a) == 4 * len(kept)
    assert abs(len(kept) - 50) <= 4 * math.sqrt(0.09 * 500)


def test_entropy_of_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x")], "a string, b string")
    got = {r.column_name: r for r in profile.column_entropy(df, ["a", "b"]).collect()}
    assert got["a"].entropy is None and got["a"].levels == 0
    assert got["b"].entropy == 0.0 and got["b"].max_entropy == 0.0


def test_pairs_are_counted_without_repeating_rows(spark, monkeypatch):
    monkeypatch.setattr(columns, "COUNTED_ROWS", 100)
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", None]), rng.choice([1, 2, 3, None]), i % 401, rng.choice([True, False, None])) for i in range(900)]
    df, names = spark.createDataFrame(rows, "a string, b int, c int, m boolean"), ["a", "b", "c"]
    pairs = [("a", "b"), ("a", "c"), ("b", "b")]
    want = {}
    for row in rows:
        for p, (x, y) in enumerate(pairs):
            v0, v1 = row[names.index(x)], row[names.index(y)]
            if v0 is not None and v1 is not None:
                n, k = want.get((p, str(v0), str(v1)), (0, 0))
                want[p, str(v0), str(v1)] = n + 1, k + (row[3] is True)
    counted = columns.count_pairs(df, names, pairs, "string", F.col("m"))
    assert {(r["__p"], r["v0"], r["v1"]): (r["rows"], r["marked"]) for r in counted.collect()} == want
