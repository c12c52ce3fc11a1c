"""Approximate jobs stay within their stated error, checked against exact DuckDB answers."""

from __future__ import annotations

import math

import pytest

from compare import duck
from surveylens.plans import preparation, profiling

NUMERICAL = ["age", "flight_distance", "departure_delay_in_minutes", "arrival_delay_in_minutes"]


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_approx_quantiles_rank_error(spark, folder):
    got = profiling.approx_quantiles(spark, folder).collect()
    assert len(got) == 4 * 9
    for c in NUMERICAL:
        vals = duck(folder, f"""
            SELECT v FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL
                                       ELSE CAST({c} AS DOUBLE) END AS v FROM survey_train
                           UNION ALL
                           SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL
                                       ELSE CAST({c} AS DOUBLE) END FROM survey_val)
            WHERE v IS NOT NULL""")["v"].tolist()
        n = len(vals)
        rows = sorted((r for r in got if r.column_name == c), key=lambda r: r.p)
        assert [r.value for r in rows] == sorted(r.value for r in rows)
        for r in rows:
            target = math.ceil(r.p * n)
            below = sum(1 for v in vals if v < r.value)
            at_or_below = sum(1 for v in vals if v <= r.value)
            assert r.value in vals
            assert below <= target - 1 + 0.01 * n and at_or_below >= target - 0.01 * n


def test_approx_distinct_within_ten_percent(spark, folder):
    got = {r.column_name: r.distinct_estimate
           for r in profiling.approx_distinct_levels(spark, folder).collect()}
    assert len(got) == 29
    for c, est in got.items():
        exact = int(duck(folder, f'SELECT count(DISTINCT "{c}") AS n FROM survey_feed')["n"][0])
        if exact == 0:
            assert est == 0
        else:
            assert abs(est - exact) <= 0.1 * exact, (c, est, exact)


def test_sample_size_and_keys(spark, folder):
    got = preparation.sample_rows(spark, folder)
    kept = {r.row_index for r in got.select("row_index").distinct().collect()}
    d = int(duck(folder, "SELECT count(DISTINCT row_index) AS n FROM survey_train")["n"][0])
    assert abs(len(kept) - 0.1 * d) <= 4 * math.sqrt(0.09 * d)
    # Every stored copy of a kept row_index is kept.
    copies = int(duck(folder, "SELECT count(*) AS n FROM survey_train WHERE row_index IN ("
                              + (",".join(str(k) for k in kept) or "NULL") + ")")["n"][0])
    assert got.count() == copies
