"""Correlations without a value, broken CSV lines, repeated edges and interrupted writes."""

from __future__ import annotations

import os
import tempfile

import pytest

from surveylens.operators import association, features
from surveylens.sources import storage
from surveylens.sources.survey import parse_csv_lines
from surveylens.streaming import feed

COLUMNS = ["a", "b", "same", "none"]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(i % 5, (i * i) % 7, 3, None, "xy"[i % 2]) for i in range(20)],
                                 "a int, b int, same int, none int, t string")


@pytest.mark.parametrize("matrix,value", [(association.pearson_matrix, "r"), (association.spearman_matrix, "rho"),
                                          (association.kendall_matrix, "tau_b")])
def test_constant_and_empty_columns_have_no_correlation(table, matrix, value):
    rows = {(r["col_a"], r["col_b"]): r for r in matrix(table, COLUMNS).collect()}
    assert len(rows) == 16
    for (a, b), r in rows.items():
        assert (r[value] is None) == bool({a, b} & {"same", "none"}), (a, b)
        assert r["rows"] == (0 if "none" in (a, b) else 20)


def test_correlation_ratio_keeps_pairs_without_rows(table):
    rows = {r["col_b"]: r for r in association.correlation_ratio_matrix(table, ["t"], ["a", "same", "none"]).collect()}
    assert rows["a"]["eta"] is not None
    assert rows["same"]["eta"] is None and rows["same"]["rows"] == 20
    assert rows["none"]["eta"] is None and rows["none"]["rows"] == 0


def test_equal_edges_fail_before_rows_are_returned(table):
    with pytest.raises(ValueError, match="repeated edges"):
        features.bin_equal_frequency(table, "same", ["low", "high"], "bin")


def test_broken_csv_lines_are_told_apart(spark):
    # Made-up lines: a header, a good one with quotes, one cut short, one with text for a number.
    answers = ",".join("3" * 14)
    good = f'7,70,Male,"Loyal, ""very""",41,Business travel, Eco,300,{answers},5,,satisfied'
    lines = [(1, "header"), (2, good), (3, good[:30]), (4, good.replace(",41,", ",n/a,"))]
    got = {r["line_number"]: r["record"] for r in parse_csv_lines(
        spark.createDataFrame(lines, "line_number long, line string")).collect()}
    assert set(got) == {2, 3, 4} and got[3] is None and got[4] is None
    assert got[2]["customer_type"] == 'Loyal, "very"' and got[2]["cabin_class"] == " Eco"
    assert got[2]["age"] == 41 and got[2]["arrival_delay_in_minutes"] is None


def test_a_failed_write_can_be_repeated(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    bad = spark.range(10).selectExpr("id", "assert_true(id < 5) AS fails")
    with pytest.raises(Exception):
        storage.replace(bad, bad.write, out)
    good = spark.range(3)
    storage.replace(good, good.write, out)
    assert spark.read.parquet(out).count() == 3


def test_a_feed_in_a_folder_is_read_by_any_path(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="run-")
    stored = spark.read.parquet(f"{small_dir}/survey_feed.parquet")
    stored.repartition(3).write.parquet(f"{scratch}/survey_feed.parquet")
    feed.deduplicate(spark, f"file://{scratch}/survey_feed.parquet", f"{scratch}/out", f"{scratch}/progress")
    assert spark.read.parquet(f"{scratch}/out").count() == stored.dropDuplicates(feed.RECORD_KEY).count()
