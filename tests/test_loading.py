"""Loading for an analysis: CSV fields, changed types, features apart from the label. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from surveylens.operators import clean, features
from surveylens.sources.survey import parse_csv_lines

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("delay", T.DoubleType()), T.StructField("text", T.StringType())])


@pytest.mark.parametrize("line, record", [
    ("1,2.5,a", (1, 2.5, "a")), ("-1,+.5, b ", (-1, 0.5, " b ")), (",,", (None, None, None)), ('1,2,""', (1, 2.0, "")),
    ('"","",x', (None, None, "x")), ('1,2.,"a,""b"""', (1, 2.0, 'a,"b"')), ("5d,1,a", None), ("1,5d,a", None), ("1,1e3,a", None),
    ("1,NaN,a", None), ("1,Infinity,a", None), ("1,0x1p3,a", None), ("1.0,1,a", None), ("99999999999,1,a", None), (" 1,1,a", None),
    ("1,2", None), ("1,2,a,b", None), ("n/a,1,a", None)])
def test_csv_fields(spark, line, record):
    lines = spark.createDataFrame([(1, "id,delay,text"), (2, line)], "line_number int, line string")
    assert [r["record"] for r in parse_csv_lines(lines, SCHEMA).collect()] == [record]


def test_changed_types(spark):
    df = spark.createDataFrame([(1.9, 4), (-1.9, None), (float("nan"), 0), (3e9, 1), (None, 2)], "x double, y int")
    got = clean.cast_columns(df, {"y": "string", "x": "int"})
    assert got.columns == ["x", "y"]
    assert [tuple(r) for r in got.collect()] == [(1, "4"), (-1, None), (None, "0"), (None, "1"), (None, "2")]
    with pytest.raises(ValueError):
        clean.drop_columns(df, ["z"])


def test_features_and_label_come_back_together(spark):
    rows = [(1, "a", "no"), (1, "a", "no"), (2, None, "yes"), (3, "b", "no"), (4, "b", None), (5, "c", "Yes")]
    df = spark.createDataFrame(rows, "row_index int, x string, y string")
    answers, labels = features.split_features_label(df, "row_index", ["x"], "y")
    assert answers.columns == ["row_index", "x"] and labels.columns == ["row_index", "y_index"]
    codes = {"no": 0, "Yes": 1, "yes": 2, None: None}
    back = sorted(tuple(r) for r in answers.join(labels, "row_index").collect())
    assert back == [(i, x, codes[y]) for i, x, y in rows]


def test_a_csv_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("1,2,a", 2), ("broken", 3)], "line string, line_number int")
    whole = parse_csv_lines(lines, SCHEMA).where("record is not null").select("record.*")
    plan = whole._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") + plan.count("csvtostructs(") == 1
    assert [tuple(r) for r in whole.collect()] == [(1, 2.0, "a")]
