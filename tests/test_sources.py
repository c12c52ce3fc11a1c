"""Split files are read by their declared schema and rejected when they do not match it."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from surveylens.sources.survey import SPLIT_SCHEMA, ingest_splits, read_split, table_path


def _write(df, folder, name):
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return path


def test_missing_and_mistyped_columns_fail(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="run-")
    good = spark.read.parquet(table_path(small_dir, "survey_train"))
    missing = _write(good.drop("cabin_class"), scratch, "missing.parquet")
    retyped = _write(good.withColumn("age", F.col("age").cast("string")), scratch, "retyped.parquet")
    with pytest.raises(ValueError, match="missing column cabin_class"):
        read_split(spark, missing)
    with pytest.raises(ValueError, match="column age is string"):
        read_split(spark, retyped)


def test_ingest_twice_gives_the_same_table(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="run-")
    paths = {"train": table_path(small_dir, "survey_train"), "val": table_path(small_dir, "survey_val")}
    out = os.path.join(scratch, "survey")
    first = ingest_splits(spark, paths, out).count()
    second = ingest_splits(spark, paths, out)
    n_train = spark.read.parquet(paths["train"]).count()
    n_val = spark.read.parquet(paths["val"]).count()
    assert first == second.count() == n_train + n_val
    assert second.columns == [*SPLIT_SCHEMA.fieldNames(), "split"]
    assert second.where(F.isnan("arrival_delay_in_minutes")).count() == 0
