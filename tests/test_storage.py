"""Outputs are only replaced when this library wrote them."""

from __future__ import annotations

import os
import tempfile

import pytest

from surveylens.operators import rules
from surveylens.sources import storage


def test_refuses_to_replace_a_foreign_folder(spark):
    scratch = tempfile.mkdtemp(prefix="run-")
    foreign = os.path.join(scratch, "someone_elses")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as f:
        f.write("made by someone else for this test\n")
    df = spark.createDataFrame([(1, "a", "b", 0.5, 0.6, 1.2)],
                               "rank int, antecedents string, consequents string, support double, "
                               "confidence double, lift double")
    with pytest.raises(ValueError):
        rules.write_rules(df, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


def test_replaces_its_own_output(spark):
    scratch = tempfile.mkdtemp(prefix="run-")
    out = os.path.join(scratch, "rules")
    df = spark.createDataFrame([(1, "a", "b", 0.5, 0.6, 1.2)],
                               "rank int, antecedents string, consequents string, support double, "
                               "confidence double, lift double")
    rules.write_rules(df, out)
    rules.write_rules(df, out)
    assert storage.exists(spark, os.path.join(out, storage.MARKER))
    lines = [line for name in os.listdir(out) if name.endswith(".csv")
             for line in open(os.path.join(out, name))]
    assert lines[0].startswith("rank\tantecedents") and len(lines) == 2


def test_quarantine_splits_rows_without_loss(spark, odd_dir):
    from surveylens.operators import quality
    from surveylens.plans import tables
    scratch = tempfile.mkdtemp(prefix="run-")
    both = tables.both(spark, odd_dir)
    rules = quality.catalog_rules(tables.catalog(spark, odd_dir), columns=both.columns)
    bad, good = quality.quarantine(both, rules, os.path.join(scratch, "q"))
    b, g = spark.read.parquet(bad), spark.read.parquet(good)
    assert b.columns == ["split", "row_index", "id", "reasons"]
    assert g.columns == both.columns
    assert b.count() + g.count() == both.count()
    assert b.where("size(reasons) = 0").count() == 0
