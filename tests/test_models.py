"""Classifiers beat the majority class, importances are a distribution, selection is consistent."""

from __future__ import annotations

import math

import pytest

from surveylens.functions.columns import spread
from surveylens.operators import features
from surveylens.plans import classifiers, profiling


@pytest.fixture(scope="module")
def majority(spark, small_dir):
    rows = profiling.class_distribution(spark, small_dir).where("is_majority").collect()
    return {r.split: r.share for r in rows}


def test_naive_bayes_beats_majority(spark, small_dir, majority):
    for r in classifiers.naive_bayes_job(spark, small_dir).collect():
        assert r.accuracy > majority[r.split]
        assert r.correct <= r.rows


def test_forest_beats_majority_and_is_reproducible(spark, small_dir, majority):
    first = {r.split: r.accuracy for r in classifiers.random_forest_job(spark, small_dir).collect()}
    second = {r.split: r.accuracy for r in classifiers.random_forest_job(spark, small_dir).collect()}
    assert first == second
    for split, acc in first.items():
        assert acc > majority[split]


def test_importances_form_a_ranked_distribution(spark, small_dir):
    rows = classifiers.feature_importance(spark, small_dir).orderBy("rank").collect()
    assert len(rows) == 22
    assert all(r.importance >= 0 for r in rows)
    assert math.isclose(sum(r.importance for r in rows), 1.0, abs_tol=1e-9)
    assert [r.rank for r in rows] == list(range(1, 23))
    pos = {r.feature: r.rank for r in rows}
    assert pos["online_boarding"] < pos["gate_location"]
    assert pos["online_boarding"] < pos["gender"]


def test_linear_svc_beats_majority(spark, small_dir, majority):
    for r in classifiers.linear_svc_job(spark, small_dir).collect():
        assert r.accuracy > majority[r.split]


def test_grid_search_chooses_the_best_mean_auc(spark, small_dir):
    rows = classifiers.svc_grid_search(spark, small_dir).collect()
    assert len(rows) == 4
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    assert chosen[0].mean_auc == max(r.mean_auc for r in rows)
    assert chosen[0].val_accuracy is not None
    assert all(r.val_accuracy is None for r in rows if not r.chosen)


def test_auc_is_between_half_and_one(spark, small_dir):
    for r in classifiers.roc_auc(spark, small_dir).collect():
        assert 0.5 < r.auc <= 1.0 and r.positives > 0 and r.negatives > 0


def test_partitions_of_a_fit_grow_with_the_rows(spark):
    assert spread(spark.range(100), 20_000_000).rdd.getNumPartitions() == 20
