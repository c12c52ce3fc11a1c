"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveylens.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>, rank string"


def every_pair(rows, is_anchor, n_positives=5, n_negatives=5):
    """(anchor, positive, rank, negative, positive score, negative score), found by sorting all scores."""
    good = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])]
    width, out = max((len(r[2]) for r in good), default=0), []
    vectors = {r[0]: np.array(r[2] + [0] * (width - len(r[2]))) for r in good}
    for anchor in (r for r in good if is_anchor(r[0])):
        scored = sorted((-int(vectors[anchor[0]] @ vectors[r[0]]), r[0], r[1]) for r in good if r[0] != anchor[0])
        for minus, positive, _ in [s for s in scored if s[2] == anchor[1]][:n_positives]:
            near = [s for s in scored if s[2] != anchor[1] and 80 * -minus <= 100 * -s[0] <= 100 * -minus]
            out += [(anchor[0], positive, k, s[1], -minus, -s[0]) for k, s in enumerate(near[:n_negatives], 1)]
    return sorted(out)


def mined(spark, rows, each):
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % each == 0)
    return sorted(tuple(r) for r in found.collect())


def vectors(seed, n, width, spread):
    """Clusters of vectors with equal ones among them."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(0, 50, (12, width))
    return np.floor(centres[rnd.integers(0, 12, n)] + rnd.normal(0, 1, (n, width)) * spread).tolist()


@pytest.mark.parametrize("width, spread", [(40, 25), (40, 0), (3, 60), (64, 400)])
def test_equals_every_pair(spark, width, spread):
    rows = [(i, i * 7 % 4, v, "clash") for i, v in enumerate(vectors(width, 400, width, spread))]
    want = every_pair(rows, lambda i: i % 20 == 0)
    assert want and mined(spark, rows, 20) == want


def test_odd_rows(spark):
    rows = [(i, i % 2, v, None) for i, v in enumerate(vectors(1, 60, 5, 9))]
    rows += [(100, None, [1.0] * 5, None), (110, 1, None, None), (120, 1, [1.0, None], None), (None, 1, [1.0], None),
             (130, 0, [float("nan")] * 5, None), (140, 0, [float("inf")] * 5, None), (150, 1, [9.0], None), (160, 0, [], None)]
    assert mined(spark, rows, 10) == every_pair(rows, lambda i: i % 10 == 0)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0], None)], [(0, 1, [], None), (10, 2, [], None)]])
def test_too_few_rows(spark, rows):
    assert mined(spark, rows, 10) == []


def test_pruned_scores_equal_products():
    rnd = np.random.default_rng(3)
    rows, anchors = np.floor(rnd.normal(0, 90, (3000, 70))), np.floor(rnd.normal(0, 90, (150, 70)))
    rows[::9] *= 3
    products = anchors @ rows.T
    for share in (0.0, 0.5, 0.9, 0.999):
        least = np.quantile(products, share, axis=1)
        found = {i: dict(zip(at.tolist(), score.tolist())) for i, at, score in hard_negatives.scores_above(anchors, least, rows)}
        assert found == {i: {int(j): products[i, j] for j in np.flatnonzero(products[i] >= least[i])} for i in range(150)}
