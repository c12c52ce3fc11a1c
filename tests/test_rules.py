"""Rule generation, checked against known itemset counts and by brute force."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F

from surveylens.operators import rules

# Itemset counts of a published rule file (N = 103,904 passengers), with
# shortened item names; the rules predicting the label are known.
N = 103904
COUNTS = {
    ("class=eco",): 46745, ("label=unsatisfied",): 58879, ("label=satisfied",): 45025,
    ("travel=business",): 71655, ("type=loyal",): 84923, ("age=adult",): 90989,
    ("class=eco", "label=unsatisfied"): 38044, ("travel=business", "type=loyal"): 52838,
    ("age=adult", "travel=business"): 67405, ("age=adult", "type=loyal"): 73564,
    ("label=satisfied", "travel=business"): 41746, ("label=satisfied", "type=loyal"): 40533,
    ("age=adult", "label=satisfied"): 42750,
    ("label=satisfied", "travel=business", "type=loyal"): 37280,
    ("age=adult", "label=satisfied", "travel=business"): 40344,
    ("age=adult", "label=satisfied", "type=loyal"): 38605,
}


def itemsets(spark, counts, n):
    rows = [(sorted(k), len(k), v, v / n) for k, v in counts.items()]
    return spark.createDataFrame(rows, "items array<string>, size int, rows bigint, support double")


def test_known_rules(spark):
    found = rules.association_rules(itemsets(spark, COUNTS, N)).where(rules.has_item_of("label"))
    ranked = rules.rank_rules(found, F.array_join("antecedents", ", "),
                              F.array_join("consequents", ", ")).orderBy("rank").collect()
    assert len(ranked) == 13
    assert sum(1 for r in ranked if len(r.consequents) == 2) == 6
    first = ranked[0]
    assert first.antecedents == ["class=eco"] and first.consequents == ["label=unsatisfied"]
    for got, want in [(first.confidence, 0.813862), (first.lift, 1.436226),
                      (first.leverage, 0.111210), (first.conviction, 2.328024),
                      (first.zhangs_metric, 0.552124)]:
        assert math.isclose(got, want, abs_tol=1e-6)
    last = ranked[-1]
    assert last.antecedents == ["age=adult"]
    assert last.consequents == ["label=satisfied", "type=loyal"]
    assert math.isclose(last.confidence, 0.424282, abs_tol=1e-6)


def test_lift_exactly_one_is_kept_and_confidence_one_gives_infinite_conviction(spark):
    counts = {("a",): 50, ("b",): 50, ("a", "b"): 25, ("c",): 40, ("a", "c"): 40}
    got = {(tuple(r.antecedents), tuple(r.consequents)): r
           for r in rules.association_rules(itemsets(spark, counts, 100)).collect()}
    assert (("a",), ("b",)) in got and math.isclose(got[(("a",), ("b",))].lift, 1.0)
    assert got[(("c",), ("a",))].conviction == float("inf")


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(7)
    # Made-up transactions: one item per column, some columns missing.
    tx = []
    for _ in range(300):
        items = [f"c{j}={rng.choice('ab')}" for j in range(5) if rng.random() > 0.15]
        tx.append((sorted(items),))
    df = spark.createDataFrame(tx, "items array<string>")
    got = {tuple(r["items"]): r["rows"] for r in rules.frequent_itemsets(df, 0.2).collect()}
    universe = sorted({i for (t,) in tx for i in t})
    want = {}
    for k in range(1, 6):
        for combo in itertools.combinations(universe, k):
            n = sum(1 for (t,) in tx if set(combo) <= set(t))
            if n >= 0.2 * len(tx):
                want[combo] = n
    assert got == want


def test_rendering_and_item_columns(spark):
    df = spark.createDataFrame([(["b=2", "a=x = y"],)], "items array<string>")
    assert df.select(rules.render("items")).first()[0] == "a = x = y, b = 2"
    df2 = spark.createDataFrame([(["satisfaction_note=1"], ["satisfaction=yes"])],
                                "antecedents array<string>, consequents array<string>")
    r = df2.select(rules.has_item_of("satisfaction", "antecedents"),
                   rules.has_item_of("satisfaction")).first()
    assert r[0] is False and r[1] is True


def test_partitions_of_transactions_grow_with_their_number(spark, monkeypatch):
    partitions = []

    class Watched(rules.FPGrowth):
        def fit(self, dataset):
            partitions.append(dataset.rdd.getNumPartitions())
            return super().fit(dataset)

    monkeypatch.setattr(rules, "FPGrowth", Watched)
    monkeypatch.setattr(rules, "MOST_TRANSACTIONS", 10)
    rows = [(["a", "b"],)] * 190 + [(["b"],)] * 10
    got = rules.frequent_itemsets(spark.createDataFrame(rows, "items array<string>"), 0.5).collect()
    assert {tuple(r["items"]): (r["rows"], r["support"]) for r in got} == {
        ("a",): (190, 0.95), ("b",): (200, 1.0), ("a", "b"): (190, 0.95)}
    assert partitions == [20]
