"""Segments and rules on rows they were not mined from, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from surveylens.operators import rules, separability


def test_segments_equal_every_subset(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice(["x", None]), rnd.choice(["u", "v"]), rnd.choice(["yes", "no", None])) for _ in range(200)]
    traits = ["p", "q", "r"]
    want = {}
    for k in range(4):
        for subset in combinations(range(3), k):
            for row in rows:
                key = (tuple(traits[i] for i in subset), *(row[i] if i in subset else None for i in range(3)))
                n, good = want.get(key, (0, 0))
                want[key] = n + 1, good + (row[3] == "yes")
    df = spark.createDataFrame(rows, "p string, q string, r string, answer string")
    got = separability.segment_rates(df, traits, "answer", "yes").collect()
    assert {(tuple(r["traits"]), r["p"], r["q"], r["r"]): (r["rows"], r["satisfied"]) for r in got} == want
    assert len(got) == len(want) and all(r["satisfied_share"] == r["satisfied"] / r["rows"] for r in got)
    assert separability.segment_rates(df.limit(0), traits, "answer", "yes").count() == 0


def test_itemsets_are_counted_in_every_row(spark):
    rnd = random.Random(8)
    baskets = [sorted(rnd.sample("abcdefg", rnd.randrange(6))) for _ in range(300)]
    itemsets = [list(s) for k in (1, 2, 3) for s in combinations("abcdefgz", k)]
    got = rules.containing_rows(spark.createDataFrame([(s,) for s in itemsets * 2], "items array<string>"),
                                spark.createDataFrame([(b,) for b in baskets], "items array<string>"))
    counts = {"".join(s): sum(set(s) <= set(b) for b in baskets) for s in itemsets}
    assert {"".join(r["items"]): r["rows"] for r in got.collect()} == {k: n for k, n in counts.items() if n}


def test_rules_on_new_rows(spark):
    mined = [(["a"], ["b"], 0.9, 1.1), (["a", "c"], ["b"], 0.8, 1.2), (["z"], ["b"], 0.7, 1.3), (["a"], ["z"], 0.6, 1.4)]
    baskets = [["a", "b"], ["a", "b"], ["b"], ["a", "c"], ["c"], []]
    got = rules.check_rules(spark.createDataFrame(mined, "antecedents array<string>, consequents array<string>, confidence double, lift double"),
                            spark.createDataFrame([(b,) for b in baskets], "items array<string>"))
    found = {"".join(r["antecedents"]) + r["consequents"][0]: tuple(r)[4:] for r in got.collect()}
    assert found == {"ab": (3, 2 / 3, 2 * 6 / 9, True), "acb": (1, 0.0, 0.0, False), "zb": (0, None, None, None), "az": (3, 0.0, None, None)}
