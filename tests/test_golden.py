"""Hand-checked values on a twelve-row table.

The rows are made up for these tests: a small survey-like table with a
repeated label, a NULL delay, an outlier delay and tied levels.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from surveylens.operators import association, bayes, clean, features, profile, separability

ROWS = [
    (1, "F", "Eco", 1, 2, 7, 0, "no"),
    (2, "M", "Eco", 2, 1, 18, 0, "no"),
    (3, "F", "Eco", 2, 3, 19, 0, "no"),
    (4, "M", "Eco", 3, 3, 25, 0, "no"),
    (5, "M", "Plus", 1, 1, 33, 2, "no"),
    (6, "M", "Plus", 3, 4, 40, 4, "no"),
    (7, "M", "Biz", 0, 2, 41, 200, "no"),
    (8, "F", "Biz", 4, 4, 47, 6, "yes"),
    (9, "F", "Biz", 5, 5, 52, 8, "yes"),
    (10, "F", "Biz", 5, 4, 65, 10, "yes"),
    (11, "M", "Biz", 4, 5, 66, None, "yes"),
    (12, "F", "Eco", 3, 3, 85, 0, "yes"),
]
SCHEMA = ("id int, gender string, cabin string, wifi int, comfort int, age int, delay int, "
          "label string")


@pytest.fixture(scope="module")
def t(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_infer_scales(t):
    got = {r.column_name: r.scale for r in profile.infer_scales(
        t, ["gender", "cabin", "wifi", "comfort", "age", "delay"]).collect()}
    assert got == {"gender": "nominal", "cabin": "nominal", "wifi": "ordinal",
                   "comfort": "ordinal", "age": "numerical", "delay": "numerical"}


def test_level_codes_break_ties_by_code_point(t):
    got = {r.level: r.level_index for r in features.level_codes(t, ["cabin"]).collect()}
    assert got == {"Biz": 0, "Eco": 1, "Plus": 2}


def test_indexer_stage_agrees_with_level_codes(t):
    m = features.level_indexer(["cabin"]).fit(t)
    got = {r.cabin: int(r.cabin_index) for r in m.transform(t).select("cabin", "cabin_index")
           .distinct().collect()}
    assert got == {"Biz": 0, "Eco": 1, "Plus": 2}


def test_numeric_summary_interpolates(t):
    r = profile.numeric_summary(t, ["delay"]).first()
    assert r["count"] == 11 and close(r["mean"], 20.909091) and close(r["std"], 59.507066)
    assert (r["q1"], r["median"], r["q3"]) == (0.0, 2.0, 7.0)


def test_exact_quantiles_by_rank(t):
    got = {r.p: r.value for r in profile.exact_quantiles(t, ["delay"], [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 0.0, 0.5: 2.0, 0.75: 8.0}


def test_replace_outliers_fence_and_nulls(t):
    out = {r.id: r.delay for r in clean.replace_outliers(t, ["delay"]).collect()}
    assert out[7] == 2 and out[11] is None and out[10] == 10


def test_quantile_bucketizer_edges(t):
    m = features.QuantileBucketizer(inputCols=["delay"], outputCols=["b"]).fit(t)
    assert m.edges == [[2.0, 4.0, 6.0, 8.0, 10.0]]
    out = {r.id: r.b for r in m.transform(t).collect()}
    assert out[1] == 0 and out[7] == 5 and out[11] is None


def test_bin_fixed_right_closed(t):
    out = features.bin_fixed(t, "age", [0, 18, 65, 100], ["child", "adult", "elderly"], "g")
    got = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
    assert got == {"child": 2, "adult": 8, "elderly": 2}


def test_bin_equal_frequency_edges(t):
    e = features.equal_frequency_edges(t, "age", 3).first()["__edges"]
    assert close(e[1], 30.333333) and close(e[2], 48.666667)


def test_bin_equal_frequency_fails_on_repeated_edges(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,)], "x int")
    with pytest.raises(Exception):
        features.bin_equal_frequency(df, "x", ["low", "medium", "high"], "g").collect()


def test_histogram_last_bin_holds_max(t):
    got = [r["rows"] for r in profile.histogram(t, ["age"], bins=4).orderBy("bin").collect()]
    assert got == [4, 3, 3, 2]


def test_nominal_summary(t):
    r = profile.nominal_summary(t, ["cabin"]).first()
    assert r["mode"] == "Biz" and close(r["entropy"], 1.028184) and close(r["max_entropy"], 1.098612)


def test_box_stats(t):
    r = separability.box_stats_by_class(t, ["delay"], "label").where("label = 'no'").first()
    assert (r["q1"], r["median"], r["q3"]) == (0.0, 0.0, 3.0)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (0.0, 4.0, 1)


def test_chi_square_yates_and_empty_cells(t):
    got = {(r.col_a, r.col_b): r for r in association.chi_square_matrix(
        t, ["gender", "cabin", "label"]).collect()}
    g = got[("gender", "label")]
    assert close(g.chi2, 1.371429) and g.dof == 1 and close(g.p_value, 0.241567)
    c = got[("cabin", "label")]
    assert close(c.chi2, 5.417143) and c.dof == 2 and close(c.p_value, 0.066632)
    assert got[("label", "gender")].chi2 == g.chi2


def test_correlation_ratio(t):
    r = association.correlation_ratio_matrix(t, ["cabin"], ["age"]).first()
    assert close(r["eta"], 0.497164)


def test_pearson(t):
    got = {(r.col_a, r.col_b): r.r for r in association.pearson_matrix(t, ["age", "delay"]).collect()}
    assert close(got[("age", "delay")], 0.055019) and got[("age", "age")] == 1.0


def test_spearman_ranks_after_dropping(t):
    got = {(r.col_a, r.col_b): r.rho for r in association.spearman_matrix(
        t, ["wifi", "comfort", "delay"]).collect()}
    assert close(got[("wifi", "comfort")], 0.869814)
    assert close(got[("wifi", "delay")], 0.261631)


def test_kendall(t):
    got = {(r.col_a, r.col_b): r.tau_b for r in association.kendall_matrix(
        t, ["wifi", "comfort"]).collect()}
    assert close(got[("wifi", "comfort")], 0.741490)
    assert got[("comfort", "wifi")] == got[("wifi", "comfort")]


def test_independence_check(t):
    r = association.independence_check(t, "label", [("gender", "F"), ("cabin", "Biz")]) \
        .where("label = 'yes'").first()
    assert close(r["joint"], 0.6) and close(r["product"], 0.64) and close(r["chained_product"], 0.48)


def test_likelihoods_and_floor(t):
    prepared = t.select("cabin", "label")
    lik = {(r.label, r.value): r.log_likelihood
           for r in bayes.value_counts(prepared, ["cabin"], "label").collect()}
    assert close(lik[("yes", "Biz")], math.log(0.8)) and close(lik[("yes", "Eco")], math.log(0.2))
    assert ("yes", "Plus") not in lik
    model = bayes.fit_naive_bayes(prepared, ["cabin"], "label")
    scored = {r.cabin: r for r in model.transform(prepared).select(
        "cabin", "score_yes", "score_no").distinct().collect()}
    assert close(scored["Plus"].score_yes, math.log(5 / 12) + math.log(1e-6))


def test_naive_bayes_ties_go_to_the_more_frequent_class(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("c", "x")],
                               "f string, label string")
    model = bayes.fit_naive_bayes(df, ["f"], "label")
    unseen = spark.createDataFrame([("z", None)], "f string, label string")
    # z is unseen in both classes: the priors decide, and x has more rows.
    assert model.transform(unseen).first()["prediction"] == "x"
    tied = spark.createDataFrame([("q", "x"), ("q", "y")], "f string, label string")
    m2 = bayes.fit_naive_bayes(tied, ["f"], "label")
    assert m2.transform(tied.limit(1)).first()["prediction"] == "x"


def test_null_feature_adds_nothing(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), ("a", "y")], "f string, label string")
    model = bayes.fit_naive_bayes(df, ["f"], "label")
    row = model.transform(spark.createDataFrame([(None, None)], "f string, label string")).first()
    assert close(row["score_x"], math.log(1 / 3)) and close(row["score_y"], math.log(2 / 3))


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.3, 1)],
                               "s double, y int")
    p, n, auc = bayes.area_under_roc(df, "s", F.col("y") == 1)
    pairs = [(a, b) for a, ya in [(r[0], r[1]) for r in df.collect()] if ya == 1
             for b, yb in [(r[0], r[1]) for r in df.collect()] if yb == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / len(pairs)
    assert (p, n) == (3, 2) and close(auc, brute)
