"""Association, dependence and class-separability jobs over the training split.

SQL constants state the same results for DuckDB over a ``survey_train`` view.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.operators import association, features, profile, separability
from surveylens.plans import tables
from surveylens.plans.preparation import AGE_EDGES, AGE_GROUPS
from surveylens.sources.survey import (
    DISCRETE,
    FEATURES,
    LABEL,
    NUMERICAL,
    POSITIVE,
    RATINGS,
    TEXT,
)

TEXT_AND_LABEL = [*TEXT, LABEL]
MEASURES = [*RATINGS, *NUMERICAL]
JOINT_CONDITIONS = [("customer_type", "Loyal Customer"), ("type_of_travel", "Business travel"),
                    ("cabin_class", "Business")]
INDEPENDENCE_CONDITIONS = [("gender", "Female"), ("cabin_class", "Business")]


def _clean(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _schema_pairs(columns, diagonal=False):
    cols = list(columns)
    return [(a, b) for i, a in enumerate(cols) for b in cols[i if diagonal else i + 1:]]


# ------------------------------------------------------------------ text columns

def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulation of every pair of text columns, empty combinations included."""
    return association.contingency_table(tables.train(spark, folder), TEXT_AND_LABEL)


CONTINGENCY_TABLE_SQL = _union([f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, la.v AS level_a, lb.v AS level_b, coalesce(n.rows, 0) AS rows
FROM (SELECT DISTINCT {a} AS v FROM survey_train WHERE {a} IS NOT NULL AND {b} IS NOT NULL) la
CROSS JOIN (SELECT DISTINCT {b} AS v FROM survey_train WHERE {a} IS NOT NULL AND {b} IS NOT NULL) lb
LEFT JOIN (SELECT {a} AS x, {b} AS y, count(*) AS rows FROM survey_train GROUP BY ALL) n
  ON n.x = la.v AND n.y = lb.v""" for a, b in _schema_pairs(TEXT_AND_LABEL)])


def chi_square_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square independence test for every ordered pair of text columns."""
    return association.chi_square_matrix(tables.train(spark, folder), TEXT_AND_LABEL)


def correlation_ratio_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """eta of every rating and numerical column grouped by every text feature."""
    return association.correlation_ratio_matrix(tables.train(spark, folder), TEXT, MEASURES)


CORRELATION_RATIO_MATRIX_SQL = _union([f"""
SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN sum((v - m) * (v - m)) > 0
       THEN sqrt(sum((gm - m) * (gm - m)) / sum((v - m) * (v - m))) END AS eta,
  count(*) AS rows
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS m
      FROM (SELECT {a} AS g, {_clean(b)} AS v FROM survey_train)
      WHERE g IS NOT NULL AND v IS NOT NULL)""" for a in TEXT for b in MEASURES])


# ------------------------------------------------------------------ correlations

def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for every ordered pair of numerical columns."""
    return association.pearson_matrix(tables.train(spark, folder), NUMERICAL)


PEARSON_MATRIX_SQL = _union([f"""
SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r,
  regr_count(y, x) AS rows
FROM (SELECT {_clean(a)} AS x, {_clean(b)} AS y FROM survey_train)"""
    for a in NUMERICAL for b in NUMERICAL])


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman rho for every ordered pair of rating columns, ties averaged."""
    return association.spearman_matrix(tables.train(spark, folder), RATINGS)


SPEARMAN_MATRIX_SQL = _union([f"""
SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN var_pop(ra) > 0 AND var_pop(rb) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(ra, rb) / sqrt(var_pop(ra) * var_pop(rb)))) END AS rho,
  count(*) AS rows
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT {a} AS x, {b} AS y FROM survey_train) WHERE x IS NOT NULL AND y IS NOT NULL)"""
    for a in RATINGS for b in RATINGS])


def kendall_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Kendall tau-b for every ordered pair of rating columns."""
    return association.kendall_matrix(tables.train(spark, folder), RATINGS)


# ------------------------------------------------------------------ conditions

def joint_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each class meeting loyal, business-travel and business-cabin conditions."""
    return association.joint_probability(tables.train(spark, folder), LABEL, JOINT_CONDITIONS)


JOINT_PROBABILITY_SQL = """
SELECT satisfaction, count(*) AS class_rows,
  count(*) FILTER (WHERE customer_type = 'Loyal Customer' AND type_of_travel = 'Business travel'
                   AND cabin_class = 'Business') AS matching,
  matching / class_rows AS joint
FROM survey_train GROUP BY satisfaction
"""


def independence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes independence check for gender = Female and cabin = Business."""
    return association.independence_check(tables.train(spark, folder), LABEL,
                                           INDEPENDENCE_CONDITIONS)


INDEPENDENCE_CHECK_SQL = """
WITH g AS (
  SELECT satisfaction, count(*) AS class_rows,
    count(*) FILTER (WHERE gender = 'Female') AS m0,
    count(*) FILTER (WHERE cabin_class = 'Business') AS m1,
    count(*) FILTER (WHERE gender = 'Female' AND cabin_class = 'Business') AS p1
  FROM survey_train GROUP BY satisfaction),
s AS (
  SELECT satisfaction, class_rows, p1 / class_rows AS joint,
    (m0 / class_rows) * (m1 / class_rows) AS product,
    (m0 / class_rows) * (p1 / class_rows) AS chained_product
  FROM g),
r AS (
  SELECT *, CASE WHEN joint <> 0 THEN product / joint END AS ratio,
    CASE WHEN joint = 0 THEN product = 0 ELSE abs(product / joint - 1) <= 0.05 END AS passes
  FROM s)
SELECT *, bool_and(passes) OVER () AS all_pass FROM r
"""


def label_driver_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every training feature ranked by its correlation ratio with satisfaction."""
    df = tables.train(spark, folder)
    scales = profile.scales_of(df, FEATURES)
    out = association.label_correlation_ratios(df, FEATURES, scales, LABEL, POSITIVE)
    return association.rank_by_value(out).select(
        "feature", "scale", "measure", "value", F.col("rank").cast("int"))


def survey_association_report(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square p-values, correlation ratios, Pearson and Spearman in one long table."""
    chi = chi_square_matrix(spark, folder).select(
        F.lit("chi_square_p").alias("measure"), "col_a", "col_b", F.col("p_value").alias("value"))
    eta = correlation_ratio_matrix(spark, folder).select(
        F.lit("correlation_ratio").alias("measure"), "col_a", "col_b", F.col("eta").alias("value"))
    pr = pearson_matrix(spark, folder).select(
        F.lit("pearson").alias("measure"), "col_a", "col_b", F.col("r").alias("value"))
    sp = spearman_matrix(spark, folder).select(
        F.lit("spearman").alias("measure"), "col_a", "col_b", F.col("rho").alias("value"))
    return chi.unionByName(eta).unionByName(pr).unionByName(sp)


# ------------------------------------------------------------------ separability

def box_stats_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of each numerical column per class, after median imputation."""
    return separability.box_stats_by_class(tables.train(spark, folder), NUMERICAL, LABEL)


BOX_STATS_BY_CLASS_SQL = _union([f"""
SELECT column_name, satisfaction, q1, median, q3,
  min(v) FILTER (WHERE v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE NOT v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM (
  SELECT '{c}' AS column_name, satisfaction, v,
    quantile_cont(v, 0.25) OVER w AS q1, quantile_cont(v, 0.5) OVER w AS median,
    quantile_cont(v, 0.75) OVER w AS q3
  FROM (SELECT satisfaction,
          coalesce({_clean(c)}, (SELECT quantile_cont({_clean(c)}, 0.5) FROM survey_train)) AS v
        FROM survey_train)
  WINDOW w AS (PARTITION BY satisfaction))
GROUP BY ALL""" for c in NUMERICAL])


def pair_target_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and satisfied share of every level combination of every discrete pair."""
    return separability.pair_target_rate(tables.train(spark, folder), DISCRETE, LABEL, POSITIVE)


PAIR_TARGET_RATE_SQL = _union([f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, la.v AS level_a, lb.v AS level_b, coalesce(n.rows, 0) AS rows,
  coalesce(n.pos / n.rows, 0.0) AS satisfied_share
FROM (SELECT DISTINCT CAST({a} AS VARCHAR) AS v FROM survey_train WHERE {a} IS NOT NULL) la
CROSS JOIN (SELECT DISTINCT CAST({b} AS VARCHAR) AS v FROM survey_train WHERE {b} IS NOT NULL) lb
LEFT JOIN (SELECT CAST({a} AS VARCHAR) AS x, CAST({b} AS VARCHAR) AS y, count(*) AS rows,
                  sum(CASE WHEN satisfaction = 'satisfied' THEN 1 ELSE 0 END) AS pos
           FROM survey_train GROUP BY ALL) n ON n.x = la.v AND n.y = lb.v"""
    for a, b in _schema_pairs(DISCRETE)])


def numeric_pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts on a 20 x 20 grid for every pair of numerical columns."""
    return separability.numeric_grid_density(tables.train(spark, folder), NUMERICAL, LABEL,
                                             bins=20, arity=2)


def numeric_trio_density(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts on a 20 x 20 x 20 grid for every triple of numerical columns."""
    return separability.numeric_grid_density(tables.train(spark, folder), NUMERICAL, LABEL,
                                             bins=20, arity=3)


def _binned_sql() -> str:
    cols = []
    for c in NUMERICAL:
        v = _clean(c)
        lo = (f"(SELECT CASE WHEN min({v}) = max({v}) THEN min({v}) - 0.5 ELSE min({v}) END "
              f"FROM survey_train)")
        hi = (f"(SELECT CASE WHEN min({v}) = max({v}) THEN max({v}) + 0.5 ELSE max({v}) END "
              f"FROM survey_train)")
        cols.append(f"CASE WHEN {v} IS NOT NULL THEN least(greatest(CAST(floor(({v} - {lo}) / "
                    f"(({hi} - {lo}) / 20)) AS INT) + 1, 1), 20) END AS b_{c}")
    return f"SELECT satisfaction, {', '.join(cols)} FROM survey_train"


def _density_sql(arity: int) -> str:
    names = "abc"[:arity]
    parts = []
    for combo in combinations(NUMERICAL, arity):
        sel = ", ".join(f"'{c}' AS col_{n}" for c, n in zip(combo, names))
        bins = ", ".join(f"b_{c} AS bin_{n}" for c, n in zip(combo, names))
        cond = " AND ".join(f"b_{c} IS NOT NULL" for c in combo)
        parts.append(f"SELECT {sel}, {bins}, satisfaction, count(*) AS rows FROM binned "
                     f"WHERE {cond} GROUP BY ALL")
    return f"WITH binned AS ({_binned_sql()})\n" + _union(parts)


NUMERIC_PAIR_DENSITY_SQL = _density_sql(2)
NUMERIC_TRIO_DENSITY_SQL = _density_sql(3)


def numeric_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of each numerical column per level of each discrete column and class."""
    return separability.numeric_by_category(tables.train(spark, folder), DISCRETE, NUMERICAL, LABEL)


NUMERIC_BY_CATEGORY_SQL = _union([f"""
SELECT '{d}' AS column_name, CAST({d} AS VARCHAR) AS level, satisfaction, '{m}' AS measure,
  count(v) AS count, avg(v) AS mean, min(v) AS min, quantile_cont(v, 0.25) AS q1,
  quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT {d}, satisfaction, {_clean(m)} AS v FROM survey_train) GROUP BY ALL"""
    for d in DISCRETE for m in NUMERICAL])


def _chi_square_sql() -> str:
    """DuckDB: chi-square statistics per pair, p-values from the gamma series.

    P(a, z) = sum over n of exp((a + n) ln z - z - lgamma(a + n + 1)); the
    upper tail is 1 - P.  Far beyond the mean (z > a + 50 sqrt(a) + 1000)
    the tail is below 1e-300 and is written as 0.
    """
    parts = []
    for a, b in _schema_pairs(TEXT_AND_LABEL, diagonal=True):
        parts.append(f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, la.v AS x, lb.v AS y, coalesce(n.rows, 0) AS o
FROM (SELECT DISTINCT {a} AS v FROM survey_train WHERE {a} IS NOT NULL AND {b} IS NOT NULL) la
CROSS JOIN (SELECT DISTINCT {b} AS v FROM survey_train WHERE {a} IS NOT NULL AND {b} IS NOT NULL) lb
LEFT JOIN (SELECT {a} AS x, {b} AS y, count(*) AS rows FROM survey_train GROUP BY ALL) n
  ON n.x = la.v AND n.y = lb.v""")
    return f"""
WITH cells AS ({_union(parts)}),
m AS (SELECT *, sum(o) OVER (PARTITION BY col_a, col_b, x) AS rt,
             sum(o) OVER (PARTITION BY col_a, col_b, y) AS ct,
             sum(o) OVER (PARTITION BY col_a, col_b) AS n FROM cells),
d AS (SELECT col_a, col_b, (count(DISTINCT x) - 1) * (count(DISTINCT y) - 1) AS dof FROM cells
      GROUP BY ALL),
s AS (SELECT m.col_a, m.col_b, any_value(d.dof) AS dof,
        CASE WHEN any_value(d.dof) = 0 THEN 0.0 ELSE sum(CASE WHEN rt * ct / n > 0 THEN
          pow(CASE WHEN d.dof = 1 THEN greatest(abs(o - rt * ct / n) - 0.5, 0.0)
                   ELSE abs(o - rt * ct / n) END, 2) / (rt * ct / n) ELSE 0.0 END) END AS chi2
      FROM m JOIN d USING (col_a, col_b) GROUP BY m.col_a, m.col_b),
p AS (SELECT col_a, col_b, chi2, dof,
        CASE WHEN dof <= 0 OR chi2 <= 0 THEN 1.0
             WHEN chi2 / 2 > dof / 2.0 + 50 * sqrt(dof / 2.0) + 1000 THEN 0.0
             ELSE greatest(0.0, 1.0 - (SELECT sum(exp((dof / 2.0 + k) * ln(chi2 / 2) - chi2 / 2
                                                    - lgamma(dof / 2.0 + k + 1)))
                                   FROM range(0, CAST(chi2 / 2 + 60 * sqrt(chi2 / 2 + 1) + 200 AS BIGINT)) t(k)))
        END AS p_value
      FROM s),
u AS (SELECT col_a, col_b, chi2, CAST(dof AS INTEGER) AS dof, p_value, p_value < 0.05 AS dependent FROM p)
SELECT * FROM u UNION ALL
SELECT col_b, col_a, chi2, dof, p_value, dependent FROM u WHERE col_a <> col_b"""


CHI_SQUARE_MATRIX_SQL = _chi_square_sql()


def _label_driver_sql() -> str:
    from surveylens.sources.survey import SPLIT_SCHEMA
    parts = []
    for f in SPLIT_SCHEMA.fields:
        c, t = f.name, f.dataType.simpleString()
        if c in ("row_index", "id", LABEL):
            continue
        x = _clean(c) if t == "double" else c
        y = "CASE WHEN satisfaction = 'satisfied' THEN 1.0 ELSE 0.0 END"
        distinct_all = f"(count(DISTINCT {x}) + max(CASE WHEN {x} IS NULL THEN 1 ELSE 0 END))"
        scale = ("'nominal'" if t == "string" else
                 f"(SELECT CASE WHEN {distinct_all} <= 6 THEN 'ordinal' ELSE 'numerical' END "
                 f"FROM survey_train)" if t == "int" else "'numerical'")
        eta_label = (f"(SELECT CASE WHEN sum((v - m) * (v - m)) > 0 THEN sqrt(sum((gm - m) * (gm - m)) "
                     f"/ sum((v - m) * (v - m))) END FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, "
                     f"avg(v) OVER () AS m FROM (SELECT {x} AS g, {y} AS v FROM survey_train) "
                     f"WHERE g IS NOT NULL))")
        eta_feature = ("NULL" if t == "string" else
                       f"(SELECT CASE WHEN sum((v - m) * (v - m)) > 0 THEN sqrt(sum((gm - m) * (gm - m)) "
                       f"/ sum((v - m) * (v - m))) END FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, "
                       f"avg(v) OVER () AS m FROM (SELECT satisfaction AS g, {x} AS v FROM survey_train) "
                       f"WHERE v IS NOT NULL))")
        parts.append(f"SELECT '{c}' AS feature, sc AS scale, CASE WHEN sc = 'numerical' THEN 'eta_feature' "
                     f"ELSE 'eta_label' END AS measure, CASE WHEN sc = 'numerical' THEN {eta_feature} "
                     f"ELSE {eta_label} END AS value FROM (SELECT {scale} AS sc)")
    return (f"SELECT *, CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, feature) AS INTEGER) "
            f"AS rank FROM ({_union(parts)})")


LABEL_DRIVER_RANKING_SQL = _label_driver_sql()


SURVEY_ASSOCIATION_REPORT_SQL = f"""
WITH chi AS (SELECT * FROM ({CHI_SQUARE_MATRIX_SQL})),
eta AS ({CORRELATION_RATIO_MATRIX_SQL}),
pr AS ({PEARSON_MATRIX_SQL}),
sp AS ({SPEARMAN_MATRIX_SQL})
SELECT 'chi_square_p' AS measure, col_a, col_b, p_value AS value FROM chi
UNION ALL SELECT 'correlation_ratio', col_a, col_b, eta FROM eta
UNION ALL SELECT 'pearson', col_a, col_b, r FROM pr
UNION ALL SELECT 'spearman', col_a, col_b, rho FROM sp"""


KENDALL_MATRIX_SQL = f"""
WITH cells AS ({_union([f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS x, {b} AS y, count(*) AS n "
                        f"FROM survey_train WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL"
                        for a, b in _schema_pairs(RATINGS, diagonal=True)])}),
s AS (SELECT c1.col_a, c1.col_b, sum(CAST(c1.n AS DOUBLE) * c2.n * sign(c2.y - c1.y)) AS s
      FROM cells c1 JOIN cells c2 ON c1.col_a = c2.col_a AND c1.col_b = c2.col_b AND c1.x < c2.x
      GROUP BY ALL),
tot AS (SELECT col_a, col_b, CAST(sum(n) AS DOUBLE) AS n FROM cells GROUP BY ALL),
ta AS (SELECT col_a, col_b, sum(t * (t - 1) / 2) AS n1
       FROM (SELECT col_a, col_b, x, CAST(sum(n) AS DOUBLE) AS t FROM cells GROUP BY ALL) GROUP BY ALL),
tb AS (SELECT col_a, col_b, sum(t * (t - 1) / 2) AS n2
       FROM (SELECT col_a, col_b, y, CAST(sum(n) AS DOUBLE) AS t FROM cells GROUP BY ALL) GROUP BY ALL),
u AS (SELECT tot.col_a, tot.col_b,
        CASE WHEN (tot.n * (tot.n - 1) / 2 - n1) * (tot.n * (tot.n - 1) / 2 - n2) > 0
             THEN greatest(-1.0, least(1.0, coalesce(s.s, 0.0) / sqrt((tot.n * (tot.n - 1) / 2 - n1)
                                                            * (tot.n * (tot.n - 1) / 2 - n2)))) END AS tau_b,
        CAST(tot.n AS BIGINT) AS rows
      FROM tot JOIN ta USING (col_a, col_b) JOIN tb USING (col_a, col_b)
      LEFT JOIN s USING (col_a, col_b))
SELECT * FROM u UNION ALL SELECT col_b, col_a, tau_b, rows FROM u WHERE col_a <> col_b"""


def correlation_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the arrival delay's variation goes with the customer type."""
    return association.correlation_ratio_matrix(
        tables.train(spark, folder), ["customer_type"], ["arrival_delay_in_minutes"])


CORRELATION_RATIO_SQL = """
WITH x AS (SELECT customer_type AS g, CAST(arrival_delay_in_minutes AS DOUBLE) AS v FROM survey_train
           WHERE customer_type IS NOT NULL AND arrival_delay_in_minutes IS NOT NULL
             AND NOT isnan(arrival_delay_in_minutes)),
m AS (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS am FROM x)
SELECT 'customer_type' AS col_a, 'arrival_delay_in_minutes' AS col_b,
       sqrt(sum((gm - am) ** 2) / nullif(sum((v - am) ** 2), 0)) AS eta, count(*) AS rows FROM m"""


SEGMENT_TRAITS = ["gender", "customer_type", "age_group", "type_of_travel", "cabin_class"]


def satisfaction_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Satisfied share of all passengers and of every combination of up to five traits."""
    grouped = features.bin_fixed(tables.train(spark, folder), "age", AGE_EDGES, AGE_GROUPS, "age_group")
    return separability.segment_rates(grouped, SEGMENT_TRAITS, LABEL, POSITIVE)


SATISFACTION_BY_SEGMENT_SQL = f"""
WITH grouped AS (SELECT *, CASE WHEN age > 0 AND age <= 18 THEN 'child' WHEN age > 18 AND age <= 65 THEN 'adult'
                                WHEN age > 65 AND age <= 100 THEN 'elderly' END AS age_group FROM survey_train)
SELECT list_filter([{", ".join(f"CASE WHEN grouping({t}) = 0 THEN '{t}' END" for t in SEGMENT_TRAITS)}],
                   lambda x: x IS NOT NULL) AS traits,
  {", ".join(SEGMENT_TRAITS)}, count(*) AS rows, count(*) FILTER (WHERE satisfaction = 'satisfied') AS satisfied,
  count(*) FILTER (WHERE satisfaction = 'satisfied') / count(*) AS satisfied_share
FROM grouped GROUP BY CUBE ({", ".join(SEGMENT_TRAITS)})"""
