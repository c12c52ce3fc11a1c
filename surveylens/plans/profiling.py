"""Profiling jobs over the survey splits, with SQL statements of their results.

The SQL constants are written for DuckDB over views named after the tables
(``survey_train``, ``survey_val``); tests run them and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylens.operators import profile
from surveylens.plans import tables
from surveylens.sources.survey import (
    DISCRETE,
    FEATURES,
    KEYS,
    LABEL,
    NUMERICAL,
    RATINGS,
    SPLIT_SCHEMA,
    TEXT,
)

ALL_COLUMNS = SPLIT_SCHEMA.fieldNames()
DECILES_AND_QUARTILES = [0.0, 0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9, 1.0]


def _clean(c: str) -> str:
    """DuckDB expression for a numerical column with NaN read as NULL."""
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# ------------------------------------------------------------------ shape and classes

def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows, distinct rows and columns of each split."""
    return profile.table_shape(tables.both(spark, folder), ALL_COLUMNS)


TABLE_SHAPE_SQL = _union([
    f"SELECT '{s}' AS split, (SELECT count(*) FROM survey_{t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM survey_{t})) AS distinct_rows, 25 AS columns"
    for s, t in [("train", "train"), ("val", "val")]])


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per class in each split, with the majority flagged."""
    return profile.class_distribution(tables.both(spark, folder), LABEL)


CLASS_DISTRIBUTION_SQL = """
WITH b AS (SELECT 'train' AS split, satisfaction FROM survey_train
           UNION ALL SELECT 'val', satisfaction FROM survey_val),
c AS (SELECT split, satisfaction, count(*) AS rows FROM b GROUP BY ALL)
SELECT split, satisfaction, rows, rows / sum(rows) OVER (PARTITION BY split) AS share,
       row_number() OVER (PARTITION BY split ORDER BY rows DESC, satisfaction) = 1 AS is_majority
FROM c
"""


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per split and column, zero counts included."""
    return profile.missing_counts(tables.both(spark, folder), ALL_COLUMNS)


def _missing_sql() -> str:
    parts = []
    for split in ("train", "val"):
        for f in SPLIT_SCHEMA.fields:
            miss = (f"{f.name} IS NULL OR isnan({f.name})"
                    if f.dataType.simpleString() == "double" else f"{f.name} IS NULL")
            parts.append(f"SELECT '{split}' AS split, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {miss}) AS missing, "
                         f"count(*) FILTER (WHERE {miss}) / count(*) AS share FROM survey_{split}")
    return _union(parts)


MISSING_COUNTS_SQL = _missing_sql()


# ------------------------------------------------------------------ scales

def infer_scales(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement scale of each training feature."""
    return profile.infer_scales(tables.train(spark, folder), FEATURES)


def _infer_scales_sql() -> str:
    parts = []
    for f in SPLIT_SCHEMA.fields:
        if f.name in KEYS or f.name == LABEL:
            continue
        t = f.dataType.simpleString()
        x = _clean(f.name) if t == "double" else f.name
        distinct = f"(count(DISTINCT {x}) + max(CASE WHEN {x} IS NULL THEN 1 ELSE 0 END))"
        scale = ("'nominal'" if t == "string" else
                 f"CASE WHEN {distinct} <= 6 THEN 'ordinal' ELSE 'numerical' END" if t == "int"
                 else "'numerical'")
        parts.append(f"SELECT '{f.name}' AS column_name, '{t}' AS data_type, "
                     f"{distinct} AS distinct_values, {scale} AS scale FROM survey_train")
    return _union(parts)


INFER_SCALES_SQL = _infer_scales_sql()


def select_by_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Training columns that are numerical, then nominal, each in schema order."""
    return profile.select_by_scale(tables.train(spark, folder), FEATURES,
                                   ["numerical", "nominal"])


SELECT_BY_SCALE_SQL = (
    "SELECT age, flight_distance, departure_delay_in_minutes, arrival_delay_in_minutes, "
    "gender, customer_type, type_of_travel, cabin_class FROM survey_train")


# ------------------------------------------------------------------ quantiles and summaries

def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and deciles by rank of the numerical training columns."""
    return profile.exact_quantiles(tables.train(spark, folder), NUMERICAL, DECILES_AND_QUARTILES)


def _exact_quantiles_sql() -> str:
    ps = ", ".join(f"({p!r})" for p in DECILES_AND_QUARTILES)
    parts = []
    for c in NUMERICAL:
        parts.append(f"""
SELECT '{c}' AS column_name, p.p AS p,
  (SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS rk,
                         count(*) OVER () AS n
                  FROM (SELECT {_clean(c)} AS v FROM survey_train) WHERE v IS NOT NULL)
   WHERE rk = greatest(1, CAST(ceil(p.p * n) AS BIGINT))) AS value
FROM (VALUES {ps}) AS p(p)""")
    return _union(parts)


EXACT_QUANTILES_SQL = _exact_quantiles_sql()


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles of the numerical columns over both splits, from a mergeable sketch."""
    return profile.approx_quantiles(tables.both(spark, folder), NUMERICAL,
                                    [i / 10 for i in range(1, 10)])


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, interpolated quartiles and max per numerical column."""
    return profile.numeric_summary(tables.train(spark, folder), NUMERICAL)


NUMERIC_SUMMARY_SQL = _union([f"""
SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
  max(v) AS max
FROM (SELECT {_clean(c)} AS v FROM survey_train)""" for c in NUMERICAL])


def ordinal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, range, interpolated quartiles and mode per rating column."""
    return profile.ordinal_summary(tables.train(spark, folder), RATINGS)


ORDINAL_SUMMARY_SQL = _union([f"""
SELECT '{c}' AS column_name, count({c}) AS count, min({c}) AS min,
  quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
  quantile_cont({c}, 0.75) AS q3, max({c}) AS max,
  (SELECT {c} FROM survey_train WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY count(*) DESC, {c} LIMIT 1) AS mode
FROM survey_train""" for c in RATINGS])


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per level of every discrete column and the label, NULL included."""
    return profile.value_counts(tables.train(spark, folder), [*DISCRETE, LABEL])


VALUE_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS rows "
    f"FROM survey_train GROUP BY {c}" for c in [*DISCRETE, LABEL]])


def column_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Entropy in nats of every discrete column, with its maximum."""
    return profile.column_entropy(tables.train(spark, folder), DISCRETE)


def _entropy_sql(columns: list[str], with_mode: bool) -> str:
    parts = []
    for c in columns:
        mode = (f", (SELECT CAST({c} AS VARCHAR) FROM survey_train WHERE {c} IS NOT NULL "
                f"GROUP BY {c} ORDER BY count(*) DESC, CAST({c} AS VARCHAR) LIMIT 1) AS mode"
                if with_mode else "")
        count = "sum(n) AS count, " if with_mode else ""
        parts.append(f"""
SELECT '{c}' AS column_name, {count}count(*) AS levels{mode},
  CASE WHEN count(*) <= 1 THEN 0.0 ELSE -sum(n / t * ln(n / t)) END AS entropy,
  CASE WHEN count(*) <= 1 THEN 0.0 ELSE ln(count(*)) END AS max_entropy
FROM (SELECT {c}, count(*) AS n, sum(count(*)) OVER () AS t FROM survey_train
      WHERE {c} IS NOT NULL GROUP BY {c})""")
    return _union(parts)


COLUMN_ENTROPY_SQL = _entropy_sql(DISCRETE, with_mode=False)


def nominal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, levels, mode, entropy and maximum entropy per text feature."""
    return profile.nominal_summary(tables.train(spark, folder), TEXT)


NOMINAL_SUMMARY_SQL = _entropy_sql(TEXT, with_mode=True)


def approx_distinct_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values of every feed column."""
    f = tables.feed(spark, folder)
    return profile.approx_distinct_levels(f, f.columns)


def survey_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scale, missing values, range, centre and mode of every training feature."""
    return profile.profile_report(tables.train(spark, folder), FEATURES)


# ------------------------------------------------------------------ histograms and per class

def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """20-bin equal-width histograms of the numerical training columns."""
    return profile.histogram(tables.train(spark, folder), NUMERICAL, bins=20)


def _histogram_sql(by_class: bool) -> str:
    by = "satisfaction, " if by_class else ""
    part_by = "PARTITION BY satisfaction" if by_class else ""
    on_by = "AND c.satisfaction IS NOT DISTINCT FROM g.satisfaction" if by_class else ""
    parts = []
    for c in NUMERICAL:
        parts.append(f"""
SELECT '{c}' AS column_name, {('g.satisfaction, ' if by_class else '')}g.bin,
  g.lo + (g.bin - 1) * (g.hi - g.lo) / 20 AS lower,
  CASE WHEN g.bin = 20 THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 20 END AS upper,
  coalesce(c.rows, 0) AS rows
FROM (SELECT {by}lo, hi, unnest(range(1, 21)) AS bin FROM (
        SELECT {by}CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM (SELECT {by}{_clean(c)} AS v FROM survey_train) WHERE v IS NOT NULL
        {('GROUP BY satisfaction' if by_class else '')})) g
LEFT JOIN (SELECT {by}b AS bin, count(*) AS rows FROM (
        SELECT {by}least(greatest(CAST(floor((v - lo) / ((hi - lo) / 20)) AS INT) + 1, 1), 20) AS b
        FROM (SELECT {by}v, CASE WHEN min(v) OVER w = max(v) OVER w THEN min(v) OVER w - 0.5
                                  ELSE min(v) OVER w END AS lo,
                             CASE WHEN min(v) OVER w = max(v) OVER w THEN max(v) OVER w + 0.5
                                  ELSE max(v) OVER w END AS hi
              FROM (SELECT {by}{_clean(c)} AS v FROM survey_train) WHERE v IS NOT NULL
              WINDOW w AS ({part_by})))
      GROUP BY ALL) c ON c.bin = g.bin {on_by}""")
    return _union(parts)


HISTOGRAM_SQL = _histogram_sql(by_class=False)


def histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """20-bin histograms of the numerical columns per class, over the class's range."""
    return profile.histogram(tables.train(spark, folder), NUMERICAL, bins=20, by=[LABEL]).select(
        "column_name", LABEL, "bin", "lower", "upper", "rows")


HISTOGRAM_BY_CLASS_SQL = _histogram_sql(by_class=True)


def value_counts_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per level and class of every discrete column, zeros included."""
    return profile.value_counts_by_class(tables.train(spark, folder), DISCRETE, LABEL)


VALUE_COUNTS_BY_CLASS_SQL = _union([f"""
SELECT '{c}' AS column_name, l.level, k.satisfaction, coalesce(n.rows, 0) AS rows
FROM (SELECT DISTINCT CAST({c} AS VARCHAR) AS level FROM survey_train) l
CROSS JOIN (SELECT DISTINCT satisfaction FROM survey_train) k
LEFT JOIN (SELECT CAST({c} AS VARCHAR) AS level, satisfaction, count(*) AS rows
           FROM survey_train GROUP BY ALL) n
  ON n.level IS NOT DISTINCT FROM l.level AND n.satisfaction IS NOT DISTINCT FROM k.satisfaction"""
    for c in DISCRETE])



def _profile_sql() -> str:
    parts = []
    for f in SPLIT_SCHEMA.fields:
        c, t = f.name, f.dataType.simpleString()
        if c in KEYS or c == LABEL:
            continue
        x = _clean(c) if t == "double" else c
        distinct_all = f"(count(DISTINCT {x}) + max(CASE WHEN {x} IS NULL THEN 1 ELSE 0 END))"
        if t == "string":
            scale, stats = "'nominal'", "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
        else:
            scale = (f"CASE WHEN {distinct_all} <= 6 THEN 'ordinal' ELSE 'numerical' END"
                     if t == "int" else "'numerical'")
            stats = (f"CAST(min({x}) AS DOUBLE), CAST(max({x}) AS DOUBLE), avg({x}), "
                     f"quantile_cont({x}, 0.5)")
        mode = (f"(SELECT CAST(v AS VARCHAR) FROM (SELECT {x} AS v FROM survey_train) "
                f"WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)")
        parts.append(f"SELECT '{c}' AS column_name, {scale} AS scale, count({x}) AS non_null, "
                     f"count(*) - count({x}) AS missing, count(DISTINCT {x}) AS distinct_values, "
                     f"{stats}, {mode} AS mode FROM survey_train")
    cols = "column_name, scale, non_null, missing, distinct_values, min, max, mean, median, mode"
    return (f"SELECT * FROM ({_union(parts)}) AS t({cols})")


SURVEY_PROFILE_REPORT_SQL = _profile_sql()
