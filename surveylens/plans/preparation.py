"""Cleaning, encoding and feature-preparation jobs over the survey splits.

Fitted steps learn from training rows and are applied unchanged to
validation rows.  SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.operators import clean, features
from surveylens.plans import tables
from surveylens.sources.survey import (
    FEATURES,
    KEYS,
    LABEL,
    NUMERICAL,
    RATINGS,
    SPLIT_SCHEMA,
    TEXT,
)

ALL_COLUMNS = SPLIT_SCHEMA.fieldNames()
AGE_EDGES = [0, 18, 65, 100]
AGE_GROUPS = ["child", "adult", "elderly"]
DISTANCE_GROUPS = ["low", "medium", "high"]
LEFT_OUT_OF_RULES = ["row_index", "id", "departure_delay_in_minutes", "arrival_delay_in_minutes"]
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def _clean(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def complete_rows_sql(table: str) -> str:
    """DuckDB: rows of ``table`` with no NULL and no NaN."""
    conds = [f"{f.name} IS NOT NULL" for f in SPLIT_SCHEMA.fields]
    conds.append("NOT isnan(arrival_delay_in_minutes)")
    return f"(SELECT * FROM {table} WHERE {' AND '.join(conds)})"


# ------------------------------------------------------------------ cleaning

def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows without any NULL or NaN."""
    return clean.drop_missing(tables.train(spark, folder))


DROP_MISSING_SQL = f"SELECT * FROM {complete_rows_sql('survey_train')}"


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible tenth of the training rows, decided by row_index and seed."""
    return clean.sample_rows(tables.train(spark, folder), "row_index", SAMPLE_FRACTION, SAMPLE_SEED)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with missing numerical values replaced by the column median."""
    return clean.impute_median(tables.train(spark, folder), NUMERICAL)


def _impute_sql() -> str:
    cols = []
    for f in SPLIT_SCHEMA.fields:
        c = f.name
        if c in NUMERICAL:
            med = f"(SELECT quantile_cont({_clean(c)}, 0.5) FROM survey_train)"
            fill = (f"CAST(round({med}) AS INTEGER)" if f.dataType.simpleString() == "int"
                    else med)
            cols.append(f"CASE WHEN {_clean(c)} IS NULL THEN {fill} ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM survey_train"


IMPUTE_MEDIAN_SQL = _impute_sql()


def replace_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with numerical values above the upper fence set to the median."""
    return clean.replace_outliers(tables.train(spark, folder), NUMERICAL)


def _rank_quantile(c: str, p: float, table: str = "survey_train") -> str:
    return (f"(SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS rk, count(*) OVER () AS n "
            f"FROM (SELECT {_clean(c)} AS v FROM {table}) WHERE v IS NOT NULL) "
            f"WHERE rk = greatest(1, CAST(ceil({p} * n) AS BIGINT)))")


def _outliers_sql() -> str:
    cols = []
    for f in SPLIT_SCHEMA.fields:
        c = f.name
        if c in NUMERICAL:
            q1, q2, q3 = (_rank_quantile(c, p) for p in (0.25, 0.5, 0.75))
            t = "INTEGER" if f.dataType.simpleString() == "int" else "DOUBLE"
            cols.append(f"CAST(CASE WHEN {_clean(c)} > {q3} + 1.5 * ({q3} - {q1}) THEN {q2} "
                        f"ELSE {_clean(c)} END AS {t}) AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM survey_train"


REPLACE_OUTLIERS_SQL = _outliers_sql()


# ------------------------------------------------------------------ encoders

def string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency codes of every text level of the training split."""
    return features.level_codes(tables.train(spark, folder), [*TEXT, LABEL])


STRING_INDEX_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, {c} AS level, count(*) AS rows,
  CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS INTEGER) AS level_index
FROM survey_train WHERE {c} IS NOT NULL GROUP BY {c}""" for c in [*TEXT, LABEL])


def frequency_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Validation text features replaced by their share of training rows."""
    enc = features.frequency_encode(tables.train(spark, folder), tables.val(spark, folder), TEXT)
    return enc.select(*KEYS, *[c + "_freq" for c in TEXT])


FREQUENCY_ENCODE_SQL = "SELECT row_index, id, " + ", ".join(
    f"coalesce((SELECT count(*) FROM survey_train t WHERE t.{c} IS NOT DISTINCT FROM v.{c}) "
    f"/ (SELECT count(*) FROM survey_train), 0.0) AS {c}_freq" for c in TEXT) + " FROM survey_val v"


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Numerical training columns as z-scores."""
    out = features.standardize(tables.train(spark, folder), NUMERICAL)
    return out.select(*KEYS, *[c + "_scaled" for c in NUMERICAL])


STANDARDIZE_SQL = "SELECT row_index, id, " + ", ".join(
    f"CASE WHEN (SELECT stddev_samp({_clean(c)}) FROM survey_train) > 0 THEN "
    f"({_clean(c)} - (SELECT avg({_clean(c)}) FROM survey_train)) / "
    f"(SELECT stddev_samp({_clean(c)}) FROM survey_train) END AS {c}_scaled"
    for c in NUMERICAL) + " FROM survey_train"


def quantile_bucketize(spark: SparkSession, folder: str) -> DataFrame:
    """Validation numbers bucketed by training deciles, out-of-range values included."""
    model = features.QuantileBucketizer(
        inputCols=NUMERICAL, outputCols=[c + "_bucket" for c in NUMERICAL]).fit(
        tables.train(spark, folder))
    return model.transform(tables.val(spark, folder)).select(
        *KEYS, *[c + "_bucket" for c in NUMERICAL])


def decile_bucket_sql(c: str, value: str, source: str) -> str:
    """DuckDB: number of training decile edges (inner, distinct) at or below ``value``."""
    deciles = " UNION ".join(_rank_quantile(c, p / 10, source) for p in range(11))
    return (f"CASE WHEN {value} IS NULL THEN NULL ELSE (SELECT count(*) FROM ("
            f"SELECT e FROM ({deciles}) AS d(e) WHERE e > (SELECT min({_clean(c)}) FROM {source}) "
            f"AND e < (SELECT max({_clean(c)}) FROM {source})) WHERE e <= {value}) END")


QUANTILE_BUCKETIZE_SQL = "SELECT row_index, id, " + ", ".join(
    f"CAST({decile_bucket_sql(c, _clean('v.' + c), 'survey_train')} AS INTEGER) AS {c}_bucket"
    for c in NUMERICAL) + " FROM survey_val v"


def bin_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Training passengers labelled child, adult or elderly on edges 0, 18, 65, 100."""
    df = tables.train(spark, folder).select(*KEYS, "age")
    return features.bin_fixed(df, "age", AGE_EDGES, AGE_GROUPS, "age_group")


BIN_FIXED_SQL = """
SELECT row_index, id, age,
  CASE WHEN age > 0 AND age <= 18 THEN 'child' WHEN age > 18 AND age <= 65 THEN 'adult'
       WHEN age > 65 AND age <= 100 THEN 'elderly' END AS age_group
FROM survey_train
"""


def bin_equal_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Training flights labelled low, medium or high distance by tertiles."""
    df = tables.train(spark, folder).select(*KEYS, "flight_distance")
    return features.bin_equal_frequency(df, "flight_distance", DISTANCE_GROUPS, "distance_group")


BIN_EQUAL_FREQUENCY_SQL = """
WITH e AS (SELECT min(flight_distance) AS lo, quantile_cont(flight_distance, 1/3) AS q1,
                  quantile_cont(flight_distance, 2/3) AS q2, max(flight_distance) AS hi
           FROM survey_train)
SELECT row_index, id, flight_distance,
  CASE WHEN flight_distance IS NULL THEN NULL
       WHEN flight_distance >= lo AND flight_distance <= q1 THEN 'low'
       WHEN flight_distance > q1 AND flight_distance <= q2 THEN 'medium'
       WHEN flight_distance > q2 AND flight_distance <= hi THEN 'high' END AS distance_group
FROM survey_train, e
"""


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """The wifi rating as one 0/1 indicator per declared level."""
    cat = tables.catalog(spark, folder)
    levels = declared_levels(cat, "inflight_wifi_service")
    df = tables.train(spark, folder).select(*KEYS, "inflight_wifi_service")
    out = features.one_hot(df, "inflight_wifi_service", levels)
    return out.drop("inflight_wifi_service")


def declared_levels(catalog: DataFrame, field: str) -> list[int]:
    """Integer levels a catalog field declares through its min and max."""
    row = catalog.where(F.col("field_name") == field).select("declared_min", "declared_max").first()
    if row is None or row[0] is None or row[1] is None:
        raise ValueError(f"field {field} declares no integer range")
    return list(range(int(row[0]), int(row[1]) + 1))


ONE_HOT_SQL = "SELECT row_index, id, " + ", ".join(
    f"coalesce(CAST(inflight_wifi_service = {k} AS INTEGER), 0) AS inflight_wifi_service_{k}"
    for k in range(6)) + " FROM survey_train"


# ------------------------------------------------------------------ fitted preparation

def _codes_sql(c: str, value: str, source: str) -> str:
    """DuckDB: frequency code of ``value`` among ``source`` levels; unseen gets the next code."""
    return (f"coalesce((SELECT k FROM (SELECT {c} AS lvl, row_number() OVER "
            f"(ORDER BY count(*) DESC, {c}) - 1 AS k FROM {source} GROUP BY {c}) WHERE lvl = {value}),"
            f" (SELECT count(DISTINCT {c}) FROM {source}))")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete training row's 22 answers as one array of doubles, in schema order."""
    train = clean.drop_missing(tables.train(spark, folder))
    model = features.fit_preparation([features.level_indexer(TEXT),
                                      features.AsIntegers(inputCols=[c + "_index" for c in TEXT])],
                                     train)
    coded = model.transform(train)
    names = [c + "_index" if c in TEXT else c for c in FEATURES]
    return coded.select(*KEYS, features.feature_array(names).alias("features"))


ASSEMBLE_FEATURES_SQL = "SELECT row_index, id, [" + ", ".join(
    f"CAST({_codes_sql(c, 't.' + c, complete_rows_sql('survey_train'))} AS DOUBLE)" if c in TEXT
    else f"CAST(t.{c} AS DOUBLE)" for c in FEATURES) + f"] AS features FROM {complete_rows_sql('survey_train')} t"


def _prepared(spark: SparkSession, folder: str, stages: list, suffix: str) -> DataFrame:
    train = clean.drop_missing(tables.train(spark, folder))
    val = clean.drop_missing(tables.val(spark, folder))
    model = features.fit_preparation([features.level_indexer([*TEXT, LABEL]),
                                      features.AsIntegers(
                                          inputCols=[c + "_index" for c in [*TEXT, LABEL]]),
                                      *stages], train)
    out = model.transform(val)
    return out.select(*KEYS, *[c + "_index" for c in TEXT], *RATINGS,
                      *[c + suffix for c in NUMERICAL], f"{LABEL}_index")


def prepare_discrete(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows with text codes, raw ratings and decile buckets fitted on training rows."""
    return _prepared(spark, folder, [features.QuantileBucketizer(
        inputCols=NUMERICAL, outputCols=[c + "_bucket" for c in NUMERICAL])], "_bucket")


def prepare_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows with text codes, raw ratings and z-scores fitted on training rows."""
    return _prepared(spark, folder, [features.Standardizer(
        inputCols=NUMERICAL, outputCols=[c + "_scaled" for c in NUMERICAL])], "_scaled")


def _prepared_sql(numeric: str) -> str:
    src = complete_rows_sql("survey_train")
    codes = [f"CAST({_codes_sql(c, 'v.' + c, src)} AS INTEGER) AS {c}_index" for c in TEXT]
    if numeric == "bucket":
        nums = [f"CAST({decile_bucket_sql(c, 'CAST(v.' + c + ' AS DOUBLE)', src)} AS INTEGER) AS {c}_bucket"
                for c in NUMERICAL]
    else:
        nums = [f"CASE WHEN (SELECT stddev_samp({c}) FROM {src}) > 0 THEN (v.{c} - "
                f"(SELECT avg({c}) FROM {src})) / (SELECT stddev_samp({c}) FROM {src}) END "
                f"AS {c}_scaled" for c in NUMERICAL]
    label = f"CAST({_codes_sql(LABEL, 'v.' + LABEL, src)} AS INTEGER) AS {LABEL}_index"
    return (f"SELECT v.row_index, v.id, {', '.join(codes)}, {', '.join('v.' + r for r in RATINGS)}, "
            f"{', '.join(nums)}, {label} FROM {complete_rows_sql('survey_val')} v")


PREPARE_DISCRETE_SQL = _prepared_sql("bucket")
PREPARE_SCALED_SQL = _prepared_sql("scaled")


# ------------------------------------------------------------------ feed labels

def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each unanswered feed record with the newest answer of the same response."""
    records = tables.feed(spark, folder).select(
        "response_id", "submitted_at", LABEL).dropDuplicates(["response_id", "submitted_at"])
    return clean.latest_label(records, "response_id", "submitted_at", LABEL)


ATTACH_LABELS_SQL = """
WITH r AS (SELECT DISTINCT response_id, submitted_at, satisfaction FROM survey_feed),
l AS (SELECT response_id, arg_max(submitted_at, submitted_at) AS label_submitted_at,
             arg_max(satisfaction, submitted_at) AS satisfaction
      FROM r WHERE satisfaction IS NOT NULL GROUP BY response_id)
SELECT r.response_id, r.submitted_at, l.label_submitted_at, l.satisfaction
FROM r JOIN l USING (response_id) WHERE r.satisfaction IS NULL
"""


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """The answers of both split files and the live feed, every stored row, in one table."""
    columns = [*FEATURES, LABEL]
    return clean.union_all([t.select(*columns) for t in (
        tables.train(spark, folder), tables.val(spark, folder), tables.feed(spark, folder))])


UNION_ALL_SQL = " UNION ALL ".join(
    f"SELECT {', '.join([*FEATURES, LABEL])} FROM {t}" for t in ("survey_train", "survey_val", "survey_feed"))


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of economy passengers who rated the wifi 2 and were not satisfied."""
    return clean.filter_equals(tables.train(spark, folder), {
        "cabin_class": "Eco", "inflight_wifi_service": 2, "satisfaction": "neutral or dissatisfied"})


FILTER_EQUALS_SQL = """SELECT * FROM survey_train WHERE cabin_class = 'Eco' AND inflight_wifi_service = 2
AND satisfaction = 'neutral or dissatisfied'"""


# ------------------------------------------------------------------ loading for an analysis

def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with the arrival delay in whole minutes and ratings as categories."""
    return clean.cast_columns(tables.train(spark, folder), {"arrival_delay_in_minutes": "int", **{c: "string" for c in RATINGS}})


WHOLE_ARRIVAL_DELAY_SQL = """CASE WHEN abs(arrival_delay_in_minutes) < 2147483648 AND NOT isnan(arrival_delay_in_minutes)
  THEN CAST(trunc(arrival_delay_in_minutes) AS INTEGER) END"""

CAST_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{WHOLE_ARRIVAL_DELAY_SQL} AS {c}" if c == "arrival_delay_in_minutes" else
    f"CAST({c} AS VARCHAR) AS {c}" if c in RATINGS else c for c in ALL_COLUMNS) + " FROM survey_train"


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows without identifiers and delays, as rule mining takes them."""
    return clean.drop_columns(tables.train(spark, folder), LEFT_OUT_OF_RULES)


DROP_COLUMNS_SQL = f"SELECT * EXCLUDE ({', '.join(LEFT_OUT_OF_RULES)}) FROM survey_train"


def features_and_label(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The training split's features, delays in whole minutes, and its label codes; both have ``row_index``."""
    whole = clean.cast_columns(clean.drop_columns(tables.train(spark, folder), ["id"]), {"arrival_delay_in_minutes": "int"})
    return features.split_features_label(whole, "row_index", FEATURES, LABEL)


def split_features_label(spark: SparkSession, folder: str) -> DataFrame:
    """The two tables of ``features_and_label``, reunited."""
    answers, labels = features_and_label(spark, folder)
    return answers.join(labels, "row_index")


SPLIT_FEATURES_LABEL_SQL = f"""
WITH codes AS (SELECT satisfaction, row_number() OVER (ORDER BY count(*) DESC, satisfaction) - 1 AS code
               FROM survey_train WHERE satisfaction IS NOT NULL GROUP BY satisfaction)
SELECT row_index, {", ".join(f"{WHOLE_ARRIVAL_DELAY_SQL} AS {c}" if c == "arrival_delay_in_minutes" else c for c in FEATURES)},
  CAST(code AS INTEGER) AS satisfaction_index
FROM survey_train LEFT JOIN codes USING (satisfaction)"""
