"""Data-quality jobs: typed ingest, catalog conformance, quarantine, unseen values, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.operators import quality
from surveylens.plans import tables
from surveylens.session import job_dir
from surveylens.sources import storage
from surveylens.sources.survey import (
    DISCRETE,
    FEATURES,
    SPLIT_SCHEMA,
    TEXT,
    ingest_splits,
    parse_csv_lines,
    read_table,
    table_path,
)

SPLIT_COLUMNS = SPLIT_SCHEMA.fieldNames()


def _paths(folder: str) -> dict[str, str]:
    return {"train": table_path(folder, "survey_train"), "val": table_path(folder, "survey_val")}


def ingest_survey_files(spark: SparkSession, folder: str) -> DataFrame:
    """Both split files, schema-checked, as one typed table with a split column."""
    paths = _paths(folder)
    out = job_dir(spark, "survey_table", *paths.values())
    return ingest_splits(spark, paths, out)


INGEST_SURVEY_FILES_SQL = (
    "SELECT * REPLACE (CASE WHEN isnan(arrival_delay_in_minutes) THEN NULL "
    "ELSE arrival_delay_in_minutes END AS arrival_delay_in_minutes), 'train' AS split "
    "FROM survey_train UNION ALL "
    "SELECT * REPLACE (CASE WHEN isnan(arrival_delay_in_minutes) THEN NULL "
    "ELSE arrival_delay_in_minutes END AS arrival_delay_in_minutes), 'val' AS split "
    "FROM survey_val")


def _rules(spark: SparkSession, folder: str) -> list[quality.FieldRule]:
    return quality.catalog_rules(tables.catalog(spark, folder), roles=["feature", "label"],
                                 columns=SPLIT_COLUMNS)


def field_conformance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog field and split: NULLs, out-of-range values, undeclared levels."""
    return quality.conformance_report(tables.both(spark, folder), _rules(spark, folder))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write rows that break the field catalog with their reasons, and the clean rows."""
    rules = quality.catalog_rules(tables.catalog(spark, folder), columns=SPLIT_COLUMNS)
    paths = _paths(folder)
    out = job_dir(spark, "quarantine", table_path(folder, "field_catalog"), *paths.values())
    bad, _ = quality.quarantine(tables.both(spark, folder), rules, out)
    return spark.read.parquet(bad)


def unseen_levels_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validation values never seen in training: new levels and out-of-range numbers."""
    numbers = [c for c in FEATURES if c not in TEXT]
    return quality.unseen_values(tables.train(spark, folder), tables.val(spark, folder),
                                 TEXT, numbers)


def split_distribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Level shares of each discrete feature in training against validation."""
    return quality.level_shift(tables.both(spark, folder), DISCRETE, "split", "train", "val")


SPLIT_DISTRIBUTION_SHIFT_SQL = "\nUNION ALL\n".join(f"""
SELECT column_name, level, train_rows, val_rows, train_share, val_share, abs_diff,
  0.5 * sum(abs_diff) OVER (PARTITION BY column_name) AS total_variation
FROM (SELECT '{c}' AS column_name, level, train_rows, val_rows,
        train_rows / (SELECT count(*) FROM survey_train) AS train_share,
        val_rows / (SELECT count(*) FROM survey_val) AS val_share,
        abs(val_rows / (SELECT count(*) FROM survey_val)
            - train_rows / (SELECT count(*) FROM survey_train)) AS abs_diff
      FROM (SELECT level, count(*) FILTER (WHERE s = 'train') AS train_rows,
                   count(*) FILTER (WHERE s = 'val') AS val_rows
            FROM (SELECT CAST({c} AS VARCHAR) AS level, 'train' AS s FROM survey_train
                  UNION ALL SELECT CAST({c} AS VARCHAR), 'val' FROM survey_val)
            GROUP BY level))""" for c in DISCRETE)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows from the lines of the CSV export; broken lines are written aside, unchanged."""
    parsed = parse_csv_lines(read_table(spark, folder, "survey_export"))
    broken = parsed.where(F.col("record").isNull()).select("split", "line_number", "line")
    out = job_dir(spark, "csv_scan", table_path(folder, "survey_export")) + "/broken_lines"
    storage.replace(broken, broken.write, out)
    return parsed.where(F.col("record").isNotNull()).select("split", "record.*")


UNSEEN_LEVELS_CHECK_SQL = "\nUNION ALL\n".join(
    [f"""
SELECT '{c}' AS column_name, {c} AS value, 'new_level' AS kind, count(*) AS val_rows
FROM survey_val WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM survey_train WHERE {c} IS NOT NULL)
GROUP BY {c}""" for c in TEXT]
    + [f"""
SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value,
  CASE WHEN {c} < (SELECT min({c}) FROM survey_train) THEN 'below_range' ELSE 'above_range' END AS kind,
  count(*) AS val_rows
FROM survey_val WHERE {c} < (SELECT min({c}) FROM survey_train)
   OR {c} > (SELECT max({c}) FROM survey_train)
GROUP BY ALL""" for c in FEATURES if c not in TEXT and c != "arrival_delay_in_minutes"]
    + ["""
SELECT 'arrival_delay_in_minutes' AS column_name, CAST(v AS VARCHAR) AS value,
  CASE WHEN v < lo THEN 'below_range' ELSE 'above_range' END AS kind, count(*) AS val_rows
FROM (SELECT CASE WHEN isnan(arrival_delay_in_minutes) THEN NULL ELSE arrival_delay_in_minutes END AS v
      FROM survey_val),
     (SELECT min(x) AS lo, max(x) AS hi FROM (SELECT CASE WHEN isnan(arrival_delay_in_minutes) THEN NULL
                                               ELSE arrival_delay_in_minutes END AS x FROM survey_train))
WHERE v < lo OR v > hi GROUP BY ALL"""])





def _catalog_value(field: str, attribute: str) -> str:
    return f"(SELECT {attribute} FROM field_catalog WHERE field_name = '{field}')"


def _breaks_sql(f) -> tuple[str, str]:
    """DuckDB conditions: the value is out of the declared range / not a declared level."""
    t = f.dataType.simpleString()
    x = (f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END" if t == "double" else f.name)
    lo, hi = _catalog_value(f.name, "declared_min"), _catalog_value(f.name, "declared_max")
    allowed = _catalog_value(f.name, "allowed_values")
    if t == "string":
        rng = "FALSE"
    else:
        rng = f"coalesce({x} < {lo}, FALSE) OR coalesce({x} > {hi}, FALSE)"
    lvl = (f"coalesce({x} IS NOT NULL AND {allowed} IS NOT NULL AND "
           f"NOT list_contains({allowed}, CAST({x} AS VARCHAR)), FALSE)")
    return rng, lvl


def _conformance_sql() -> str:
    parts = []
    for split in ("train", "val"):
        for f in SPLIT_SCHEMA.fields:
            if f.name in ("row_index", "id"):
                continue
            t = f.dataType.simpleString()
            x = (f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END" if t == "double"
                 else f.name)
            rng, lvl = _breaks_sql(f)
            parts.append(
                f"SELECT '{f.name}' AS field_name, '{split}' AS split, count(*) AS rows, "
                f"count(*) FILTER (WHERE {x} IS NULL) AS nulls, "
                f"count(*) FILTER (WHERE {rng}) AS out_of_range, "
                f"count(*) FILTER (WHERE {lvl}) AS unknown_level, "
                f"count(DISTINCT {x}) AS distinct_values FROM survey_{split} "
                f"WHERE (SELECT role FROM field_catalog WHERE field_name = '{f.name}') "
                f"IN ('feature', 'label') OR false")
    return "\nUNION ALL\n".join(parts)


FIELD_CONFORMANCE_REPORT_SQL = _conformance_sql()


def _quarantine_sql() -> str:
    parts = []
    for split in ("train", "val"):
        names = []
        for f in SPLIT_SCHEMA.fields:
            rng, lvl = _breaks_sql(f)
            names.append(f"CASE WHEN ({rng}) OR ({lvl}) THEN '{f.name}' END")
        parts.append(f"SELECT '{split}' AS split, row_index, id, "
                     f"list_sort(list_filter([{', '.join(names)}], lambda v: v IS NOT NULL)) AS reasons "
                     f"FROM survey_{split}")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE len(reasons) > 0"


QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()
