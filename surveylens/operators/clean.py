"""Cleaning: projections, missing values, imputation, outliers, sampling, unions.

Column statistics needed by a fix (medians, quartiles) are selected by rank and
joined back as a single broadcast row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylens.functions.columns import FLOATING, INTEGRAL, is_missing, one_row_join
from surveylens.functions.ranks import column_quantiles


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; rows that become equal all stay.  An unknown name fails."""
    if unknown := sorted(set(columns) - set(df.columns)):
        raise ValueError(f"no such columns: {unknown}")
    return df.drop(*columns)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Change columns' types in place; values that don't fit, NaN included, become NULL.

    Numbers turned into integers lose their fraction; integers turned into text stand in plain decimal.
    """
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating column, among ``columns`` (default all)."""
    names = list(columns) if columns is not None else df.columns
    keep = F.lit(True)
    for c in names:
        keep = keep & ~is_missing(df, c)
    return df.where(keep)


def filter_equals(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Rows matching every column = value condition; NULL never matches."""
    cond = F.lit(True)
    for c, v in conditions.items():
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return df.where(cond)


def keyed_uniform(key: str, seed: int) -> F.Column:
    """A number in [0, 1) that depends only on the seed and the row's key."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.col(key))
    return F.pmod(h, F.lit(1 << 53).cast("long")).cast("double") / float(1 << 53)


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample decided per key value, independent of partitioning.

    Rows sharing a key (for example repeated lines) are kept or dropped
    together, and a rerun with the same seed keeps the same rows.
    """
    return df.where(keyed_uniform(key, seed) < F.lit(fraction))


def _restore(expr: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, INTEGRAL):
        return F.round(expr).cast(dtype)
    return expr.cast(dtype)


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULL (and NaN) with the column's interpolated median.

    Integer columns round the median half up to keep their type.
    """
    medians = column_quantiles(df, columns, [0.5], interpolated=True).select(
        *[F.col(f"`{c}`")[0].alias(f"__m_{c}") for c in columns])
    joined = one_row_join(df, medians)
    fixes = {}
    for c in columns:
        dt = df.schema[c].dataType
        fill = _restore(F.col(f"__m_{c}"), dt)
        fixes[c] = F.when(is_missing(df, c), fill).otherwise(F.col(c))
    return joined.withColumns(fixes).select(*df.columns)


def replace_outliers(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Replace values above Q3 + whisker * (Q3 - Q1) by the median.

    Quartiles and median are taken by rank (the value at rank
    max(1, ceil(p*n))), so the replacement is one of the column's values.
    Missing values stay missing (NaN becomes NULL) and types are kept.
    """
    def clean(c):
        x = F.col(c).cast("double")
        return F.when(F.isnan(x), F.lit(None)).otherwise(x)

    quart = column_quantiles(df, columns, [0.25, 0.5, 0.75]).select(
        *[F.col(f"`{c}`").alias(f"__q_{c}") for c in columns])
    joined = one_row_join(df, quart)
    fixes = {}
    for c in columns:
        q = F.col(f"__q_{c}")
        fence = q[2] + F.lit(whisker) * (q[2] - q[0])
        x = clean(c)
        out = F.when(x > fence, q[1]).otherwise(x)
        fixes[c] = _restore(out, df.schema[c].dataType) if not isinstance(
            df.schema[c].dataType, FLOATING) else out.cast(df.schema[c].dataType)
    return joined.withColumns(fixes).select(*df.columns)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables in the first one's column order, keeping duplicates.

    Columns the first table lacks are dropped from the others.
    """
    first = frames[0]
    out = first
    for f in frames[1:]:
        out = out.unionByName(f.select(*first.columns))
    return out


def latest_label(records: DataFrame, key: str, version: str, label: str) -> DataFrame:
    """For each record without a label, the label of the newest labelled record of its key.

    ``records`` holds one row per record (key, version); the newest labelled
    version per key is found with a partial ``max_by`` aggregation, so a hot
    key never gathers its rows in one task.  Records whose key has no
    labelled version are left out.
    """
    labelled = records.where(F.col(label).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(F.col(version).alias("v"), F.col(label).alias("l")), F.col(version))
        .alias("__best"))
    missing = records.where(F.col(label).isNull()).select(key, version)
    return missing.join(labelled, key).select(
        key, version, F.col("__best.v").alias(f"label_{version}"), F.col("__best.l").alias(label))
