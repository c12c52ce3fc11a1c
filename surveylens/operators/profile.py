"""Univariate profiling: shapes, missing values, quantiles, summaries, counts.

Each function reads its input once.  Column-wise statistics are computed in
a single aggregation over all requested columns (or over the long form made
by one ``unpivot``), with partial aggregation before the shuffle, so the cost
does not grow with one job per column and hot values never meet in one task
as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylens.functions.columns import (
    INTEGRAL,
    discrete_long,
    is_missing,
    nan_to_null,
    numeric_long,
    sized_broadcast,
    spread,
)
from surveylens.functions.ranks import column_quantiles, interpolated_quantiles
from surveylens.functions.stats import width_bin, widened_range
from surveylens.session import stored


def _inline(df: DataFrame, structs: list) -> DataFrame:
    """Aggregate ``structs`` (one per column) into one row, then one row per column."""
    return df.agg(F.array(*structs).alias("__s")).select(F.inline("__s"))


def _each_column(one_row: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """One row per column from a row that has a value under each column's name."""
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias(value)) for c in columns])))


# --------------------------------------------------------------------------- scales

def infer_scales(df: DataFrame, columns: Sequence[str], max_ordinal_levels: int = 6) -> DataFrame:
    """Class each column as nominal, ordinal or numerical.

    Text is nominal; an integral column with at most ``max_ordinal_levels``
    distinct values (NULL counting as one) is ordinal; any other numeric
    column is numerical.  NaN counts as NULL.  Returns
    ``column_name, data_type, distinct_values, scale``.
    """
    df = nan_to_null(df, columns)
    structs = []
    for c in columns:
        dt = df.schema[c].dataType
        distinct = (F.count_distinct(F.col(c))
                    + F.max(F.col(c).isNull().cast("int"))).cast("long")
        if isinstance(dt, T.StringType):
            scale = F.lit("nominal")
        elif isinstance(dt, INTEGRAL):
            scale = F.when(distinct <= max_ordinal_levels, F.lit("ordinal")).otherwise(
                F.lit("numerical"))
        elif isinstance(dt, T.NumericType):
            scale = F.lit("numerical")
        else:
            raise ValueError(f"column {c} has unsupported type {dt.simpleString()}")
        structs.append(F.struct(F.lit(c).alias("column_name"),
                                F.lit(dt.simpleString()).alias("data_type"),
                                F.coalesce(distinct, F.lit(0).cast("long")).alias("distinct_values"),
                                scale.alias("scale")))
    return _inline(df, structs)


def scales_of(df: DataFrame, columns: Sequence[str], max_ordinal_levels: int = 6) -> dict[str, str]:
    """Column name to scale, as plan-time metadata (one small row per column)."""
    rows = infer_scales(df, columns, max_ordinal_levels).collect()
    return {r["column_name"]: r["scale"] for r in rows}


def select_by_scale(df: DataFrame, columns: Sequence[str], scales: Sequence[str],
                    max_ordinal_levels: int = 6) -> DataFrame:
    """Keep the columns of the requested scales: request order, then schema order."""
    found = scales_of(df, columns, max_ordinal_levels)
    chosen = [c for s in scales for c in columns if found[c] == s]
    return df.select(*chosen)


# --------------------------------------------------------------------------- shape

def table_shape(df: DataFrame, columns: Sequence[str], split: str = "split") -> DataFrame:
    """Stored rows, distinct rows and column count per split."""
    rows = df.groupBy(split).agg(F.count(F.lit(1)).alias("rows"))
    distinct = (df.select(split, *columns).distinct().groupBy(split)
                .agg(F.count(F.lit(1)).alias("distinct_rows")))
    return (rows.join(distinct, split)
            .select(split, "rows", "distinct_rows", F.lit(len(columns)).alias("columns")))


def class_distribution(df: DataFrame, label: str, split: str = "split") -> DataFrame:
    """Rows and share per class in each split; flags the majority class."""
    counts = df.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows"))
    per_split = Window.partitionBy(split)
    order = Window.partitionBy(split).orderBy(F.col("rows").desc(), F.col(label).asc_nulls_last())
    return counts.select(
        split, label, "rows",
        (F.col("rows") / F.sum("rows").over(per_split)).alias("share"),
        (F.row_number().over(order) == 1).alias("is_majority"))


def missing_counts(df: DataFrame, columns: Sequence[str], split: str = "split") -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per split and column."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(df, c)).alias(c) for c in columns]
    wide = df.groupBy(split).agg(*aggs)
    long = wide.unpivot([split, "__rows"], list(columns), "column_name", "missing")
    return long.select(split, "column_name", F.col("missing").cast("long").alias("missing"),
                       (F.col("missing") / F.col("__rows")).alias("share"))


# --------------------------------------------------------------------------- quantiles

def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """The value at rank max(1, ceil(p*n)) of each column's n non-NULL values."""
    wide = _each_column(column_quantiles(df, columns, probs), columns, "__v")
    plit = F.array(*[F.lit(float(p)) for p in probs])
    return wide.select("column_name", F.posexplode(plit).alias("__i", "p"), "__v").select(
        "column_name", "p", F.try_element_at("__v", F.col("__i") + 1).alias("value"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch, rank error at most 1/accuracy of n."""
    df = nan_to_null(df, columns)
    plit = F.array(*[F.lit(float(p)) for p in probs])
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.percentile_approx(F.col(c).cast("double"), plit, accuracy).alias("__v"))
               for c in columns]
    wide = _inline(df, structs)
    return wide.select("column_name", F.posexplode(plit).alias("__i", "p"), "__v").select(
        "column_name", "p", F.try_element_at("__v", F.col("__i") + 1).alias("value"))


def interpolated_quartiles(c):
    """q1, median, q3 by linear interpolation between order statistics."""
    return F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))


# --------------------------------------------------------------------------- summaries

def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column."""
    df = nan_to_null(df, columns)
    structs = []
    for c in columns:
        x = F.col(c).cast("double")
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")))
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75], interpolated=True)
    out = _inline(df, structs).join(_each_column(quartiles, columns, "__q"), "column_name")
    return out.select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"), "max")


def ordinal_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, range, interpolated quartiles and mode (smallest on ties) per column."""
    df = nan_to_null(df, columns)
    structs = [F.struct(
        F.lit(c).alias("column_name"), F.count(c).alias("count"),
        F.min(c).cast("int").alias("min"), interpolated_quartiles(F.col(c)).alias("__q"),
        F.max(c).cast("int").alias("max"), F.mode(c, True).cast("int").alias("mode"))
        for c in columns]
    out = _inline(df, structs)
    return out.select("column_name", "count", "min", F.col("__q")[0].alias("q1"),
                      F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"),
                      "max", "mode")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per level of each column; NULL (and NaN) is a level of its own."""
    df = nan_to_null(df, columns)
    return (discrete_long(df, columns).groupBy("column_name", "level")
            .agg(F.count(F.lit(1)).alias("rows")))


def _entropy_parts(counts: DataFrame) -> DataFrame:
    """Per column, from non-NULL level counts: n, k and entropy in nats."""
    nn = F.col("level").isNotNull()
    agg = counts.groupBy("column_name").agg(
        F.sum(F.when(nn, F.col("rows"))).alias("__n"),
        F.count_if(nn).cast("long").alias("levels"),
        F.sum(F.when(nn, F.col("rows") * F.log(F.col("rows")))).alias("__s"))
    n = F.col("__n").cast("double")
    entropy = (F.when(n.isNull() | (n == 0), F.lit(None).cast("double"))
               .when(F.col("levels") <= 1, F.lit(0.0))
               .otherwise(F.greatest(F.lit(0.0), F.log(n) - F.col("__s") / n)))
    max_entropy = (F.when(n.isNull() | (n == 0), F.lit(None).cast("double"))
                   .when(F.col("levels") <= 1, F.lit(0.0))
                   .otherwise(F.log(F.col("levels").cast("double"))))
    return agg.select("column_name", F.col("__n").cast("long").alias("count"), "levels",
                      F.least(entropy, max_entropy).alias("entropy"),
                      max_entropy.alias("max_entropy"))


def column_entropy(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shannon entropy (nats) over non-NULL values, with its maximum ln k."""
    return _entropy_parts(value_counts(df, columns)).select(
        "column_name", "levels", "entropy", "max_entropy")


def nominal_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, levels, mode (first by code point on ties), entropy and maximum entropy."""
    counts = value_counts(df, columns)
    modes = (counts.where(F.col("level").isNotNull()).groupBy("column_name")
             .agg(F.min_by("level", F.struct(-F.col("rows"), F.col("level"))).alias("mode")))
    parts = _entropy_parts(counts)
    return parts.join(modes, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0).cast("long")).alias("count"), "levels",
        "mode", "entropy", "max_entropy")


def approx_distinct_levels(df: DataFrame, columns: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.approx_count_distinct(c, rsd).cast("long").alias("distinct_estimate"))
               for c in columns]
    return _inline(df, structs)


# --------------------------------------------------------------------------- histograms

def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20,
              by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histograms per column (and per ``by`` group), empty bins included.

    Bins cover [min, max] of the group's non-NULL values; the maximum falls in
    the last bin and a constant column is widened to [v - 0.5, v + 0.5].
    Returns ``column_name, by..., bin, lower, upper, rows``.
    """
    by = list(by)
    long = numeric_long(df, columns, keep=by).where(F.col("value").isNotNull())
    keys = ["column_name", *by]
    stats = long.groupBy(*keys).agg(F.min("value").alias("__lo0"), F.max("value").alias("__hi0"))
    lo, hi = widened_range(F.col("__lo0"), F.col("__hi0"))
    stats = stats.select(*keys, lo.alias("__lo"), hi.alias("__hi"))
    # One stats row per column and group, broadcast after counting.
    stats = sized_broadcast(stats)
    binned = long.join(stats, keys).select(
        *keys, width_bin(F.col("value"), F.col("__lo"), F.col("__hi"), bins).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("rows"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    grid = stats.select(*keys, "__lo", "__hi",
                        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin",
        (F.col("__lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("__hi"))
        .otherwise(F.col("__lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))


# --------------------------------------------------------------------------- per class

def value_counts_by_class(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Rows per column, level and class, with 0 where only another class has the level.

    The zero fill pivots the (small) aggregated counts on the class values,
    so no join of levels against classes is needed.
    """
    df = nan_to_null(df, columns)
    counts = (discrete_long(df, columns, keep=[label]).groupBy("column_name", "level", label)
              .agg(F.count(F.lit(1)).alias("rows")))
    classes = [r[0] for r in df.select(label).distinct().orderBy(label).collect()]
    names = [f"__c{i}" for i in range(len(classes))]
    wide = (counts.withColumn("__k", F.coalesce(
        *[F.when(F.col(label).eqNullSafe(F.lit(k)), F.lit(nm)) for k, nm in zip(classes, names)]))
        .groupBy("column_name", "level").pivot("__k", names).agg(F.sum("rows")))
    long = wide.select("column_name", "level", F.explode(F.array(*[
        F.struct(F.lit(k).cast("string").alias(label),
                 F.coalesce(F.col(nm), F.lit(0)).cast("long").alias("rows"))
        for k, nm in zip(classes, names)])).alias("__x"))
    return long.select("column_name", "level", f"__x.{label}", "__x.rows")


# --------------------------------------------------------------------------- report

def profile_report(df: DataFrame, features: Sequence[str], max_ordinal_levels: int = 6) -> DataFrame:
    """Scale, missing values, distinct values, range, centre and mode per feature.

    Everything comes from one shuffle of (column, value) counts: counts,
    range and mean aggregate them, the median is selected by rank among the
    counted values, and the scale follows
    ``infer_scales``.  ``mode`` is the most frequent value as text, ties
    going to the smallest (numerically for numbers).
    """
    df = nan_to_null(df, features)
    types = {c: df.schema[c].dataType for c in features}
    for c, dt in types.items():
        if not isinstance(dt, (T.StringType, T.NumericType)):
            raise ValueError(f"column {c} has unsupported type {dt.simpleString()}")
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"),
        (F.lit(None).cast("double") if isinstance(types[c], T.StringType)
         else F.col(c).cast("double")).alias("num")) for c in features])
    counts = stored(spread(df).select(F.explode(cells).alias("__c")).select("__c.*")
                    .groupBy("column_name", "text", "num").agg(F.count(F.lit(1)).alias("rows")))
    present = F.col("text").isNotNull()
    summary = counts.groupBy("column_name").agg(
        F.sum(F.when(present, F.col("rows"))).alias("non_null"),
        F.sum(F.when(~present, F.col("rows"))).alias("missing"),
        F.count_if(present).cast("long").alias("distinct_values"),
        F.max((~present).cast("int")).alias("__has_null"),
        F.min("num").alias("min"), F.max("num").alias("max"),
        (F.sum(F.col("num") * F.col("rows")) / F.sum(F.when(F.col("num").isNotNull(),
                                                            F.col("rows")))).alias("mean"),
        F.min_by("text", F.when(present, F.struct(-F.col("rows"), F.col("num"), F.col("text"))))
        .alias("mode"))
    medians = interpolated_quantiles(counts, ["column_name"], "num", [0.5], "rows").select("column_name", "quantiles")
    kinds = df.sparkSession.createDataFrame(
        [(c, "text" if isinstance(t, T.StringType) else
          "integral" if isinstance(t, INTEGRAL) else "numeric") for c, t in types.items()],
        "column_name string, kind string")
    distinct_all = F.col("distinct_values") + F.coalesce(F.col("__has_null"), F.lit(0))
    scale = (F.when(F.col("kind") == "text", F.lit("nominal"))
             .when((F.col("kind") == "integral") & (distinct_all <= max_ordinal_levels),
                   F.lit("ordinal"))
             .otherwise(F.lit("numerical")))
    out = kinds.join(summary, "column_name", "left").join(medians, "column_name", "left")
    return out.select(
        "column_name", scale.alias("scale"),
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min", "max", "mean", F.col("quantiles")[0].alias("median"), "mode")
