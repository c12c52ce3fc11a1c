"""How well columns separate the classes: heat-map cells, grids, box numbers.

The numbers behind the charts of a profiling notebook, computed as grouped
aggregates.  Every task first counts its own rows, for all pairs or triples
of columns, so the shuffle carries cell counts rather than rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.functions.columns import (
    count_pairs,
    join_on_keys,
    nan_to_null,
    numeric_long,
    one_row_join,
    pair_names,
    sized_broadcast,
    spread,
    unordered_pairs,
)
from surveylens.functions.ranks import column_quantiles, interpolated_quantiles
from surveylens.functions.stats import width_bin, widened_range
from surveylens.session import stored


def _levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL levels of each column as text: ``column_name, level``."""
    from surveylens.functions.columns import discrete_long
    return (discrete_long(df, columns).where(F.col("level").isNotNull())
            .select("column_name", "level").distinct())


def pair_target_rate(df: DataFrame, columns: Sequence[str], label: str, positive: str) -> DataFrame:
    """Per unordered column pair and level combination: rows and positive share.

    Levels of a column are its non-NULL values anywhere in the table; level
    combinations without rows are listed with 0 rows and share 0.
    """
    df = nan_to_null(df, columns)
    pairs = unordered_pairs(columns)
    found = count_pairs(df, columns, pairs, "string", F.col(label) == F.lit(positive))
    counts = found.select(pair_names(pairs, 0).alias("col_a"), pair_names(pairs, 1).alias("col_b"),
                          F.col("v0").alias("level_a"), F.col("v1").alias("level_b"),
                          "rows", F.col("marked").alias("__pos"))
    levels = _levels(df, columns)
    spark = df.sparkSession
    pair_df = spark.createDataFrame(pairs, "col_a string, col_b string")
    la = levels.select(F.col("column_name").alias("col_a"), F.col("level").alias("level_a"))
    lb = levels.select(F.col("column_name").alias("col_b"), F.col("level").alias("level_b"))
    grid = pair_df.join(la, "col_a").join(lb, "col_b")
    keys = ["col_a", "col_b", "level_a", "level_b"]
    return grid.join(counts, keys, "left").select(
        *keys, F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce(F.col("__pos") / F.col("rows"), F.lit(0.0)).alias("satisfied_share"))


def segment_rates(df: DataFrame, traits: Sequence[str], label: str, positive: str) -> DataFrame:
    """Rows and positive share of every segment, for every subset of ``traits``.

    Returns ``traits`` (the subset's names), one column per trait, rows, satisfied and satisfied_share.
    A trait outside the subset is NULL, and so is a missing value inside it; ``traits`` tells them apart.
    Rows are counted once by all traits; the subsets add up these counts.
    """
    finest = df.groupBy(*traits).agg(F.count(F.lit(1)).alias("__n"), F.count_if(F.col(label) == F.lit(positive)).alias("__k"))
    cube = finest.cube(*traits).agg(F.sum("__n").alias("rows"), F.sum("__k").alias("satisfied"), F.grouping_id().alias("__left_out"))
    # The first trait has the highest bit of the grouping id; a set bit means left out.
    named = [F.when(F.getbit("__left_out", F.lit(len(traits) - 1 - i)) == 0, F.lit(t)) for i, t in enumerate(traits)]
    # Without rows, the empty subset still has its total.
    return cube.where("rows > 0").select(
        F.array_compact(F.array(*named)).alias("traits"), *traits, "rows", "satisfied",
        (F.col("satisfied") / F.col("rows")).alias("satisfied_share"))


def _bin_columns(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Add ``__bin_<c>``: equal-width bin of each column over its whole-table range."""
    df = nan_to_null(df, columns)
    stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"__lo_{c}") for c in columns],
                   *[F.max(F.col(c).cast("double")).alias(f"__hi_{c}") for c in columns])
    joined = one_row_join(df, stats)
    exprs = {}
    for c in columns:
        lo, hi = widened_range(F.col(f"__lo_{c}"), F.col(f"__hi_{c}"))
        exprs[f"__bin_{c}"] = width_bin(F.col(c).cast("double"), lo, hi, bins)
    return joined.withColumns(exprs)


def numeric_grid_density(df: DataFrame, columns: Sequence[str], label: str, bins: int = 20,
                         arity: int = 2) -> DataFrame:
    """Class counts on a bins^arity grid for every combination of ``arity`` columns.

    Each column is binned once over its whole-table range; combinations keep
    schema order.  Only occupied cells are returned.
    """
    names = "abc"[:arity]
    combos = list(combinations(columns, arity))
    binned = _bin_columns(df, columns, bins)
    cells = F.array(*[F.struct(*[F.lit(c).alias(f"col_{n}") for c, n in zip(combo, names)],
                               *[F.col(f"__bin_{c}").alias(f"bin_{n}") for c, n in zip(combo, names)])
                      for combo in combos])
    ex = spread(binned).select(F.col(label), F.explode(cells).alias("__c")).select(label, "__c.*")
    cond = None
    for n in names:
        nn = F.col(f"bin_{n}").isNotNull()
        cond = nn if cond is None else cond & nn
    keys = [f"col_{n}" for n in names] + [f"bin_{n}" for n in names] + [label]
    return ex.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def box_stats_by_class(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per column and class.

    Missing values are first replaced by the column's overall median.
    Quartiles interpolate linearly; whiskers are the extreme values inside
    the 1.5 IQR fences and outliers are counted outside them.
    """
    df = nan_to_null(df, columns)
    medians = column_quantiles(df, columns, [0.5], interpolated=True).select(
        *[F.col(f"`{c}`")[0].alias(f"__m_{c}") for c in columns])
    filled = one_row_join(df.select(label, *columns), medians).select(
        label, *[F.coalesce(F.col(c).cast("double"), F.col(f"__m_{c}")).alias(c) for c in columns])
    long = numeric_long(filled, columns, keep=[label]).where(F.col("value").isNotNull())
    keys = ["column_name", label]
    quart = interpolated_quantiles(long, keys, "value", [0.25, 0.5, 0.75])
    quart = quart.select(*keys, F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"),
                         F.col("quantiles")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    # One row per column and class, broadcast after counting.
    quart = sized_broadcast(quart)
    marked = long.join(quart, keys).withColumn(
        "__in", (F.col("value") >= low_fence) & (F.col("value") <= high_fence))
    whiskers = marked.groupBy(*keys).agg(
        F.min(F.when(F.col("__in"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("__in"), F.col("value"))).alias("whisker_high"),
        F.count_if(~F.col("__in")).cast("long").alias("outliers"))
    return quart.join(whiskers, keys).select(
        "column_name", label, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def numeric_by_category(df: DataFrame, discrete: Sequence[str], measures: Sequence[str],
                        label: str) -> DataFrame:
    """Count, mean and five-number summary of each measure per level and class.

    NULL is a level of its own; quartiles interpolate linearly.
    """
    df = nan_to_null(df, [*discrete, *measures])
    cats = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
                     for c in discrete])
    meas = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                     for m in measures])
    ex = (spread(df).select(label, F.explode(cats).alias("__c"), meas.alias("__m"))
          .select(label, "__c.*", F.explode("__m").alias("__mm"))
          .select("column_name", "level", label, "__mm.measure", "__mm.value"))
    keys = ["column_name", "level", label, "measure"]
    # Count each distinct value first: the quartiles are then selected among far fewer rows.
    counts = stored(ex.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("__r")))
    stats = counts.groupBy(*keys).agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("__r"))).alias("count"),
        (F.sum(F.col("value") * F.col("__r"))
         / F.sum(F.when(F.col("value").isNotNull(), F.col("__r")))).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = interpolated_quantiles(counts, keys, "value", [0.25, 0.5, 0.75], "__r").select(*keys, "quantiles")
    return join_on_keys(stats, quart, keys, "left").select(
        *keys, F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "min",
        F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"), "max")
