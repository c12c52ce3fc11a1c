"""Exact quantiles of any number of rows, by selecting the wanted ranks.

Rows are counted by value range.  Only the ranges in which a wanted rank falls
are split further, until each holds a single value.  So nothing is sorted, no
task ever holds all distinct values, and a value that most rows share costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylens.session import stored

#: Parts into which a range is split.
CELLS = 4096
#: Below this share of all rows, those in the ranges still open are written out and read instead.
FEW = 0.1
_LEAST_LN = 746.0  # makes the logarithm of every positive double positive


def values_at_ranks(rows: DataFrame, keys: Sequence[str], value: str, ranks: Callable[[Column], Sequence[Column]],
                    weight: str | None = None) -> DataFrame:
    """The values at given ranks of each group: ``keys..., n, values``.

    ``ranks`` maps a group's number of values to the wanted ranks, from 1 to n.  NULL and NaN values
    don't count.  ``weight`` names a column that says how many rows a row stands for.  Groups without
    values are left out.
    """
    x = F.col(value).cast("double")
    counted = F.col(weight) if weight else F.lit(1)
    rows = rows.select(F.struct(F.lit(0).alias("__all"), *keys).alias("group"), x.alias("x"), counted.alias("w")).where(
        x.isNotNull() & ~F.isnan(x))
    groups = rows.groupBy("group").agg(F.sum("w").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"))
    wanted = stored(groups.select("group", "n", "low", "high", F.col("n").alias("held"), F.lit(0).cast("long").alias("below"),
                                  F.posexplode(F.array(*[r.cast("long") for r in ranks(F.col("n"))])).alias("i", "rank")))
    for turn in count():
        is_open = F.col("low") < F.col("high")
        ranges = wanted.where(is_open).select("group", "low", "high", "held").distinct()
        held = ranges.agg(F.sum("held")).first()[0]
        if held is None:
            break
        part = [F.col("r.group") == F.col("v.group"), F.col("v.x") >= F.col("r.low"), F.col("v.x") <= F.col("r.high")]
        inside = rows.alias("v").join(ranges.alias("r"), part)
        if held <= FEW * wanted.where("i = 0").agg(F.sum("n")).first()[0]:
            rows = stored(inside.select("v.*"))
            inside = rows.alias("v").join(ranges.alias("r"), part)
        # The ends have cells of their own, so that each split gets on, whatever the values.
        low, high = _scaled(F.col("low"), turn), _scaled(F.col("high"), turn)
        share = F.try_divide(_scaled(F.col("x"), turn) - low, high - low)
        cell = (F.when(F.col("x") <= F.col("low"), 0).when(F.col("x") >= F.col("high"), CELLS + 1)
                .otherwise(1 + F.least(F.floor(share * CELLS), F.lit(CELLS - 1))))
        cells = (inside.select("r.group", "low", "high", "x", "w", cell.alias("cell")).groupBy("group", "low", "high", "cell")
                 .agg(F.sum("w").alias("held"), F.min("x").alias("cell_low"), F.max("x").alias("cell_high")))
        through = F.sum("held").over(Window.partitionBy("group", "low", "high").orderBy("cell"))
        cells = cells.withColumn("through", through).withColumnRenamed("held", "cell_held")
        chosen = (wanted.where(is_open).join(cells, ["group", "low", "high"])
                  .where((F.col("rank") - F.col("below") <= F.col("through"))
                         & (F.col("rank") - F.col("below") > F.col("through") - F.col("cell_held")))
                  .select("group", "n", F.col("cell_low").alias("low"), F.col("cell_high").alias("high"), F.col("cell_held").alias("held"),
                          (F.col("below") + F.col("through") - F.col("cell_held")).alias("below"), "i", "rank"))
        wanted = stored(wanted.where(~is_open).unionByName(chosen))
    found = F.transform(F.array_sort(F.collect_list(F.struct("i", "low"))), lambda v: v["low"])
    return wanted.groupBy("group", "n").agg(found.alias("values")).select(*[F.col(f"group.`{k}`") for k in keys], "n", "values")


def _scaled(x: Column, turn: int) -> Column:
    """Where a value lies in its range: on a linear scale, or by magnitude if that still varies after the first split."""
    low, high = F.abs("low"), F.abs("high")
    is_wide = (high > CELLS * low) | (low > CELLS * high)
    magnitude = F.signum(x) * (F.ln(F.abs(x)) + _LEAST_LN)
    linear = x / 2  # halves keep the width of a range finite
    return F.when(is_wide, F.coalesce(magnitude, F.lit(0.0))).otherwise(linear) if turn else linear


def discrete_quantiles(rows: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                       weight: str | None = None) -> DataFrame:
    """The value at rank max(1, ceil(p * n)) for each p: ``keys..., n, quantiles``."""
    found = values_at_ranks(rows, keys, value, lambda n: [F.greatest(F.lit(1), F.ceil(F.lit(float(p)) * n)) for p in probs], weight)
    return found.withColumnRenamed("values", "quantiles")


def interpolated_quantiles(rows: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                           weight: str | None = None) -> DataFrame:
    """The value at the 0-based position p * (n - 1), between its neighbours if need be: ``keys..., n, quantiles``."""
    def place(n: Column, p: float) -> Column:
        return F.lit(float(p)) * (n - 1)

    found = values_at_ranks(rows, keys, value, lambda n: [
        side(place(n, p)) + 1 for p in probs for side in (F.floor, F.ceil)], weight)
    between = []
    for i, p in enumerate(probs):
        low, high, at = F.col("values")[2 * i], F.col("values")[2 * i + 1], place(F.col("n"), p)
        between.append(F.when(low == high, low).otherwise(low + (at - F.floor(at)) * (high - low)))
    return found.select(*keys, "n", F.array(*between).alias("quantiles"))


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], interpolated: bool = False) -> DataFrame:
    """One row with an array of quantiles for each column, named like it; NULLs for a column without values."""
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
    find = interpolated_quantiles if interpolated else discrete_quantiles
    found = find(values, ["column_name"], "value", probs)
    nothing = F.array(*[F.lit(None).cast("double")] * len(probs))
    return found.agg(*[F.coalesce(F.max(F.when(F.col("column_name") == c, F.col("quantiles"))), nothing).alias(c) for c in columns])
