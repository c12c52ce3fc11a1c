"""Statistical column expressions: tail probabilities, moments, bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chi2_upper_tail(chi2: Column, dof: Column) -> Column:
    """P(X >= chi2) for a chi-square variable with ``dof`` degrees of freedom.

    Spark SQL has no incomplete gamma function, so this calls the regularised
    upper incomplete gamma Q(dof/2, chi2/2) of Apache Commons Math, which ships
    with Spark.  ``dof`` = 0 or ``chi2`` = 0 gives 1.  Use it on aggregated
    rows (one per column pair), never per input row.
    """
    q = F.java_method(F.lit("org.apache.commons.math3.special.Gamma"),
                      F.lit("regularizedGammaQ"),
                      dof.cast("double") / F.lit(2.0), chi2.cast("double") / F.lit(2.0))
    return F.when((dof <= 0) | (chi2 <= 0), F.lit(1.0)).otherwise(q.cast("double"))


def correlation_ratio(groups: DataFrame, pair: Sequence[str], n: str = "n", mean: str = "mean",
                      var_pop: str = "var_pop") -> DataFrame:
    """eta = sqrt(between-group SS / total SS) per ``pair`` from group moments.

    ``groups`` holds one row per pair and group with the group's size, mean
    and population variance, so the data is read once.  The grand mean comes
    from a window over the (few) groups of a pair, which keeps the between
    sum of squares free of cancellation.  Returns ``pair..., eta, rows``;
    eta is NULL when no row qualifies or the total sum of squares is 0.
    """
    w = Window.partitionBy(*pair)
    g = groups.where(F.col(n) > 0).withColumn(
        "__grand", F.sum(F.col(n) * F.col(mean)).over(w) / F.sum(F.col(n)).over(w))
    dev = F.col(mean) - F.col("__grand")
    out = g.groupBy(*pair).agg(
        F.sum(F.col(n) * dev * dev).alias("__between"),
        F.sum(F.col(n) * F.col(var_pop)).alias("__within"),
        F.sum(F.col(n)).cast("long").alias("rows"))
    total = F.col("__between") + F.col("__within")
    return out.select(*pair, F.when(total > 0, F.sqrt(F.col("__between") / total)).alias("eta"),
                      "rows")


def width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin number 1..bins over [lo, hi]; hi falls in the last bin."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((value - lo) / width).cast("int") + F.lit(1)
    return F.when(value.isNotNull(), F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def widened_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """[lo, hi], or [v - 0.5, v + 0.5] for a constant column."""
    same = lo == hi
    return (F.when(same, lo - F.lit(0.5)).otherwise(lo),
            F.when(same, hi + F.lit(0.5)).otherwise(hi))
