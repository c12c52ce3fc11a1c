"""Encoding and feature preparation as Spark ML stages.

Fitted preparation is a ``pyspark.ml`` Estimator that learns from training
rows only and returns a Model applying the same rule to any split, so it
composes in ``Pipeline`` and is re-fitted inside each cross-validation fold.
What a model keeps is small (quantile edges, means, level lists); applying it
is a projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import StringIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.functions.columns import FLOATING, nan_to_null, one_row_join, sized_broadcast
from surveylens.functions.ranks import column_quantiles
from surveylens.sources import storage

DECILES = [i / 10 for i in range(11)]


# --------------------------------------------------------------------------- level codes

def level_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Integer code of every non-NULL level: 0 for the most frequent, ties by code point.

    Returns ``column_name, level, rows, level_index``; the window runs over
    the aggregated levels of one column.
    """
    from surveylens.functions.columns import discrete_long
    counts = (discrete_long(df, columns).where(F.col("level").isNotNull())
              .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("level").asc())
    return counts.withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))


def split_features_label(df: DataFrame, key: str, features: Sequence[str], label: str) -> tuple[DataFrame, DataFrame]:
    """Features and coded label as two tables that ``key`` reunites.

    The first has a row for each row of ``df``, the second (key, ``<label>_index``) one for each key,
    so that repeated rows don't multiply when the two are joined.  Codes are those of ``level_codes``;
    a NULL label has none.
    """
    codes = level_codes(df, [label]).select(F.col("level").alias(label), F.col("level_index").alias(label + "_index"))
    # A few labels hold all rows: shuffling by label would gather them in a few tasks.
    labels = df.select(key, label).distinct().join(sized_broadcast(codes), label, "left")
    return df.select(key, *features), labels.select(key, label + "_index")


def level_indexer(columns: Sequence[str], suffix: str = "_index") -> StringIndexer:
    """MLlib indexer: most frequent level 0, equal counts alphabetical, unseen levels last."""
    return StringIndexer(inputCols=list(columns), outputCols=[c + suffix for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


class AsIntegers(Transformer, HasInputCols):
    """Cast columns to integers in place, dropping ML attribute metadata.

    Downstream learners then treat the codes as plain continuous numbers.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: F.col(c).cast("int").alias(c, metadata={})
                                    for c in self.getInputCols()})


# --------------------------------------------------------------------------- quantile buckets

class _BucketParams(HasInputCols, HasOutputCols):
    probabilities = Param(Params._dummy(), "probabilities", "quantile probabilities for edges",
                          typeConverter=TypeConverters.toListFloat)


class QuantileBucketizer(Estimator, _BucketParams):
    """Bucket numbers by exact quantiles of the training values.

    Edges are the values at rank max(1, ceil(p*n)) for the given
    probabilities, de-duplicated, without the smallest and the largest.  A
    value's bucket is the number of edges at or below it, so values outside
    the training range still get the first or last bucket.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, probabilities=DECILES):
        super().__init__()
        self._setDefault(probabilities=DECILES)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "QuantileBucketizerModel":
        cols = self.getInputCols()
        probs = self.getOrDefault(self.probabilities)
        row = column_quantiles(dataset, cols, probs).first()
        edges = []
        for c in cols:
            qs = sorted(set(v for v in row[c] if v is not None))
            edges.append([float(v) for v in qs[1:-1]])
        model = QuantileBucketizerModel(inputCols=cols, outputCols=self.getOutputCols())
        model.edges = edges
        return model


class QuantileBucketizerModel(Model, HasInputCols, HasOutputCols):
    edges: list[list[float]]

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)
        self.edges = []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = {}
        for c, o, edges in zip(self.getInputCols(), self.getOutputCols(), self.edges):
            x = F.col(c)
            if isinstance(dataset.schema[c].dataType, FLOATING):
                x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
            if edges:
                count = reduce(lambda a, b: a + b, [(x >= F.lit(e)).cast("int") for e in edges])
            else:
                count = F.lit(0)
            out[o] = F.when(x.isNotNull(), count).cast("int")
        return dataset.withColumns(out)

    def copy(self, extra=None):
        that = super().copy(extra)
        that.edges = [list(e) for e in self.edges]
        return that


    def save(self, spark: SparkSession, path: str) -> None:
        """Write the edges to the folder ``path``."""
        rows = list(zip(self.getInputCols(), self.getOutputCols(), self.edges))
        df = spark.createDataFrame(rows, "input string, output string, edges array<double>")
        storage.replace(df, df.coalesce(1).write, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QuantileBucketizerModel":
        rows = spark.read.parquet(path).collect()
        model = cls(inputCols=[r["input"] for r in rows], outputCols=[r["output"] for r in rows])
        model.edges = [list(r["edges"]) for r in rows]
        return model


# --------------------------------------------------------------------------- standardisation

class Standardizer(Estimator, HasInputCols, HasOutputCols):
    """(x - training mean) / training sample standard deviation, per column.

    A column whose deviation is 0 or undefined scales to NULL.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        clean = nan_to_null(dataset.select(*cols))
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                     F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")]
        row = clean.agg(*aggs).first()
        model = StandardizerModel(inputCols=cols, outputCols=self.getOutputCols())
        model.moments = [(row[f"m_{c}"], row[f"s_{c}"]) for c in cols]
        return model


class StandardizerModel(Model, HasInputCols, HasOutputCols):
    moments: list[tuple[float | None, float | None]]

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)
        self.moments = []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = {}
        for c, o, (mean, std) in zip(self.getInputCols(), self.getOutputCols(), self.moments):
            x = F.col(c).cast("double")
            x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
            if mean is None or std is None or std == 0 or std != std:
                out[o] = F.lit(None).cast("double")
            else:
                out[o] = (x - F.lit(mean)) / F.lit(std)
        return dataset.withColumns(out)

    def copy(self, extra=None):
        that = super().copy(extra)
        that.moments = list(self.moments)
        return that


def standardize(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Lazily z-score columns with their own mean and sample deviation."""
    clean = nan_to_null(df, columns)
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"__m_{c}"),
                 F.stddev_samp(F.col(c).cast("double")).alias(f"__s_{c}")]
    joined = one_row_join(clean, clean.agg(*aggs))
    return joined.withColumns({
        c + suffix: F.when(F.col(f"__s_{c}") > 0,
                           (F.col(c).cast("double") - F.col(f"__m_{c}")) / F.col(f"__s_{c}"))
        for c in columns})


# --------------------------------------------------------------------------- pipelines

def discrete_preparation(text: Sequence[str], numerical: Sequence[str]) -> list:
    """Stages: text to frequency codes, numbers to decile buckets."""
    return [level_indexer(text),
            AsIntegers(inputCols=[c + "_index" for c in text]),
            QuantileBucketizer(inputCols=list(numerical),
                               outputCols=[c + "_bucket" for c in numerical])]


def scaled_preparation(text: Sequence[str], numerical: Sequence[str]) -> list:
    """Stages: text to frequency codes, numbers to z-scores."""
    return [level_indexer(text),
            AsIntegers(inputCols=[c + "_index" for c in text]),
            Standardizer(inputCols=list(numerical),
                         outputCols=[c + "_scaled" for c in numerical])]


def fit_preparation(stages: list, train: DataFrame):
    return Pipeline(stages=stages).fit(train)


# --------------------------------------------------------------------------- simple encoders

# Largest level table (distinct levels of one column) joined by broadcast.
MAX_BROADCAST_LEVELS = 1_000_000


def frequency_encode(train: DataFrame, target: DataFrame, columns: Sequence[str],
                     suffix: str = "_freq") -> DataFrame:
    """Replace each level by its share of training rows (NULL is a level; unseen gives 0).

    Each column's level table is counted first: up to MAX_BROADCAST_LEVELS
    levels it is broadcast, so a level holding most rows cannot skew a
    shuffle; beyond that it is joined with a shuffle.
    """
    out = target
    n = train.agg(F.count(F.lit(1)).alias("__n"))
    sizes = train.agg(*[F.count_distinct(c).alias(c) for c in columns]).first()
    for c in columns:
        shares = one_row_join(train.groupBy(c).agg(F.count(F.lit(1)).alias("__k")), n).select(
            F.col(c).alias(f"__lvl_{c}"), (F.col("__k") / F.col("__n")).alias(c + suffix))
        if sizes[c] + 1 <= MAX_BROADCAST_LEVELS:
            shares = F.broadcast(shares)
        out = out.join(shares, out[c].eqNullSafe(shares[f"__lvl_{c}"]), "left") \
            .drop(f"__lvl_{c}").withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(0.0)))
    return out


def one_hot(df: DataFrame, column: str, levels: Sequence) -> DataFrame:
    """One 0/1 indicator ``<column>_<level>`` per given level; NULL gives all zeros."""
    return df.withColumns({f"{column}_{v}": F.coalesce((F.col(column) == F.lit(v)).cast("int"),
                                                       F.lit(0)) for v in levels})


def bin_fixed(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str],
              output: str) -> DataFrame:
    """Label (edge_i, edge_i+1] intervals; values outside every interval get NULL."""
    x = F.col(column)
    expr = None
    for lo, hi, name in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(output, expr)


def equal_frequency_labels(df: DataFrame, column: str, labels: Sequence[str]) -> F.Column:
    """Expression labelling values by interpolated quantiles of the column.

    Where two edges are equal, the interval between them is empty.

    k labels use the quantiles at 1/k, ..., (k-1)/k; the first interval
    includes the minimum.  Needs the columns of ``equal_frequency_edges``.
    """
    k = len(labels)
    x = F.col(column).cast("double")
    e = F.col("__edges")
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for i, name in enumerate(labels):
        cond = (x <= e[i + 1]) if i > 0 else (x >= e[0]) & (x <= e[1])
        if i > 0:
            cond = (x > e[i]) & cond
        expr = expr.when(cond, F.lit(name))
    return expr


def equal_frequency_edges(df: DataFrame, column: str, bins: int) -> DataFrame:
    """One row holding ``__edges``: min, the interpolated inner quantiles, max."""
    edges = column_quantiles(df, [column], [i / bins for i in range(bins + 1)], interpolated=True)
    return edges.select(F.col(f"`{column}`").alias("__edges"))


def bin_equal_frequency(df: DataFrame, column: str, labels: Sequence[str], output: str) -> DataFrame:
    """Label values by equal-frequency bins; fails when two edges coincide."""
    edges = equal_frequency_edges(df, column, len(labels))
    values = edges.first()["__edges"]
    if any(a is not None and a == b for a, b in zip(values, values[1:], strict=False)):
        raise ValueError(f"equal-frequency bins of {column} have repeated edges: {values}")
    joined = one_row_join(df, edges)
    return joined.withColumn(output, equal_frequency_labels(df, column, labels)).drop("__edges")


def feature_array(columns: Sequence[str]) -> F.Column:
    """Pack columns into one array of doubles, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])
