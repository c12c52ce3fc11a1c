"""Categorical Naive Bayes built from grouped counts.

MLlib's NaiveBayes has no categorical model, so this one is composed from
DataFrame operations: one partially aggregated count per (class, feature,
value) is the whole model.  Scoring looks values up in that model with no
shuffle of the scored rows: each feature's table of values is broadcast when
its counted size allows, and joined with a shuffle otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylens.functions.columns import nan_to_null, spread
from surveylens.session import stored
from surveylens.sources import storage

DEFAULT_FLOOR = 1e-6
# Largest number of values of one feature scored through a literal map in the plan.
MAX_LITERAL_VALUES = 256
# Largest per-feature lookup table (distinct values) that scoring broadcasts.
MAX_BROADCAST_ENTRIES = 1_000_000


def feature_values(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Long form ``keep..., feature, value`` with values as text (NaN as NULL)."""
    df = spread(nan_to_null(df, features))
    return df.select(*keep, *[F.col(f).cast("string").alias(f) for f in features]).unpivot(
        list(keep), list(features), "feature", "value")


def class_counts(prepared: DataFrame, label: str) -> DataFrame:
    """Rows per class and log prior ln(rows / N)."""
    counts = prepared.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("log_prior", F.log(F.col("rows") / total))


def value_counts(prepared: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows per class, feature and value, and the unsmoothed log likelihood."""
    long = feature_values(prepared, features, [label]).where(F.col("value").isNotNull())
    counts = long.groupBy(label, "feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    priors = class_counts(prepared, label).select(label, F.col("rows").alias("__class_rows"))
    return counts.join(priors, label).select(
        label, "feature", "value", "rows",
        F.log(F.col("rows") / F.col("__class_rows")).alias("log_likelihood"))


def per_class_table(likelihoods: DataFrame, label: str, classes: Sequence[str]) -> DataFrame:
    """One row per (feature, value): the log likelihood of each class, in class order.

    A class that never shows the value gets NULL, which scoring turns into
    the floor.
    """
    keys = [f"__c{i}" for i in range(len(classes))]
    idx = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(k)) for c, k in zip(classes, keys)])
    wide = (likelihoods.withColumn("__k", idx)
            .groupBy("feature", "value").pivot("__k", keys).agg(F.first("log_likelihood")))
    return wide.select("feature", "value", F.array(*[F.col(k) for k in keys]).alias("__ll"))


@dataclass
class NaiveBayesModel:
    """Fitted categorical Naive Bayes: class priors and per-value log likelihoods.

    ``lookup`` holds one row per (feature, value) with the log likelihoods of
    all classes; ``values_per_feature`` its size per feature, which decides
    how a feature is looked up; ``small_features`` keeps the entries of the
    features with few values, which scoring writes into the plan.
    """

    label: str
    features: list[str]
    classes: list[tuple[str, int, float]]   # (class, training rows, log prior)
    likelihoods: DataFrame                  # label, feature, value, rows, log_likelihood
    lookup: DataFrame                       # feature, value, __ll (array per class)
    values_per_feature: dict[str, int]
    small_features: dict[str, dict[str, list[float | None]]]
    floor: float = DEFAULT_FLOOR

    @property
    def preferred_order(self) -> list[str]:
        """Classes from most to least frequent in training; breaks equal scores."""
        return [c for c, _, _ in sorted(self.classes, key=lambda t: (-t[1], t[0]))]

    def _with_lookups(self, df: DataFrame) -> DataFrame:
        """Attach, per feature, the class log likelihoods of the row's value.

        A feature with at most MAX_LITERAL_VALUES values is looked up in a
        literal map held in the plan, so scoring needs neither a join nor a
        shuffle.  A feature with more values joins its table by value:
        broadcast up to MAX_BROADCAST_ENTRIES values, shuffled beyond.
        """
        out = df
        for i, f in enumerate(self.features):
            values = self.small_features.get(f)
            if values is not None:
                entries = []
                for v, lls in sorted(values.items()):
                    entries += [F.lit(v), F.array(*[F.lit(x).cast("double") for x in lls])]
                lookup = F.try_element_at(F.create_map(*entries), F.col(f).cast("string")) \
                    if entries else F.lit(None).cast("array<double>")
                out = out.withColumn(f"__ll_{i}", lookup)
                continue
            side = self.lookup.where(F.col("feature") == F.lit(f)).select(
                F.col("value").alias(f"__v_{i}"), F.col("__ll").alias(f"__ll_{i}"))
            if self.values_per_feature.get(f, 0) <= MAX_BROADCAST_ENTRIES:
                side = F.broadcast(side)
            out = out.join(side, F.col(f).cast("string") == F.col(f"__v_{i}"), "left") \
                .drop(f"__v_{i}")
        return out

    def transform(self, df: DataFrame, score_names: dict[str, str] | None = None,
                  prediction: str = "prediction") -> DataFrame:
        """Add one score column per class and the predicted class.

        Each row looks up every feature value once and gets the log
        likelihoods of all classes together.  NULL (or NaN) feature values add
        nothing to any score.  Equal scores go to the class more frequent in
        training.
        """
        df = nan_to_null(df, self.features)
        base_cols = df.columns
        looked = self._with_lookups(df)
        log_floor = F.lit(math.log(self.floor))
        names = score_names or {c: f"score_{c}" for c, _, _ in self.classes}
        score_cols = []
        for k, (cls, _, prior) in enumerate(self.classes):
            total = F.lit(prior)
            for i, f in enumerate(self.features):
                term = F.coalesce(F.col(f"__ll_{i}")[k], log_floor)
                total = total + F.when(F.col(f).isNull(), F.lit(0.0)).otherwise(term)
            score_cols.append(total.alias(names[cls]))
        scored = looked.select(*base_cols, *score_cols)
        order = self.preferred_order
        best = F.array_max(F.array(*[
            F.struct(F.col(names[c]).alias("s"), F.lit(len(order) - order.index(c)).alias("t"),
                     F.lit(c).alias("c")) for c in order]))
        return scored.select(*base_cols, *[F.col(names[c]) for c in order],
                             best["c"].alias(prediction))


def fit_naive_bayes(prepared: DataFrame, features: Sequence[str], label: str,
                    floor: float = DEFAULT_FLOOR) -> NaiveBayesModel:
    """Count the model on prepared rows; only class and per-feature sizes reach the driver.

    The fitted tables are checkpointed to the shared folder, so scoring reads
    the small model instead of recounting the training rows.
    """
    return model_of_counts(stored(value_counts(prepared, features, label)), class_counts(prepared, label), features, label, floor)


def model_of_counts(likelihoods: DataFrame, priors: DataFrame, features: Sequence[str], label: str,
                    floor: float = DEFAULT_FLOOR) -> NaiveBayesModel:
    """The model of counted values (``value_counts``) and classes (``class_counts``)."""
    classes = [(r[label], r["rows"], r["log_prior"]) for r in priors.orderBy(label).collect()]
    lookup = stored(per_class_table(likelihoods, label, [c for c, _, _ in classes]))
    sizes = {r["feature"]: r["n"] for r in
             lookup.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    small_names = [f for f in features if sizes.get(f, 0) <= MAX_LITERAL_VALUES]
    small: dict[str, dict[str, list[float | None]]] = {f: {} for f in small_names}
    if small_names:
        for r in lookup.where(F.col("feature").isin(*small_names)).collect():
            small[r["feature"]][r["value"]] = list(r["__ll"])
    return NaiveBayesModel(label, list(features), classes, likelihoods, lookup, sizes, small,
                           floor)


def save_model(model: NaiveBayesModel, path: str) -> None:
    """Write a model to the folder ``path``; it counts as saved once all of it is there."""
    spark = model.likelihoods.sparkSession
    priors = spark.createDataFrame(model.classes, f"{model.label} string, rows long, log_prior double")
    for name, part in (("likelihoods", model.likelihoods), ("priors", priors)):
        storage.replace(part, part.write, f"{path}/{name}")
    storage.make_dir(spark, f"{path}/_saved")


def load_model(spark: SparkSession, path: str, features: Sequence[str], label: str) -> NaiveBayesModel | None:
    """The model saved in ``path``; None if there is none."""
    if not storage.exists(spark, f"{path}/_saved"):
        return None
    return model_of_counts(spark.read.parquet(f"{path}/likelihoods"), spark.read.parquet(f"{path}/priors"), features, label)


def refreshed_counts(likelihoods: DataFrame, changes: DataFrame, label: str) -> DataFrame:
    """A model's value counts with the ``changes`` (label, feature, value, rows) of newer rows.

    A NULL feature stands for the rows of the class.  Values that no row has any more are left out.
    """
    values = likelihoods.select(label, "feature", "value", "rows").unionByName(changes)
    counts = values.groupBy(label, "feature", "value").agg(F.sum("rows").alias("rows"))
    classes = counts.where(F.col("feature").isNull()).select(label, F.col("rows").alias("__class_rows"))
    return counts.where(F.col("feature").isNotNull() & (F.col("rows") > 0)).join(F.broadcast(classes), label).select(
        label, "feature", "value", "rows", F.log(F.col("rows") / F.col("__class_rows")).alias("log_likelihood"))


def feature_posterior(prepared: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """P(class | one feature value) by Bayes' rule; 0 where the value is absent from a class.

    P(k) P(v | k) reduces to n(k, v) / N, so the posterior is n(k, v) over
    the value's rows across classes.  The zero fill pivots on the classes.
    """
    counts = value_counts(prepared, features, label)
    classes = [r[0] for r in prepared.select(label).distinct().orderBy(label).collect()]
    keys = [f"__c{i}" for i in range(len(classes))]
    wide = (counts.withColumn("__k", F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(k))
                                                  for c, k in zip(classes, keys)]))
            .groupBy("feature", "value").pivot("__k", keys).agg(F.sum("rows")))
    total = sum((F.coalesce(F.col(k), F.lit(0)) for k in keys), F.lit(0))
    long = wide.select("feature", "value", F.explode(F.array(*[
        F.struct(F.lit(c).alias(label),
                 (F.coalesce(F.col(k), F.lit(0)) / total).alias("posterior"))
        for c, k in zip(classes, keys)])).alias("__x"))
    return long.select("feature", "value", f"__x.{label}", "__x.posterior")


def accuracy(scored: DataFrame, label: str, prediction: str = "prediction",
             by: Sequence[str] = ()) -> DataFrame:
    """Rows, correct predictions and their share (per ``by`` group)."""
    ok = F.coalesce(F.col(label) == F.col(prediction), F.lit(False))
    agg = [F.count(F.lit(1)).alias("rows"), F.count_if(ok).cast("long").alias("correct")]
    g = scored.groupBy(*by).agg(*agg) if by else scored.agg(*agg)
    return g.withColumn("accuracy", F.col("correct") / F.col("rows"))


def area_under_roc(scored: DataFrame, score: str, positive: F.Column) -> tuple[int, int, float | None]:
    """Exact ROC AUC of ``score`` (ties count one half), with the class counts.

    Uses MLlib's evaluator without down-sampling, which sorts the distinct
    scores in a distributed way.
    """
    data = scored.select(F.col(score).cast("double").alias("__s"),
                         positive.cast("double").alias("__y"))
    # The evaluator passes over its input several times: keep the two columns
    # cached for its duration instead of re-scoring every time.
    data = data.persist()
    try:
        counts = data.agg(F.count_if(F.col("__y") == 1).alias("p"),
                          F.count_if(F.col("__y") == 0).alias("n")).first()
        p, n = int(counts["p"]), int(counts["n"])
        if p == 0 or n == 0:
            return p, n, None
        ev = BinaryClassificationEvaluator(rawPredictionCol="__s", labelCol="__y",
                                           metricName="areaUnderROC", numBins=0)
        return p, n, float(ev.evaluate(data))
    finally:
        data.unpersist()


AUC_SCHEMA = T.StructType([T.StructField("split", T.StringType()),
                           T.StructField("positives", T.LongType()),
                           T.StructField("negatives", T.LongType()),
                           T.StructField("auc", T.DoubleType())])


def auc_table(spark: SparkSession, rows: list[tuple[str, int, int, float | None]]) -> DataFrame:
    return spark.createDataFrame(rows, AUC_SCHEMA)
