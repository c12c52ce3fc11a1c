"""Classifier jobs: categorical Naive Bayes, random forest and linear SVM.

Naive Bayes prepares the training split (complete rows; text and ratings as
stored; the four numerical columns as decile buckets of the training values)
and counts its model there.  The forest and the SVM use MLlib learners
behind the same fitted preparation stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.operators import bayes, clean, features, models
from surveylens.plans import tables
from surveylens.session import job_dir
from surveylens.sources.survey import (
    FEATURES,
    KEYS,
    LABEL,
    NEGATIVE,
    NUMERICAL,
    POSITIVE,
    TEXT,
    table_path,
)

SCORE_NAMES = {POSITIVE: "score_satisfied", NEGATIVE: "score_dissatisfied"}


# ------------------------------------------------------------------ Naive Bayes

def nb_preparation(spark: SparkSession, folder: str):
    """Complete training rows with numbers replaced by decile buckets, and the bucketizer."""
    train = clean.drop_missing(tables.train(spark, folder))
    bucketizer = features.QuantileBucketizer(
        inputCols=NUMERICAL, outputCols=[c + "_bucket" for c in NUMERICAL]).fit(train)
    return bucketizer, bucketed(bucketizer, train)


def bucketed(bucketizer, df: DataFrame) -> DataFrame:
    out = bucketizer.transform(df)
    return out.withColumns({c: F.col(c + "_bucket") for c in NUMERICAL}).drop(
        *[c + "_bucket" for c in NUMERICAL])


def naive_bayes_model(spark: SparkSession, folder: str):
    """Fit preparation and model on training rows: (bucketizer, model, prepared train)."""
    bucketizer, prepared = nb_preparation(spark, folder)
    model = bayes.fit_naive_bayes(prepared, FEATURES, LABEL)
    return bucketizer, model, prepared


def saved_naive_bayes(spark: SparkSession, folder: str):
    """(bucketizer, model) of the training split, fitted once and read back from then on.

    They lie in a folder named for the training file, its size and its time, so that new training
    rows get a model of their own.
    """
    path = job_dir(spark, "naive_bayes", table_path(folder, "survey_train"))
    model = bayes.load_model(spark, f"{path}/model", FEATURES, LABEL)
    if model is None:
        bucketizer, model, _ = naive_bayes_model(spark, folder)
        bucketizer.save(spark, f"{path}/edges")
        bayes.save_model(model, f"{path}/model")
    return features.QuantileBucketizerModel.load(spark, f"{path}/edges"), model


def nb_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Log prior of each class over the prepared training rows."""
    _, prepared = nb_preparation(spark, folder)
    return bayes.class_counts(prepared, LABEL).select(LABEL, "rows", "log_prior")


def nb_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed log likelihood of each feature value in each class."""
    _, prepared = nb_preparation(spark, folder)
    return bayes.value_counts(prepared, FEATURES, LABEL)


def nb_feature_posterior(spark: SparkSession, folder: str) -> DataFrame:
    """P(class | feature value) for every feature value seen in training."""
    _, prepared = nb_preparation(spark, folder)
    return bayes.feature_posterior(prepared, FEATURES, LABEL)


def _scored(spark: SparkSession, folder: str, split: str) -> DataFrame:
    bucketizer, model, prepared = naive_bayes_model(spark, folder)
    rows = prepared if split == "train" else bucketed(
        bucketizer, clean.drop_missing(tables.val(spark, folder)))
    return model.transform(rows, SCORE_NAMES)


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Both class scores and the predicted class of every prepared validation row."""
    return _scored(spark, folder, "val").select(
        *KEYS, LABEL, "score_satisfied", "score_dissatisfied", "prediction")


def naive_bayes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes accuracy on the prepared training and validation rows."""
    bucketizer, model, prepared = naive_bayes_model(spark, folder)
    val = bucketed(bucketizer, clean.drop_missing(tables.val(spark, folder)))
    both = (prepared.withColumn("split", F.lit("train"))
            .unionByName(val.withColumn("split", F.lit("val"))))
    scored = model.transform(both, SCORE_NAMES)
    return bayes.accuracy(scored, LABEL, by=["split"]).select("split", "rows", "correct", "accuracy")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of the Naive Bayes score difference on each split."""
    bucketizer, model, prepared = naive_bayes_model(spark, folder)
    val = bucketed(bucketizer, clean.drop_missing(tables.val(spark, folder)))
    rows = []
    for split, part in (("train", prepared), ("val", val)):
        scored = model.transform(part, SCORE_NAMES).withColumn(
            "__margin", F.col("score_satisfied") - F.col("score_dissatisfied"))
        p, n, auc = bayes.area_under_roc(scored, "__margin", F.col(LABEL) == F.lit(POSITIVE))
        rows.append((split, p, n, auc))
    return bayes.auc_table(spark, rows)


# ------------------------------------------------------------------ forest and SVM

def _stages(kind: str) -> list:
    """Preparation for the MLlib learners: text codes, then buckets or z-scores."""
    return models.preparation_stages(kind, TEXT, NUMERICAL, FEATURES)


def _complete_splits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (clean.drop_missing(tables.train(spark, folder)),
            clean.drop_missing(tables.val(spark, folder)))


def random_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forest of 50 trees on bucketed features: accuracy per split."""
    train, val = _complete_splits(spark, folder)
    fitted = models.fit_forest(train, _stages("bucketed"), LABEL, POSITIVE)
    return models.split_accuracy(fitted, train, val, LABEL, POSITIVE)


def random_forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row class probability and prediction of the forest for validation rows."""
    train, val = _complete_splits(spark, folder)
    fitted = models.fit_forest(train, _stages("bucketed"), LABEL, POSITIVE)
    return models.predictions(fitted, val, KEYS, LABEL, POSITIVE, NEGATIVE, probability=True)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's normalised importance per source feature, ranked."""
    train, _ = _complete_splits(spark, folder)
    fitted = models.fit_forest(train, _stages("bucketed"), LABEL, POSITIVE)
    return models.feature_importance(spark, fitted)


def linear_svc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM on standardised features: accuracy per split."""
    train, val = _complete_splits(spark, folder)
    fitted = models.fit_svc(train, _stages("scaled"), LABEL, POSITIVE)
    return models.split_accuracy(fitted, train, val, LABEL, POSITIVE)


def linear_svc_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row margin and prediction of the linear SVM for validation rows."""
    train, val = _complete_splits(spark, folder)
    fitted = models.fit_svc(train, _stages("scaled"), LABEL, POSITIVE)
    return models.predictions(fitted, val, KEYS, LABEL, POSITIVE, NEGATIVE, probability=False)


def svc_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """5-fold search of the SVM's regularisation and iterations by held-out AUC."""
    train, val = _complete_splits(spark, folder)
    return models.svc_grid_search(spark, train, val, _stages("scaled"), LABEL, POSITIVE,
                                  fold_key="row_index")


def compare_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """The SVM search on standardised and on bucketed features, same folds."""
    train, val = _complete_splits(spark, folder)
    parts = []
    for name in ("scaled", "bucketed"):
        res = models.svc_grid_search(spark, train, val, _stages(name), LABEL, POSITIVE,
                                     fold_key="row_index")
        parts.append(res.select(F.lit(name).alias("preprocessing"), "*"))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------------ SQL statements of results

def naive_bayes_sql_ctes(with_both: bool = False) -> str:
    """DuckDB CTEs: prepared training and validation rows, long forms, priors, likelihoods."""
    from surveylens.plans.preparation import decile_bucket_sql, complete_rows_sql
    src = complete_rows_sql("survey_train")

    def prepared(table: str) -> str:
        cols = []
        for c in FEATURES:
            if c in NUMERICAL:
                cols.append(f"CAST({decile_bucket_sql(c, 'CAST(x.' + c + ' AS DOUBLE)', src)} AS VARCHAR) AS {c}")
            else:
                cols.append(f"CAST(x.{c} AS VARCHAR) AS {c}")
        return (f"SELECT row_number() OVER () AS rid, x.row_index, x.id, x.satisfaction, "
                f"{', '.join(cols)} FROM {table} x")

    feats = ", ".join(FEATURES)
    both = ("\nboth_rows AS (SELECT rid, 'train' AS split, * EXCLUDE (rid) FROM tr UNION ALL "
            "SELECT rid + 100000000000, 'val' AS split, * EXCLUDE (rid) FROM va),")
    return f"""
tr AS ({prepared(src)}),
va AS ({prepared(complete_rows_sql('survey_val'))}),{both if with_both else ""}
trl AS (UNPIVOT (SELECT rid, satisfaction, {feats} FROM tr) ON {feats} INTO NAME feature VALUE value),
pri AS (SELECT satisfaction AS cls, count(*) AS n, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
        FROM tr GROUP BY satisfaction),
lik AS (SELECT l.satisfaction AS cls, feature, value, count(*) AS rows,
               ln(count(*) / any_value(p.n)) AS ll
        FROM trl l JOIN pri p ON p.cls = l.satisfaction GROUP BY l.satisfaction, feature, value)"""


def naive_bayes_scores_sql(rows: str) -> str:
    feats = ", ".join(FEATURES)
    return f"""
vl AS (UNPIVOT (SELECT rid, {feats} FROM {rows}) ON {feats} INTO NAME feature VALUE value),
sc AS (SELECT vl.rid, p.cls, any_value(p.log_prior) + sum(coalesce(l.ll, ln(1e-6))) AS score
       FROM vl CROSS JOIN pri p
       LEFT JOIN lik l ON l.cls = p.cls AND l.feature = vl.feature AND l.value = vl.value
       GROUP BY vl.rid, p.cls),
pred AS (SELECT r.rid, r.row_index, r.id, r.satisfaction,
                s1.score AS score_satisfied, s0.score AS score_dissatisfied,
                CASE WHEN s1.score > s0.score THEN 'satisfied'
                     WHEN s1.score < s0.score THEN 'neutral or dissatisfied'
                     WHEN p1.n > p0.n THEN 'satisfied' ELSE 'neutral or dissatisfied' END AS prediction
         FROM {rows} r
         JOIN sc s1 ON s1.rid = r.rid AND s1.cls = 'satisfied'
         JOIN sc s0 ON s0.rid = r.rid AND s0.cls = 'neutral or dissatisfied'
         JOIN pri p1 ON p1.cls = 'satisfied' JOIN pri p0 ON p0.cls = 'neutral or dissatisfied')"""


NB_PRIORS_SQL = f"WITH {naive_bayes_sql_ctes()}\nSELECT cls AS satisfaction, n AS rows, log_prior FROM pri"

NB_LIKELIHOODS_SQL = (f"WITH {naive_bayes_sql_ctes()}\nSELECT cls AS satisfaction, feature, value, rows, "
                      f"ll AS log_likelihood FROM lik")

NB_FEATURE_POSTERIOR_SQL = f"""WITH {naive_bayes_sql_ctes()}
SELECT v.feature, v.value, p.cls AS satisfaction,
  coalesce(l.rows, 0) / sum(coalesce(l.rows, 0)) OVER (PARTITION BY v.feature, v.value) AS posterior
FROM (SELECT DISTINCT feature, value FROM lik) v CROSS JOIN pri p
LEFT JOIN lik l ON l.cls = p.cls AND l.feature = v.feature AND l.value = v.value"""

NB_PREDICT_SQL = f"""WITH {naive_bayes_sql_ctes()}, {naive_bayes_scores_sql('va')}
SELECT row_index, id, satisfaction, score_satisfied, score_dissatisfied, prediction FROM pred"""

NAIVE_BAYES_JOB_SQL = f"""WITH {naive_bayes_sql_ctes(with_both=True)}, {naive_bayes_scores_sql('both_rows')}
SELECT b.split, count(*) AS rows, count(*) FILTER (WHERE p.prediction = p.satisfaction) AS correct,
       count(*) FILTER (WHERE p.prediction = p.satisfaction) / count(*) AS accuracy
FROM pred p JOIN both_rows b USING (rid) GROUP BY b.split"""

ROC_AUC_SQL = f"""WITH {naive_bayes_sql_ctes(with_both=True)}, {naive_bayes_scores_sql('both_rows')},
m AS (SELECT b.split, p.score_satisfied - p.score_dissatisfied AS s,
             p.satisfaction = 'satisfied' AS pos
      FROM pred p JOIN both_rows b USING (rid)),
r AS (SELECT split, pos, rank() OVER (PARTITION BY split ORDER BY s)
             + (count(*) OVER (PARTITION BY split, s) - 1) / 2.0 AS rk FROM m)
SELECT split, count(*) FILTER (WHERE pos) AS positives, count(*) FILTER (WHERE NOT pos) AS negatives,
  CASE WHEN count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE NOT pos) > 0 THEN
    (sum(rk) FILTER (WHERE pos) - count(*) FILTER (WHERE pos) * (count(*) FILTER (WHERE pos) + 1) / 2.0)
    / (count(*) FILTER (WHERE pos) * count(*) FILTER (WHERE NOT pos)) END AS auc
FROM r GROUP BY split"""
