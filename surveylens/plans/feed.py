"""Live-feed jobs: deduplicated records, current versions, scores and aggregates.

Each job drives the stream over ``survey_feed`` to the end of the available
input (``availableNow``) and answers from the table the stream maintains.
Stream outputs and checkpoints live below the shared job folder, keyed by
the input path, so calling a job again resumes where the stream stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylens.operators import bayes
from surveylens.plans import classifiers, tables
from surveylens.session import job_dir
from surveylens.sources.survey import FEATURES, FEED_SCHEMA, LABEL, POSITIVE, RATINGS, table_path
from surveylens.streaming import feed

LATE_SECONDS = 3600.0


def _source(folder: str) -> str:
    return table_path(folder, "survey_feed")


def deduplicated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run the de-duplicating stream and return its table of distinct records."""
    base = job_dir(spark, "feed_records", _source(folder))
    feed.deduplicate(spark, _source(folder), f"{base}/table", f"{base}/checkpoint")
    return spark.read.schema(FEED_SCHEMA).parquet(f"{base}/table")


def current_versions(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Run the upserting stream and return the current version of every response, or ``columns`` of it."""
    base = job_dir(spark, "feed_versions", _source(folder))
    feed.keep_current(spark, _source(folder), f"{base}/table", f"{base}/checkpoint")
    return feed.read_current(spark, f"{base}/table", columns)


def feed_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct submitted version of the feed, once."""
    return deduplicated_records(spark, folder)


FEED_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM survey_feed"


def feed_upsert_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every response in the feed."""
    return current_versions(spark, folder)


CURRENT_SQL = """current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) AS rn
                 FROM (SELECT DISTINCT * FROM survey_feed)) WHERE rn = 1)"""

FEED_UPSERT_RESPONSES_SQL = f"WITH {CURRENT_SQL} SELECT * EXCLUDE (rn) FROM current"


def feed_hourly_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current responses per hour of submission and satisfaction answer."""
    return feed.hourly_counts(current_versions(spark, folder, [LABEL]), LABEL)


FEED_HOURLY_CLASS_COUNTS_SQL = f"""WITH {CURRENT_SQL}
SELECT CAST(date_trunc('hour', submitted_at) AS TIMESTAMP) AS window_start, satisfaction,
       count(*) AS responses
FROM current GROUP BY ALL"""


def feed_daily_rating_means(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean of each rating over current responses, answers 1 to 5 only."""
    return feed.daily_rating_means(current_versions(spark, folder, RATINGS), RATINGS)


FEED_DAILY_RATING_MEANS_SQL = f"WITH {CURRENT_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST(submitted_at AS DATE) AS day, '{r}' AS rating, count(*) AS answers, "
    f"avg({r}) AS mean_rating FROM current WHERE {r} BETWEEN 1 AND 5 GROUP BY 1" for r in RATINGS)


def feed_flight_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Satisfied share per flight over current responses."""
    return feed.group_rates(current_versions(spark, folder, ["flight_code", LABEL]), "flight_code", LABEL, POSITIVE)


FEED_FLIGHT_SATISFACTION_SQL = f"""WITH {CURRENT_SQL}
SELECT flight_code, count(*) AS responses, count(satisfaction) AS answered,
  count(*) FILTER (WHERE satisfaction = 'satisfied') AS satisfied,
  CASE WHEN count(satisfaction) > 0
       THEN count(*) FILTER (WHERE satisfaction = 'satisfied') / count(satisfaction) END AS satisfied_share
FROM current GROUP BY flight_code"""


def feed_class_balance_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly satisfied share of current answers against the training split's share."""
    return feed.weekly_share_drift(current_versions(spark, folder, [LABEL]), tables.train(spark, folder),
                                   LABEL, POSITIVE)


FEED_CLASS_BALANCE_DRIFT_SQL = f"""WITH {CURRENT_SQL},
t AS (SELECT avg(CASE WHEN satisfaction = 'satisfied' THEN 1.0 ELSE 0.0 END) AS train_share
      FROM survey_train)
SELECT CAST(date_trunc('week', submitted_at) AS DATE) AS week_start, count(*) AS answered,
  avg(CASE WHEN satisfaction = 'satisfied' THEN 1.0 ELSE 0.0 END) AS feed_share,
  any_value(train_share) AS train_share,
  avg(CASE WHEN satisfaction = 'satisfied' THEN 1.0 ELSE 0.0 END) - any_value(train_share) AS difference
FROM current, t WHERE satisfaction IS NOT NULL GROUP BY 1"""


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records, late records and worst delivery lag per channel."""
    return feed.arrival_lag(deduplicated_records(spark, folder), "channel", LATE_SECONDS)


FEED_ARRIVAL_LAG_SQL = """
SELECT channel, count(*) AS records, count(*) FILTER (WHERE lag > 3600) AS late_records,
  count(*) FILTER (WHERE lag > 3600) / count(*) AS late_share, max(lag) AS max_lag_seconds
FROM (SELECT channel, (epoch_us(min(received_at)) - epoch_us(submitted_at)) / 1e6 AS lag
      FROM survey_feed GROUP BY response_id, submitted_at, channel)
GROUP BY channel"""


def feed_score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes predictions for arriving records that skipped the satisfaction question."""
    bucketizer, model = classifiers.saved_naive_bayes(spark, folder)

    def score(batch: DataFrame) -> DataFrame:
        scored = model.transform(classifiers.bucketed(bucketizer, batch), classifiers.SCORE_NAMES)
        return scored.select("response_id", "submitted_at", "flight_code", "score_satisfied",
                             "score_dissatisfied", "prediction")

    base = job_dir(spark, "feed_scores", _source(folder), table_path(folder, "survey_train"))
    feed.score_unanswered(spark, _source(folder), f"{base}/table", f"{base}/checkpoint", score,
                          LABEL)
    return spark.read.schema(
        "response_id bigint, submitted_at timestamp, flight_code string, score_satisfied double, "
        "score_dissatisfied double, prediction string").parquet(f"{base}/table").drop("batch")


def feed_nb_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes counts over training rows plus complete current feed responses."""
    bucketizer, model = classifiers.saved_naive_bayes(spark, folder)

    def prepare(rows: DataFrame) -> DataFrame:
        return classifiers.bucketed(bucketizer, rows)

    base = job_dir(spark, "feed_answer_counts", _source(folder), table_path(folder, "survey_train"))
    feed.count_values(spark, _source(folder), f"{base}/table", f"{base}/checkpoint", prepare, FEATURES, LABEL)
    classes = spark.createDataFrame([(c, None, None, n) for c, n, _ in model.classes], feed.COUNTS.format(label=LABEL))
    changes = feed.read_counts(spark, f"{base}/table", LABEL).unionByName(classes)
    return bayes.refreshed_counts(model.likelihoods, changes, LABEL)



def _feed_prepared_sql(where: str, table: str) -> str:
    """DuckDB: feed rows (from ``table``) with numbers bucketed by the training deciles."""
    from surveylens.plans.preparation import decile_bucket_sql, complete_rows_sql
    src = complete_rows_sql("survey_train")
    cols = []
    for c in FEATURES:
        if c in ("age", "flight_distance", "departure_delay_in_minutes", "arrival_delay_in_minutes"):
            v = f"CASE WHEN isnan(CAST(x.{c} AS DOUBLE)) THEN NULL ELSE CAST(x.{c} AS DOUBLE) END"
            cols.append(f"CAST({decile_bucket_sql(c, v, src)} AS VARCHAR) AS {c}")
        else:
            cols.append(f"CAST(x.{c} AS VARCHAR) AS {c}")
    return (f"SELECT row_number() OVER () AS rid, x.response_id, x.submitted_at, x.flight_code, "
            f"x.satisfaction, {', '.join(cols)} FROM {table} x WHERE {where}")


def _feed_score_sql() -> str:
    from surveylens.plans.classifiers import naive_bayes_scores_sql, naive_bayes_sql_ctes
    rows = _feed_prepared_sql("x.satisfaction IS NULL", "(SELECT DISTINCT * FROM survey_feed)")
    scores = naive_bayes_scores_sql("fr").replace("r.row_index, r.id, r.satisfaction",
                                          "r.response_id, r.submitted_at, r.flight_code")
    return (f"WITH {naive_bayes_sql_ctes()},\nfr AS ({rows}),{scores}\n"
            f"SELECT response_id, submitted_at, flight_code, score_satisfied, score_dissatisfied, "
            f"prediction FROM pred")


FEED_SCORE_STREAM_SQL = _feed_score_sql()


def _feed_refresh_sql() -> str:
    from surveylens.plans.classifiers import naive_bayes_sql_ctes
    complete = " AND ".join([f"x.{c} IS NOT NULL" for c in [*FEATURES, LABEL]]
                            + ["NOT isnan(x.arrival_delay_in_minutes)"])
    rows = _feed_prepared_sql(complete, f"(WITH {CURRENT_SQL} SELECT * EXCLUDE (rn) FROM current)")
    feats = ", ".join(FEATURES)
    return f"""WITH {naive_bayes_sql_ctes()},
fr AS ({rows}),
allrows AS (SELECT satisfaction, {feats} FROM tr UNION ALL SELECT satisfaction, {feats} FROM fr),
al AS (UNPIVOT allrows ON {feats} INTO NAME feature VALUE value),
cls AS (SELECT satisfaction, count(*) AS n FROM allrows GROUP BY satisfaction)
SELECT al.satisfaction, feature, value, count(*) AS rows, ln(count(*) / any_value(cls.n)) AS log_likelihood
FROM al JOIN cls USING (satisfaction) GROUP BY al.satisfaction, feature, value"""


FEED_NB_REFRESH_SQL = _feed_refresh_sql()
