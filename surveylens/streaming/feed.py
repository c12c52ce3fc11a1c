"""Structured Streaming over the live response feed.

Four stream jobs keep tables current as files arrive; their progress lives
in checkpoint folders, so a restart neither skips nor repeats input:

- ``deduplicate``: each submitted version (response_id, submitted_at) once,
  appended to a Parquet table through the exactly-once file sink.  The
  state store remembers every key, with no watermark, because a re-delivery
  may arrive arbitrarily late.  On a cluster, use the RocksDB state store.
- ``keep_current``: the current version of each response.  Batches append
  their newest versions, readers take the newest per response, and the table
  is compacted now and then.  Stored rows are never overwritten, so a crash
  loses nothing and a replayed batch gives the same result.
- ``score_unanswered``: records that skipped the label, scored by a model
  fitted once on the training split, appended per batch.
- ``count_values``: how often each answer occurs per label, over current
  versions.  Edits change the counts by their difference.

Aggregates over current versions (hourly counts, daily means, per-flight
rates) cannot be append-only, because an edit moves a response from one
group to another; they are computed from the current-version table, which
the stream keeps up to date.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveylens.functions.columns import discrete_long, join_on_keys, nan_to_null
from surveylens.functions.timeparts import utc_date, utc_hour_start, utc_week_start
from surveylens.sources import storage
from surveylens.sources.survey import FEED_SCHEMA, feed_stream

RECORD_KEY = ["response_id", "submitted_at"]
RESPONSE_KEY = "response_id"
VERSION = "submitted_at"
GENERATION = "generation-"
BATCH = "totals-"
ANSWERS = "answers-"
# Every so many batches, ``count_values`` writes the newest answers of all responses, and later ones read no older folder.
MERGED_EVERY = 50


def latest_versions(df: DataFrame, key: str = RESPONSE_KEY, version: str = VERSION) -> DataFrame:
    """One row per key: its row with the greatest version.

    ``max_by`` aggregates partially before the shuffle, so a key with many
    versions never gathers its rows in one task.  Rows equal in key and
    version are identical, so which of them wins does not matter.
    """
    cols = [c for c in df.columns]
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("__row"))
    return best.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")


# --------------------------------------------------------------------------- deduplicate

def deduplicate(spark: SparkSession, source: str, output: str, checkpoint: str,
                max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Append each distinct record of the feed to ``output`` exactly once."""
    stream = feed_stream(spark, source, FEED_SCHEMA, max_files_per_trigger)
    writer = (stream.dropDuplicates(RECORD_KEY).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start(output)
    if once:
        _run(q)
    return q


# --------------------------------------------------------------------------- keep current

def _generation(spark: SparkSession, table: str) -> int:
    """The newest generation of the table that was begun whole; the first begins empty."""
    begun = [int(n.removeprefix(GENERATION)) for n in storage.names(spark, table) if n.startswith(GENERATION)]
    return max((g for g in begun if storage.exists(spark, f"{table}/{GENERATION}{g}/_complete")), default=0)


def append_versions(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Add the newest version of each response in a batch to ``table``.

    Nothing stored is touched, so a crash loses nothing.  A batch that is
    replayed adds rows again; readers take one row per response.
    """
    storage.claim(spark, table)
    storage.mark(spark, table)
    latest_versions(batch).write.mode("append").parquet(f"{table}/{GENERATION}{_generation(spark, table)}")


def compact(spark: SparkSession, table: str) -> None:
    """Begin a new generation of ``table`` with one row per response.

    Readers and later batches turn to it once it is whole.  What a failed
    attempt left there are older versions, which do no harm.  The former
    generation stays on storage and is no longer read.
    """
    new = f"{table}/{GENERATION}{_generation(spark, table) + 1}"
    read_current(spark, table).write.mode("append").parquet(new)
    storage.make_dir(spark, f"{new}/_complete")


def keep_current(spark: SparkSession, source: str, table: str, checkpoint: str,
                 compact_every: int = 50, max_files_per_trigger: int | None = None,
                 once: bool = True) -> StreamingQuery:
    """Keep ``table`` holding the current version of every response in the feed.

    Each batch costs its own size only; every ``compact_every`` batches the
    table is rewritten without outdated versions.
    """
    stream = feed_stream(spark, source, FEED_SCHEMA, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        append_versions(batch.sparkSession, batch, table)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table)

    writer = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        _run(q)
    return q


def read_current(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of every response stored in ``table``.

    With ``columns``, only those, the key and the version are read and shuffled.
    """
    stored = spark.read.schema(FEED_SCHEMA).parquet(f"{table}/{GENERATION}{_generation(spark, table)}")
    return latest_versions(stored if columns is None else stored.select(*dict.fromkeys([*RECORD_KEY, *columns])))


# --------------------------------------------------------------------------- scoring

def score_unanswered(spark: SparkSession, source: str, output: str, checkpoint: str,
                     score: Callable[[DataFrame], DataFrame], label: str = "satisfaction",
                     max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Score each distinct record without a label and append the result per batch.

    Each batch is written to its own ``batch=<id>`` folder with overwrite, so
    a batch replayed after a failure replaces its own output.
    """
    stream = feed_stream(spark, source, FEED_SCHEMA, max_files_per_trigger)
    pending = stream.where(F.col(label).isNull()).dropDuplicates(RECORD_KEY)

    def each(batch: DataFrame, batch_id: int) -> None:
        scored = score(batch)
        storage.replace(scored, scored.write, f"{output}/batch={batch_id}")

    writer = pending.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        _run(q)
    return q


# --------------------------------------------------------------------------- value counts

COUNTS = "{label} string, feature string, value string, rows long"


def count_values(spark: SparkSession, source: str, table: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame],
                 features: Sequence[str], label: str, max_files_per_trigger: int | None = None,
                 once: bool = True) -> StreamingQuery:
    """Keep counts of every feature value per label over the current versions of complete responses.

    Every batch writes the newest answers of its responses and the totals so far to folders of its own.
    It adds those answers to the totals of the batch before and takes back what former versions added.
    Both depend on earlier batches only, so a repeated batch writes the same again.  ``prepare`` turns
    rows into the values to count.  Former folders stay on storage.
    """
    columns = [label, *features]
    rows = prepare(nan_to_null(feed_stream(spark, source, FEED_SCHEMA, max_files_per_trigger), features))

    def each(batch: DataFrame, batch_id: int) -> None:
        session, own = batch.sparkSession, f"{table}/{ANSWERS}{batch_id}"
        newest, former = batch, None
        if batch_id:
            first = max(batch_id // MERGED_EVERY * MERGED_EVERY - 1, 0)
            former = session.read.schema(batch.schema).parquet(*[f"{table}/{ANSWERS}{b}" for b in range(first, batch_id)])
            if (batch_id + 1) % MERGED_EVERY:
                former = join_on_keys(former, batch.select(RESPONSE_KEY), [RESPONSE_KEY], "left_semi")
            former = latest_versions(former)
            newest = former.unionByName(batch)
        newest = latest_versions(newest)
        storage.replace(newest, newest.write, own)
        changes = _answer_counts(session.read.schema(batch.schema).parquet(own), features, label)
        if former is not None:
            taken_back = _answer_counts(former, features, label).withColumn("rows", -F.col("rows"))
            changes = changes.unionByName(taken_back)
        before = read_counts(session, table, label, batch_id)
        totals = before.unionByName(changes).groupBy(label, "feature", "value").agg(F.sum("rows").alias("rows"))
        storage.replace(totals, totals.coalesce(1).write, f"{table}/{BATCH}{batch_id}")

    writer = rows.select(RESPONSE_KEY, VERSION, *columns).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        _run(q)
    return q


def _answer_counts(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Complete rows per label, feature and value; a NULL feature counts the rows of the label."""
    complete = rows.dropna(subset=[label, *features]).withColumn("__all", F.lit(None))
    long = discrete_long(complete, [*features, "__all"], [label], "value")
    feature = F.when(F.col("column_name") != "__all", F.col("column_name"))
    return long.groupBy(label, feature.alias("feature"), "value").agg(F.count(F.lit(1)).alias("rows"))


def read_counts(spark: SparkSession, table: str, label: str, before: int | None = None) -> DataFrame:
    """The newest totals of ``count_values``, or those before a batch; no rows if there are none."""
    found = storage.names(spark, table) if storage.exists(spark, table) else []
    done = [int(n.removeprefix(BATCH)) for n in found if n.startswith(BATCH) and storage.is_whole(spark, f"{table}/{n}")]
    last = max((n for n in done if before is None or n < before), default=None)
    schema = COUNTS.format(label=label)
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{table}/{BATCH}{last}")


# --------------------------------------------------------------------------- aggregates

def hourly_counts(current: DataFrame, label: str) -> DataFrame:
    """Current versions per hour of submission and label value (NULL a group)."""
    return current.groupBy(utc_hour_start(F.col(VERSION)).alias("window_start"), label).agg(
        F.count(F.lit(1)).alias("responses"))


def daily_rating_means(current: DataFrame, ratings: Sequence[str]) -> DataFrame:
    """Mean of each rating per UTC day, over given answers 1 to 5 only."""
    long = current.select(utc_date(F.col(VERSION)).alias("day"), *ratings).unpivot(
        ["day"], list(ratings), "rating", "__v")
    rated = long.where(F.col("__v").between(1, 5))
    return rated.groupBy("day", "rating").agg(F.count(F.lit(1)).alias("answers"),
                                              F.avg("__v").alias("mean_rating"))


def group_rates(current: DataFrame, group: str, label: str, positive: str) -> DataFrame:
    """Per group: current versions, answered ones, positive ones and the positive share."""
    g = current.groupBy(group).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(label).alias("answered"),
        F.count_if(F.col(label) == F.lit(positive)).cast("long").alias("satisfied"))
    return g.withColumn("satisfied_share",
                        F.when(F.col("answered") > 0, F.col("satisfied") / F.col("answered")))


def weekly_share_drift(current: DataFrame, baseline: DataFrame, label: str,
                       positive: str) -> DataFrame:
    """Weekly positive share of answered current versions against a baseline share."""
    answered = current.where(F.col(label).isNotNull())
    weeks = answered.groupBy(utc_week_start(F.col(VERSION)).alias("week_start")).agg(
        F.count(F.lit(1)).alias("answered"),
        F.avg((F.col(label) == F.lit(positive)).cast("double")).alias("feed_share"))
    ref = baseline.agg(F.avg(F.coalesce((F.col(label) == F.lit(positive)).cast("double"),
                                         F.lit(0.0))).alias("train_share"))
    out = weeks.crossJoin(F.broadcast(ref))
    return out.withColumn("difference", F.col("feed_share") - F.col("train_share"))


def arrival_lag(records: DataFrame, group: str, late_seconds: float) -> DataFrame:
    """Per group: records, late records (lag above the limit), their share and the worst lag."""
    lag = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1e6)
    g = records.withColumn("__lag", lag).groupBy(group).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("__lag") > F.lit(late_seconds)).cast("long").alias("late_records"),
        F.max("__lag").alias("max_lag_seconds"))
    return g.select(group, "records", "late_records",
                    (F.col("late_records") / F.col("records")).alias("late_share"),
                    "max_lag_seconds")
