"""Feed streams give the same tables whether run in one go or stopped and restarted.

The feed of the odd table set is cut into several files (a split made for
the test) that arrive in two rounds; the stream is restarted between rounds.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck
from surveylens.plans import feed as feed_jobs
from surveylens.sources.survey import FEED_SCHEMA
from surveylens.streaming import feed

PARTS = 6


@pytest.fixture(scope="module")
def arriving(odd_dir):
    """Two folders: the feed cut into parts, and an initially half-filled landing folder."""
    scratch = tempfile.mkdtemp(prefix="run-")
    table = pq.read_table(os.path.join(odd_dir, "survey_feed.parquet"))
    parts = os.path.join(scratch, "parts")
    os.makedirs(parts)
    step = (table.num_rows + PARTS - 1) // PARTS
    names = []
    for i in range(PARTS):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), os.path.join(parts, name))
        names.append(name)
    return scratch, parts, names


def _land(parts, names, landing):
    os.makedirs(landing, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(parts, n), os.path.join(landing, n))


def test_current_versions_survive_restart(spark, odd_dir, arriving):
    scratch, parts, names = arriving
    landing = os.path.join(scratch, "landing_current")
    table, ck = os.path.join(scratch, "current"), os.path.join(scratch, "current_ck")
    _land(parts, names[:3], landing)
    feed.keep_current(spark, landing, table, ck, compact_every=2, max_files_per_trigger=1)
    _land(parts, names[3:], landing)
    feed.keep_current(spark, landing, table, ck, compact_every=2, max_files_per_trigger=2)
    # A third run with nothing new changes nothing.
    feed.keep_current(spark, landing, table, ck)
    got = feed.read_current(spark, table)
    assert_same(got, duck(odd_dir, feed_jobs.FEED_UPSERT_RESPONSES_SQL))


def test_newer_version_wins_regardless_of_arrival_order(spark):
    scratch = tempfile.mkdtemp(prefix="run-")
    rows_new = [(1, "F1", "app", "2026-01-02 00:00:00", "2026-01-02 00:00:01")]
    rows_old = [(1, "F1", "web", "2026-01-01 00:00:00", "2026-01-03 00:00:00")]
    cols = "response_id bigint, flight_code string, channel string, s string, r string"

    def as_feed(rows):
        df = spark.createDataFrame(rows, cols)
        out = df.selectExpr("response_id", "flight_code", "channel",
                            "CAST(s AS TIMESTAMP) AS submitted_at", "CAST(r AS TIMESTAMP) AS received_at")
        for f in FEED_SCHEMA.fields[5:]:
            out = out.selectExpr("*", f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}")
        return out

    landing = os.path.join(scratch, "in")
    as_feed(rows_new).write.parquet(os.path.join(landing, "a"))
    table, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    feed.keep_current(spark, os.path.join(landing, "a"), table, ck)
    # The older version arrives late, through its own stream source.
    as_feed(rows_old).write.parquet(os.path.join(landing, "b"))
    feed.keep_current(spark, os.path.join(landing, "b"), table, os.path.join(scratch, "ck2"))
    row = feed.read_current(spark, table).first()
    assert row["channel"] == "app"


@pytest.mark.parametrize("job, unused", [(feed_jobs.feed_flight_satisfaction, "inflight_wifi_service"), (feed_jobs.feed_daily_rating_means, "flight_code")])
def test_aggregates_read_only_their_columns(spark, odd_dir, job, unused):
    plan = job(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    newest = [line for line in plan.splitlines() if "max_by(" in line]
    assert newest and not any(unused in line for line in newest)


def test_dedup_survives_restart(spark, odd_dir, arriving):
    scratch, parts, names = arriving
    landing = os.path.join(scratch, "landing_dedup")
    out, ck = os.path.join(scratch, "dedup"), os.path.join(scratch, "dedup_ck")
    _land(parts, names[:2], landing)
    feed.deduplicate(spark, landing, out, ck, max_files_per_trigger=1)
    _land(parts, names[2:], landing)
    feed.deduplicate(spark, landing, out, ck, max_files_per_trigger=3)
    got = spark.read.schema(FEED_SCHEMA).parquet(out)
    assert_same(got, duck(odd_dir, feed_jobs.FEED_DEDUP_STREAM_SQL))


def test_scores_survive_restart(spark, odd_dir, arriving):
    scratch, parts, names = arriving
    landing = os.path.join(scratch, "landing_scores")
    out, ck = os.path.join(scratch, "scores"), os.path.join(scratch, "scores_ck")

    def score(batch):
        return batch.select("response_id", "submitted_at")

    _land(parts, names[:4], landing)
    feed.score_unanswered(spark, landing, out, ck, score, max_files_per_trigger=2)
    _land(parts, names[4:], landing)
    feed.score_unanswered(spark, landing, out, ck, score)
    got = spark.read.parquet(out).select("response_id", "submitted_at")
    assert_same(got, duck(odd_dir, "SELECT DISTINCT response_id, submitted_at FROM survey_feed "
                                   "WHERE satisfaction IS NULL"))


@pytest.mark.parametrize("step", ["append_versions", "compact"])
def test_a_crash_loses_no_response(spark, odd_dir, arriving, monkeypatch, step):
    """The job dies right after a batch, or a compaction, was written; its restart repeats the batch."""
    scratch, parts, names = arriving
    landing = os.path.join(scratch, f"landing_{step}")
    table, ck = os.path.join(scratch, f"table_{step}"), os.path.join(scratch, f"ck_{step}")
    _land(parts, names[:3], landing)
    feed.keep_current(spark, landing, table, ck)
    _land(parts, names[3:], landing)
    whole = getattr(feed, step)

    def dies(*args):
        whole(*args)
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(feed, step, dies)
        with pytest.raises(Exception, match="made up"):
            feed.keep_current(spark, landing, table, ck, compact_every=1)
    feed.keep_current(spark, landing, table, ck, compact_every=1)
    assert_same(feed.read_current(spark, table), duck(odd_dir, feed_jobs.FEED_UPSERT_RESPONSES_SQL))


def test_counts_follow_edits_restarts_and_crashes(spark, odd_dir, arriving, monkeypatch):
    """The job dies right after a batch was written; its restart repeats the batch, and later batches hold edits."""
    scratch, parts, names = arriving
    landing, counted = os.path.join(scratch, "landing_counts"), ["gender", "seat_comfort", "arrival_delay_in_minutes"]
    table, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "counts_ck")

    def run(**options):
        feed.count_values(spark, landing, table, ck, lambda rows: rows, counted, "satisfaction", **options)

    _land(parts, names[:2], landing)
    run(max_files_per_trigger=1)
    _land(parts, names[2:4], landing)
    whole = feed.storage.replace

    def dies(*args, **options):
        whole(*args, **options)
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(feed.storage, "replace", dies)
        with pytest.raises(Exception, match="made up"):
            run()
    _land(parts, names[4:], landing)
    run(max_files_per_trigger=1)
    run()
    got = feed.read_counts(spark, table, "satisfaction").where("rows <> 0 AND feature IS DISTINCT FROM 'arrival_delay_in_minutes'")
    complete = " AND ".join(f"{c} IS NOT NULL" for c in ["satisfaction", *counted]) + " AND NOT isnan(arrival_delay_in_minutes)"
    each = "\nUNION ALL\n".join(f"SELECT satisfaction, {f} AS feature, {v} AS value, count(*) AS rows FROM current WHERE {complete} GROUP BY ALL"
                                for f, v in [("NULL", "NULL"), ("'gender'", "gender"), ("'seat_comfort'", "CAST(seat_comfort AS VARCHAR)")])
    assert_same(got, duck(odd_dir, f"WITH {feed_jobs.CURRENT_SQL}\n{each}"))


def test_counts_take_back_answers_from_before_a_merge(spark, monkeypatch):
    """Made-up responses: one is edited in every batch, one becomes incomplete, one stays."""
    monkeypatch.setattr(feed, "MERGED_EVERY", 2)
    scratch = tempfile.mkdtemp(prefix="run-")
    landing, table, ck = (os.path.join(scratch, name) for name in ("landing", "counts", "ck"))
    batches = [[(1, 1, "Male"), (2, 1, "Male"), (3, 1, "Female")], [(1, 2, "Female")], [(1, 3, "Male"), (2, 2, None)],
               [(1, 2, "Female"), (1, 4, "Female")], [(1, 5, "Male"), (1, 5, "Male")]]
    for batch in batches:
        rows = spark.createDataFrame(batch, "response_id long, minute int, gender string").selectExpr(
            "response_id", "timestamp_seconds(60 * minute) AS submitted_at", "gender", "'satisfied' AS satisfaction")
        rows.coalesce(1).write.mode("append").parquet(landing)
        feed.count_values(spark, landing, table, ck, lambda given: given, ["gender"], "satisfaction")
    got = {(r.feature, r.value): r.rows for r in feed.read_counts(spark, table, "satisfaction").where("rows <> 0").collect()}
    assert got == {(None, None): 2, ("gender", "Male"): 1, ("gender", "Female"): 1}


def test_counting_a_feed_starts_no_python_per_response(spark, monkeypatch):
    """A Python call for each response takes milliseconds, which is too long for feeds of millions."""
    from pyspark.sql.group import GroupedData

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", None)
    scratch = tempfile.mkdtemp(prefix="run-")
    landing, table, ck = (os.path.join(scratch, name) for name in ("landing", "counts", "ck"))
    spark.range(1000).selectExpr("id AS response_id", "timestamp_seconds(id) AS submitted_at", "'Male' AS gender",
                                 "'satisfied' AS satisfaction").write.parquet(landing)
    feed.count_values(spark, landing, table, ck, lambda given: given, ["gender"], "satisfaction")
    assert {r.rows for r in feed.read_counts(spark, table, "satisfaction").collect()} == {1000}


def test_a_saved_model_is_not_fitted_again(spark, small_dir, monkeypatch):
    from surveylens.plans import classifiers

    first = classifiers.saved_naive_bayes(spark, small_dir)
    monkeypatch.setattr(classifiers, "naive_bayes_model", None)
    bucketizer, model = classifiers.saved_naive_bayes(spark, small_dir)
    assert bucketizer.edges == first[0].edges and model.classes == first[1].classes
    assert model.small_features == first[1].small_features
