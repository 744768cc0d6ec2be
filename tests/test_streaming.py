"""Streams over landed files: results equal the batch answer, also across a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from reelstats.plans import analyses, rankings
from reelstats.plans.sql import reference_sql
from reelstats.sources.landing import good_lines, parse_rating_lines
from reelstats.sources.tables import load_tables
from reelstats.streaming import ingest as stream_ingest
from reelstats.streaming import running

PARTS = 4


def _land(df, folder, parts=range(PARTS)):
    """Write the rows of the chosen hash parts of ``df`` as one file each under ``folder``."""
    keyed = df.withColumn("_part", F.abs(F.hash(*df.columns)) % PARTS)
    for p in parts:
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_running_movie_stats_survive_restart(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="stream-")
    land, changes, ckpt = f"{root}/land", f"{root}/changes", f"{root}/ckpt"
    _land(t.ratings, land, parts=[0, 1])
    for later in ([2, 3], []):
        stream = running.rating_stream(spark, land, max_files_per_trigger=1)
        running.start_change_log(
            running.movie_state_stream(stream), changes, ckpt, available_now=True
        ).awaitTermination()
        _land(t.ratings, land, parts=later)
    final = running.finished(running.current_state(spark, changes, ["movie_id"]), ["movie_id"])
    assert_same_rows(spark_rows(final), spark_rows(rankings.movie_stats(t.ratings)))
    # A third run over the same files adds nothing.
    stream = running.rating_stream(spark, land, max_files_per_trigger=1)
    running.start_change_log(
        running.movie_state_stream(stream), changes, ckpt, available_now=True
    ).awaitTermination()
    again = running.finished(running.current_state(spark, changes, ["movie_id"]), ["movie_id"])
    assert spark_rows(again) == spark_rows(final)


def test_stream_ingest_survives_restart_and_redelivery(spark, odd_dir):
    lines = load_tables(spark, odd_dir).rating_lines
    root = tempfile.mkdtemp(prefix="ingest-stream-")
    land = f"{root}/land"
    out, bad, ckpt = f"{root}/ratings", f"{root}/quarantine", f"{root}/ckpt"
    _land(lines, land, parts=[0, 1, 2])
    for extra in ([3], [1]):
        stream = stream_ingest.rating_line_stream(spark, land, max_files_per_trigger=1)
        stream_ingest.start_line_ingest(
            spark, stream, out, bad, ckpt, available_now=True
        ).awaitTermination()
        # The second landing re-delivers part 1: a copy of lines already ingested.
        _land(lines, land, parts=extra)
    stream = stream_ingest.rating_line_stream(spark, land, max_files_per_trigger=1)
    stream_ingest.start_line_ingest(spark, stream, out, bad, ckpt, available_now=True).awaitTermination()
    expected = good_lines(parse_rating_lines(lines))
    assert_same_rows(spark_rows(stream_ingest.ingested(spark, out)), spark_rows(expected))


def test_top_rated_from_state_equals_batch(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    state = running.movie_state_stream(t.ratings)
    assert spark_rows(running.top_rated_from_state(state, t.movies)) == spark_rows(
        analyses.top_rated_movie(t.ratings, t.movies)
    )


def test_daily_counts_mark_closed_days_final(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    state = running.daily_state_stream(t.ratings)
    marked = running.daily_finality(state).collect()
    latest = t.ratings.agg(F.max("loaded_at")).first()[0]
    assert marked
    for row in marked:
        closes = (row["rating_day"].toordinal() + 1 - 719163) * 86400 + 7 * 86400
        assert row["is_final"] == (closes < latest.timestamp())


def test_final_daily_stream_writes_closed_days_once(spark, odd_dir):
    ratings = load_tables(spark, odd_dir).ratings
    root = tempfile.mkdtemp(prefix="daily-")
    land, out, ckpt = f"{root}/land", f"{root}/days", f"{root}/ckpt"
    # Deliver the files in load order, one per trigger, as they were loaded.
    files = [r[0] for r in ratings.groupBy("file_name").agg(F.max("loaded_at").alias("t")).orderBy("t").collect()]
    for name in files:
        ratings.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(land)
    stream = running.rating_stream(spark, land, max_files_per_trigger=1)
    running.start_final_daily(stream, out, ckpt, available_now=True).awaitTermination()
    written = spark.read.parquet(out).collect()
    batch = {r["rating_day"]: r for r in running.finished(running.daily_state_stream(ratings), ["rating_day"]).collect()}
    days = [r["rating_day"] for r in written]
    assert days and len(days) == len(set(days))
    for row in written:
        expected = batch[row["rating_day"]]
        assert row["n_ratings"] == expected["n_ratings"]
        assert abs(row["avg_rating"] - expected["avg_rating"]) < 1e-12
    # Every day that closed at least seven days before the last event day is written.
    last_event = max(day for day in batch)
    closed = {
        day for day in batch
        if (day.toordinal() - 719163 + 1) * 86400 + 7 * 86400 <= (last_event.toordinal() - 719163) * 86400
    }
    assert closed <= set(days)


def test_snapshot_then_later_changes_give_the_same_state(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="snap-")
    land, changes, ckpt = f"{root}/land", f"{root}/changes", f"{root}/ckpt"
    _land(t.ratings, land, parts=[0, 1])
    stream = running.rating_stream(spark, land, max_files_per_trigger=1)
    running.start_change_log(running.movie_state_stream(stream), changes, ckpt, available_now=True).awaitTermination()
    snapshot = running.snapshot_state(spark, changes, ["movie_id"], f"{root}/snapshot-1")
    _land(t.ratings, land, parts=[2, 3])
    stream = running.rating_stream(spark, land, max_files_per_trigger=1)
    running.start_change_log(running.movie_state_stream(stream), changes, ckpt, available_now=True).awaitTermination()
    from_snapshot = running.current_state(spark, changes, ["movie_id"], snapshot)
    from_log = running.current_state(spark, changes, ["movie_id"])
    assert_same_rows(spark_rows(from_snapshot), spark_rows(from_log))
    second = running.snapshot_state(spark, changes, ["movie_id"], f"{root}/snapshot-2", snapshot)
    assert second[1] > snapshot[1]
    assert_same_rows(
        spark_rows(running.current_state(spark, changes, ["movie_id"], second)), spark_rows(from_log)
    )


def test_a_single_file_is_worked_out_in_many_tasks(spark):
    rows = running.one_file(spark.range(0, 100, 1, 5))
    assert rows.rdd.getNumPartitions() == 1 and rows.count() == 100
    assert "Coalesce" not in rows._jdf.queryExecution().executedPlan().toString()
