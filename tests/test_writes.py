"""Jobs that write: the analysis batch, the partitioned export and idempotent ingest."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from reelstats import jobs
from reelstats.plans import analyses, batch
from reelstats.plans.sql import reference_sql
from reelstats.sources.tables import load_tables

SEVEN = [
    "movie_rating_stats",
    "top_rated_movie",
    "genre_rating_stats",
    "movie_gender_stats",
    "movie_age_group_stats",
    "occupation_rating_stats",
    "yearly_rating_stats",
]


def test_batch_job_uses_a_new_folder_each_run(spark, tiny_dir):
    first = {r[0]: r[1] for r in jobs.rating_analyses_batch(spark, tiny_dir).collect()}
    second = {r[0]: r[1] for r in jobs.rating_analyses_batch(spark, tiny_dir).collect()}
    assert first == second


def test_export_counts_add_up(spark, odd_dir):
    export = jobs.ratings_partitioned_export(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/ratings.parquet").count()
    assert export.agg(F.sum("n_rows")).first()[0] == total


def test_ingest_and_quarantine_cover_each_line_once(spark, odd_dir):
    lines = load_tables(spark, odd_dir).rating_lines
    good = jobs.rating_lines_ingest(spark, odd_dir)
    bad = jobs.rating_lines_quarantine(spark, odd_dir)
    keys = good.select("file_name", "line_no").unionByName(bad.select("file_name", "line_no"))
    assert keys.count() == keys.distinct().count()
    body = F.regexp_replace("line", "\r$", "")
    kept = lines.where(~body.rlike(r"^\s*$") & (body != "UserID,MovieID,Rating,Timestamp"))
    assert keys.count() == kept.select("file_name", "line_no").distinct().count()


def test_enriched_ratings_keep_every_row(spark, odd_dir):
    total = spark.read.parquet(f"{odd_dir}/ratings.parquet").count()
    assert jobs.enriched_ratings(spark, odd_dir).count() == total


def test_analyses_do_not_depend_on_partitioning(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    few = analyses.genre_rating_stats(t.ratings.coalesce(1), t.movies)
    many = analyses.genre_rating_stats(t.ratings.repartition(13), t.movies.repartition(5))
    assert spark_rows(few) == spark_rows(many)


def test_current_users_upsert_is_idempotent(spark, odd_dir):
    from reelstats.plans import catalogue

    users = load_tables(spark, odd_dir).users
    early = users.where(F.col("line_no") <= 300)
    current = catalogue.upsert_latest(catalogue.users_current(early), users, "user_id", "line_no")
    again = catalogue.upsert_latest(current, users, "user_id", "line_no")
    assert_same_rows(spark_rows(current), spark_rows(catalogue.users_current(users)))
    assert_same_rows(spark_rows(again), spark_rows(current))


def test_export_writes_few_files_from_many_partitions(spark, tiny_dir, tmp_path):
    from reelstats.plans import batch
    from reelstats.sources.tables import load_tables

    ratings = load_tables(spark, tiny_dir).ratings.repartition(40)
    years = batch.export_ratings_by_year(spark, ratings, str(tmp_path / "years")).count()
    assert len(list((tmp_path / "years").rglob("part-*.parquet"))) <= 2 * years


def test_lines_of_a_delivered_file_are_written_together(spark):
    from pathlib import Path

    from reelstats.sources import sinks

    folder = tempfile.mkdtemp(prefix="lines-") + "/quarantine"
    rows = spark.range(0, 300, 1, 6).selectExpr(
        "id AS line_no", "'x' AS line", "'bad' AS reason", "concat('f', id % 3) AS file_name"
    )
    for _ in range(2):  # the second time adds nothing
        sinks.append_new_keys(spark, rows, folder, sinks.QUARANTINE_SCHEMA)
        assert len(list(Path(folder).glob("file_name=*/part-*.parquet"))) == 3
        assert sinks.read_keyed(spark, folder, sinks.QUARANTINE_SCHEMA).count() == 300
