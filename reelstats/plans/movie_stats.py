"""A lasting table of per-movie rating figures that each landing of rating lines updates.

The table is a folder of versions.  A landing writes the keys of its new lines
and the figures that include them to folders of their own, and then one row in
``commits`` that names both.  Only what a commit names is ever read, so a run
that fails on the way leaves nothing behind that counts, and a rerun finds
every committed line by its key (file name and line number) and counts it no
more.

    commits/        version, run: one row for each landing
    lines/run=*/    keys of the lines that each run counted, by file name
    figures/run=*/  movie_id, and sum and number of its ratings before and new
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.aggregate import counted
from reelstats.sources.landing import good_lines, parse_rating_lines
from reelstats.sources.sinks import KEYS
from reelstats.sources.versions import commit, committed_runs

LINES = "line_no BIGINT, movie_id BIGINT, rating DOUBLE, run STRING, file_name STRING"
FIGURES = "movie_id BIGINT, sum_before DOUBLE, n_before BIGINT, sum_new DOUBLE, n_new BIGINT"


def start_movie_stats(ratings: DataFrame, folder: str) -> None:
    """Begin the table in ``folder`` with the ratings loaded so far, repeated rows included."""
    spark = ratings.sparkSession
    if committed_runs(spark, folder):
        raise ValueError(f"{folder} already holds a table")
    run = uuid.uuid4().hex
    (
        counted(ratings)
        .where("movie_id is not null")
        .groupBy("movie_id")
        .agg(F.sum("rating").alias("sum_before"), F.count(F.lit(1)).alias("n_before"))
        .withColumns({"sum_new": F.lit(0.0), "n_new": F.lit(0).cast("bigint")})
        .write.parquet(f"{folder}/figures/run={run}")
    )
    commit(spark, folder, 0, run)


def land_rating_lines(lines: DataFrame, folder: str) -> None:
    """Count the good lines among ``lines`` that the table in ``folder`` has not counted yet."""
    spark = lines.sparkSession
    runs = committed_runs(spark, folder)
    if not runs:
        raise ValueError(f"{folder} holds no table; begin it with start_movie_stats")
    new = good_lines(parse_rating_lines(lines)).select(*KEYS, "movie_id", "rating")
    # Runs partition their keys by file, so only the files that land now are looked up.
    landing = lines.select("file_name").distinct()
    if len(runs) > 1:
        committed = spark.createDataFrame([(run,) for run in runs], "run STRING")
        seen = (
            spark.read.schema(LINES)
            .parquet(f"{folder}/lines")
            .join(committed, "run", "left_semi")
            .join(landing, "file_name", "left_semi")
        )
        new = new.join(seen, KEYS, "left_anti")
    run = uuid.uuid4().hex
    new.write.partitionBy("file_name").parquet(f"{folder}/lines/run={run}")
    fresh = spark.read.schema(LINES).parquet(f"{folder}/lines/run={run}")
    if fresh.isEmpty():
        return
    landed = fresh.groupBy("movie_id").agg(
        F.sum("rating").alias("landed_sum"), F.count(F.lit(1)).alias("landed")
    )
    figures = spark.read.schema(FIGURES).parquet(f"{folder}/figures/run={runs[-1]}")
    zero = F.lit(0)
    figures.join(landed, "movie_id", "full").select(
        "movie_id",
        F.coalesce("sum_before", zero.cast("double")).alias("sum_before"),
        F.coalesce("n_before", zero).alias("n_before"),
        (F.coalesce("sum_new", zero) + F.coalesce("landed_sum", zero)).alias("sum_new"),
        (F.coalesce("n_new", zero) + F.coalesce("landed", zero)).alias("n_new"),
    ).write.parquet(f"{folder}/figures/run={run}")
    commit(spark, folder, len(runs), run)


def movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The table's current figures: all ratings of each movie, those landed, and the average before."""
    runs = committed_runs(spark, folder)
    figures = spark.read.schema(FIGURES).parquet(f"{folder}/figures/run={runs[-1]}")
    n_ratings = F.col("n_before") + F.col("n_new")
    return figures.select(
        "movie_id",
        ((F.col("sum_before") + F.col("sum_new")) / n_ratings).alias("avg_rating"),
        n_ratings.alias("n_ratings"),
        "n_new",
        F.when(F.col("n_before") > 0, F.col("sum_before") / F.col("n_before")).alias("avg_before"),
    )
