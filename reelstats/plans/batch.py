"""Jobs that write tables: the seven-analysis batch, the partitioned export, ingest and
the enriched rating table.

The batch runner, the export and the enriched table write each run into a new
folder of its own and never delete or append to an earlier run's output, so a
rerun after a failure leaves no partial or doubled rows behind: readers take
the newest complete run.  Ingest appends to its targets, but only lines whose
(file, line number) is not there yet.  Spark's output committer publishes a
write only when its job succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.time import rating_year
from reelstats.plans import analyses, reports
from reelstats.plans.catalogue import enriched_ratings
from reelstats.sources.landing import bad_lines, good_lines, parse_rating_lines
from reelstats.sources.sinks import (
    INGESTED_COLUMNS,
    INGESTED_SCHEMA,
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    append_new_keys,
    read_keyed,
)
from reelstats.sources.tables import RATINGS_SCHEMA

# Largest number of rows per written file: a task holding a hot partition
# (a busy rating year, say) writes several files instead of one huge one.
MAX_RECORDS_PER_FILE = 5_000_000

# Sort order of each analysis's rows as (column, descending), restored when a
# written result is read back.
RESULT_ORDER = {
    "movie_rating_stats": [],
    "top_rated_movie": [],
    "genre_rating_stats": [("avg_rating", True), ("genre", False)],
    "movie_gender_stats": [("movie_id", False)],
    "movie_age_group_stats": [("movie_id", False)],
    "occupation_rating_stats": [("occupation", False)],
    "yearly_rating_stats": [("rating_year", False)],
}


def stage_inputs(spark: SparkSession, tables: dict[str, DataFrame], run_folder: str) -> dict[str, DataFrame]:
    """Read each input table once, writing the columns the analyses need to the run folder.

    The analyses then read these staged copies, so the source tables are
    scanned once however many analyses run, and the lineage is cut.
    """
    staged = {}
    for name, df in tables.items():
        if name == "ratings":
            df = df.select("user_id", "movie_id", "rating", "ts").where(F.col("rating").isNotNull())
        path = f"{run_folder}/_inputs/{name}"
        df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
        staged[name] = spark.read.parquet(path)
    return staged


def run_rating_analyses(
    spark: SparkSession,
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    run_folder: str,
) -> DataFrame:
    """Run the seven analyses, writing each result (parquet) and report (text) under ``run_folder``.

    Returns ``analysis, n_rows``: the number of rows each analysis wrote.
    """
    t = stage_inputs(
        spark,
        {"ratings": ratings, "movies": movies, "users": users, "occupations": occupations},
        run_folder,
    )
    # The per-movie totals feed three analyses; write them once and share them.
    totals_path = f"{run_folder}/_inputs/movie_totals"
    analyses.movie_state(t["ratings"]).write.parquet(totals_path)
    results = analyses.all_analyses(
        t["ratings"], t["movies"], t["users"], t["occupations"],
        movie_totals=spark.read.parquet(totals_path),
    )
    counts = []
    for name, result in results.items():
        path = f"{run_folder}/{name}"
        result.write.parquet(path)
        written = spark.read.parquet(path)
        order = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in RESULT_ORDER[name]]
        reports.write_report(
            reports.report_for(name, written.orderBy(*order) if order else written),
            f"{run_folder}/{name}_report",
        )
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "analysis STRING, n_rows BIGINT")


def export_ratings_by_year(spark: SparkSession, ratings: DataFrame, folder: str) -> DataFrame:
    """Write every ratings row plus ``rating_year`` partitioned by year; rows per partition.

    The counts are read back from what was written.
    """
    # Rebalancing gathers each small year into one file and splits a busy one.
    ratings.withColumn("rating_year", rating_year("ts")).hint("rebalance", "rating_year").write.option(
        "maxRecordsPerFile", MAX_RECORDS_PER_FILE
    ).partitionBy("rating_year").parquet(folder)
    written = spark.read.schema(f"{RATINGS_SCHEMA}, rating_year STRING").parquet(folder)
    return written.groupBy("rating_year").agg(F.count(F.lit(1)).alias("n_rows"))


def write_enriched_ratings(
    spark: SparkSession, ratings: DataFrame, users: DataFrame, occupations: DataFrame, folder: str
) -> DataFrame:
    """Write the enriched rating table to ``folder`` and return it as written."""
    enriched_ratings(ratings, users, occupations).write.option(
        "maxRecordsPerFile", MAX_RECORDS_PER_FILE
    ).parquet(folder)
    return spark.read.parquet(folder)


def ingest_rating_lines(
    spark: SparkSession, lines: DataFrame, ratings_folder: str, quarantine_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Append newly landed lines to a typed ratings table and a quarantine, idempotently.

    Lines already present in the targets (same file and line number) are left
    out, so re-running over the same landing files, or after a stop, adds no
    line twice.  Returns both targets as they stand afterwards.
    """
    parsed = parse_rating_lines(lines)
    append_new_keys(spark, good_lines(parsed), ratings_folder, INGESTED_SCHEMA)
    append_new_keys(spark, bad_lines(parsed), quarantine_folder, QUARANTINE_SCHEMA)
    return (
        read_keyed(spark, ratings_folder, INGESTED_SCHEMA).select(*INGESTED_COLUMNS),
        read_keyed(spark, quarantine_folder, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS),
    )
