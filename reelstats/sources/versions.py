"""Lasting tables kept as a folder of versions.

A run writes its files to a folder of its own and then adds one row to
``commits`` that names it.  Only what a commit names is ever read, so a run
that fails on the way leaves nothing behind that counts, and readers of the
version before are not disturbed.

    commits/     version, run: one row for each version
    rows/run=*/  the whole table as of that run
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.sinks import table_exists

COMMITS = "version BIGINT, run STRING"


def committed_runs(spark: SparkSession, folder: str) -> list[str]:
    """The runs that make up the table, in order; none if it does not exist yet.

    Two runs may have tried to commit the same version; the smaller name has it.
    """
    if not table_exists(spark, f"{folder}/commits", COMMITS):
        return []
    commits = spark.read.schema(COMMITS).parquet(f"{folder}/commits")
    rows = commits.groupBy("version").agg(F.min("run").alias("run")).orderBy("version").collect()
    return [row.run for row in rows]


def commit(spark: SparkSession, folder: str, version: int, run: str) -> None:
    """Make ``run`` the table's next version; an error if another run was first."""
    spark.createDataFrame([(version, run)], COMMITS).coalesce(1).write.mode("append").parquet(
        f"{folder}/commits"
    )
    if committed_runs(spark, folder)[version] != run:
        raise RuntimeError(f"another run has updated {folder} in the meantime; start this one again")


def upsert(
    spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace the table in ``folder`` by ``merge`` of it, and return it as it then stands.

    A table that does not exist yet is merged as an empty one of ``schema``.
    """
    runs = committed_runs(spark, folder)
    current = (
        spark.read.schema(schema).parquet(f"{folder}/rows/run={runs[-1]}")
        if runs
        else spark.createDataFrame([], schema)
    )
    run = uuid.uuid4().hex
    merge(current).write.parquet(f"{folder}/rows/run={run}")
    commit(spark, folder, len(runs), run)
    return spark.read.schema(schema).parquet(f"{folder}/rows/run={run}")
