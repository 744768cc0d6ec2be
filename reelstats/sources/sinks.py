"""Key-idempotent appends to parquet tables partitioned by delivered file.

Landed lines are keyed by ``(file_name, line_no)``.  Appending anti-joins the
new rows on that key against the rows already present for the same files, so
appending the same lines again, or re-running a batch after a restart, adds
nothing.  Targets are partitioned by ``file_name``; the anti-join reads only
the partitions of files present in the new rows (their names are broadcast
when their count is bounded, which lets Spark prune partitions at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INGESTED_SCHEMA = (
    "line_no BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts STRING, file_name STRING"
)
QUARANTINE_SCHEMA = "line_no BIGINT, line STRING, reason STRING, file_name STRING"
KEYS = ["file_name", "line_no"]

INGESTED_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "ts"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def read_keyed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A keyed target table read with its declared schema."""
    return spark.read.schema(schema).parquet(folder)


def table_exists(spark: SparkSession, folder: str, schema: str) -> bool:
    """Whether ``folder`` already holds a readable table."""
    try:
        read_keyed(spark, folder, schema).limit(1).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def append_new_keys(spark: SparkSession, rows: DataFrame, folder: str, schema: str) -> None:
    """Append the rows of ``rows`` whose (file_name, line_no) is not yet in ``folder``.

    The lines of a delivered file are brought together before they are written.  Else every task
    would write a file of its own into the partition of every delivered file.  Spark splits large ones.
    """
    fresh = rows
    if table_exists(spark, folder, schema):
        files = rows.select("file_name").distinct()
        present = (
            read_keyed(spark, folder, schema)
            .join(files, "file_name", "left_semi")
            .select(*KEYS)
        )
        fresh = rows.join(present, KEYS, "left_anti")
    together = fresh.hint("rebalance", F.col("file_name"))
    together.write.mode("append").partitionBy("file_name").parquet(folder)
