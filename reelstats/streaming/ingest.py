"""Continuous ingest of landed rating lines.

Each micro-batch is parsed with the batch parser, de-duplicated on
``(file_name, line_no)`` and anti-joined on those keys against what the
targets already hold, then appended.  The targets are partitioned by
``file_name``, so the anti-join reads only the partitions of files present in
the batch.  Spark's output committer publishes a batch's files only when its
write succeeds, so a batch run again after a failure or restart finds its
committed lines and adds none twice; the stream's checkpoint makes sure no
landed file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstats.sources.landing import bad_lines, good_lines, parse_rating_lines
from reelstats.sources.sinks import (
    INGESTED_COLUMNS,
    INGESTED_SCHEMA,
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    append_new_keys,
    read_keyed,
)
from reelstats.sources.tables import RATING_LINES_SCHEMA


def rating_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed rating-line files appearing under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(RATING_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_line_ingest(
    spark: SparkSession,
    lines: DataFrame,
    ratings_folder: str,
    quarantine_folder: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start parsing a stream of landed lines into a typed table and a quarantine."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch)
        append_new_keys(spark, good_lines(parsed), ratings_folder, INGESTED_SCHEMA)
        append_new_keys(spark, bad_lines(parsed), quarantine_folder, QUARANTINE_SCHEMA)

    writer = lines.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested(spark: SparkSession, ratings_folder: str) -> DataFrame:
    """The typed ratings table written by the ingest, in result column order."""
    return read_keyed(spark, ratings_folder, INGESTED_SCHEMA).select(*INGESTED_COLUMNS)


def quarantined(spark: SparkSession, quarantine_folder: str) -> DataFrame:
    """The quarantine written by the ingest, in result column order."""
    return read_keyed(spark, quarantine_folder, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)
