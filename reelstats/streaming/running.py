"""Running aggregates over the rating stream.

Each stream keeps ``(rating_sum, n_ratings)`` per key in Spark's checkpointed
state store and emits, per micro-batch, only the keys whose state changed
(update mode).  A ``foreachBatch`` sink appends those changed rows, tagged with
the batch id, to a change-log table.  The current result is, per key, the row
of the latest batch; snapshots of it bound what a reader of a long-running log
has to read.  A restarted query resumes from its checkpoint; a batch that is
run again after a failure writes the same rows under the same batch id, so
nothing is lost or counted twice.  The daily figures also come as an
append-only table of days that can no longer change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.time import event_date, event_second, rating_year
from reelstats.operators.aggregate import AVG_RATING, N_RATINGS, RATING_SUM, counted
from reelstats.operators.dimensions import user_occupation_lookup
from reelstats.operators.joins import movie_genre_weights
from reelstats.operators.ranking import top_one
from reelstats.plans.analyses import MIN_RATINGS, UNKNOWN
from reelstats.sources.sinks import table_exists
from reelstats.sources.tables import RATINGS_SCHEMA

BATCH_ID = "batch_id"
FINAL_DAYS = "rating_day DATE, avg_rating DOUBLE, n_ratings BIGINT"
LATE_AFTER_SECONDS = 7 * 86400


def rating_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings files appearing under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def running_state(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Streaming ``keys..., rating_sum, n_ratings`` over ``rows`` with a ``rating`` column."""
    return rows.groupBy(*keys).agg(
        F.sum("rating").alias(RATING_SUM), F.count(F.lit(1)).alias(N_RATINGS)
    )


def movie_state_stream(ratings: DataFrame) -> DataFrame:
    """Running state per movie id over counted ratings (movies absent from the catalogue kept)."""
    return running_state(counted(ratings).where(F.col("movie_id").isNotNull()), ["movie_id"])


def yearly_state_stream(ratings: DataFrame) -> DataFrame:
    """Running state per UTC rating year (``'unknown'`` for unreadable times)."""
    rows = counted(ratings).select(rating_year("ts").alias("rating_year"), "rating")
    return running_state(rows, ["rating_year"])


def genre_state_stream(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating joins its movie's genre weights (a static table) and counts once per element."""
    spread = (
        counted(ratings)
        .select("movie_id", "rating")
        .join(movie_genre_weights(movies), "movie_id")
        .select("genre", "rating", "n_genre_rows")
    )
    return spread.groupBy("genre").agg(
        F.sum(F.col("rating") * F.col("n_genre_rows")).alias(RATING_SUM),
        F.sum("n_genre_rows").alias(N_RATINGS),
    )


def occupation_state_stream(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Each rating joins its user's current occupation (a static lookup) and counts once."""
    lookup = user_occupation_lookup(users, occupations).select("user_id", "occupation")
    labelled = counted(ratings).select("user_id", "rating").join(lookup, "user_id", "left").select(
        F.coalesce(F.col("occupation"), F.lit(UNKNOWN)).alias("occupation"), "rating"
    )
    return running_state(labelled, ["occupation"])


def daily_state_stream(ratings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC event day, the ratings loaded at most ``late_after_seconds`` after their event.

    Acceptance is decided per row from its own ``loaded_at``, so the result
    does not depend on how the stream is cut into batches.  The state holds one
    row per calendar day, a bound that does not grow with the data.  The
    change log carries the latest ``loaded_at`` seen per day, from which a
    reader can tell that a day is final: once any file loads more than
    ``late_after_seconds`` after the day's end, no accepted row can still arrive.
    """
    secs = event_second("ts")
    accepted = counted(ratings).where(
        secs.isNotNull()
        & (F.unix_micros("loaded_at") <= (secs + F.lit(late_after_seconds)) * F.lit(1_000_000))
    )
    return accepted.groupBy(event_date("ts").alias("rating_day")).agg(
        F.sum("rating").alias(RATING_SUM),
        F.count(F.lit(1)).alias(N_RATINGS),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def day_totals_stream(
    ratings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """:func:`daily_state_stream` over all rows, those that are not accepted included.

    They add nothing to a day's figures, but their ``loaded_at`` shows how far
    loading has come.  Rows without a readable time share one row of state.
    """
    secs = event_second("ts")
    accepted = F.col("rating").isNotNull() & (
        F.unix_micros("loaded_at") <= (secs + F.lit(late_after_seconds)) * F.lit(1_000_000)
    )
    return ratings.groupBy(event_date("ts").alias("rating_day")).agg(
        F.sum(F.when(accepted, F.col("rating"))).alias(RATING_SUM),
        F.count_if(accepted).alias(N_RATINGS),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def one_file(rows: DataFrame) -> DataFrame:
    """``rows`` in one partition, once they are worked out in many.

    ``coalesce(1)`` would have one task do the work before it too, for all partitions at once.
    """
    return rows.repartition(1)


def start_final_daily(
    ratings: DataFrame,
    folder: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Append each day's figures to a parquet table once no row can change them any more.

    A day is final when something has loaded more than ``late_after_seconds``
    after its last second, whatever the event times of later rows say.  Rows
    must arrive in order of ``loaded_at``, at least from batch to batch.  A
    batch that runs again after a failure finds the days that are written
    already.  Changes are logged beside the table, in ``<folder>-changes``.
    """
    changes = f"{folder.rstrip('/')}-changes"

    def append_final_days(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn(BATCH_ID, F.lit(batch_id)).write.mode("append").parquet(changes)
        days = current_state(spark, changes, ["rating_day"])
        final = daily_finality(days, late_after_seconds).where("is_final and n_ratings > 0")
        if table_exists(spark, folder, FINAL_DAYS):
            written = spark.read.schema(FINAL_DAYS).parquet(folder)
            final = final.join(written, "rating_day", "left_anti")
        one_file(final.drop("is_final")).write.mode("append").parquet(folder)  # a row for each day

    writer = (
        day_totals_stream(ratings, late_after_seconds)
        .writeStream.outputMode("update")
        .foreachBatch(append_final_days)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_finality(
    daily_state: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Current daily figures with ``is_final``: no accepted row can still arrive for that day.

    A row is accepted only if it loads at most ``late_after_seconds`` after its
    event, and loads happen in time order, so once anything has loaded later
    than a day's last second plus that allowance, the day cannot change any more.
    """
    latest_load = daily_state.agg(F.max("last_loaded_at")).first()[0]
    day_closes = F.timestamp_seconds(
        F.unix_date(F.date_add("rating_day", 1)).cast("bigint") * F.lit(86400)
        + F.lit(late_after_seconds - 1)
    )
    final = day_closes < F.lit(latest_load) if latest_load is not None else F.lit(False)
    return finished(daily_state, ["rating_day"]).withColumn("is_final", final)


def start_change_log(
    state: DataFrame,
    change_log: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing the changed rows of a streaming aggregate to ``change_log``."""

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id)).write.mode("append").parquet(change_log)

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_state(
    spark: SparkSession,
    change_log: str,
    keys: Sequence[str],
    snapshot: tuple[str, int] | None = None,
) -> DataFrame:
    """Per key, the state row of the latest batch in the change log.

    ``snapshot`` is ``(folder, last_batch_id)`` as returned by
    :func:`snapshot_state`: the snapshot's rows stand for every batch up to
    ``last_batch_id``, so only the later changes are read from the log.
    """
    log = spark.read.parquet(change_log)
    if snapshot is not None:
        folder, last_batch = snapshot
        log = spark.read.parquet(folder).unionByName(log.where(F.col(BATCH_ID) > last_batch))
    values = [c for c in log.columns if c not in (*keys, BATCH_ID)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def snapshot_state(
    spark: SparkSession,
    change_log: str,
    keys: Sequence[str],
    folder: str,
    previous: tuple[str, int] | None = None,
) -> tuple[str, int]:
    """Write the current state to a new ``folder`` and return ``(folder, last_batch_id)``.

    Run as a batch job beside the stream (say daily) so readers of a
    long-running change log start from the latest snapshot instead of the
    whole log.  Each snapshot is a new folder written once; the returned pair
    is what :func:`current_state` takes.
    """
    log = spark.read.parquet(change_log)
    last_batch = log.agg(F.max(BATCH_ID)).first()[0]
    if previous is not None and last_batch is None:
        last_batch = previous[1]
    state = current_state(spark, change_log, keys, previous)
    if last_batch is not None:
        state = state.withColumn(BATCH_ID, F.lit(last_batch).cast("bigint"))
    state.write.mode("errorifexists").parquet(folder)
    return folder, last_batch


def finished(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., avg_rating, n_ratings`` from a current state."""
    return state.select(
        *keys, (F.col(RATING_SUM) / F.col(N_RATINGS)).alias(AVG_RATING), F.col(N_RATINGS)
    )


def top_rated_from_state(
    movie_state: DataFrame, movies: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """The best-rated movie with ``min_ratings`` ratings from the current per-movie state."""
    stats = finished(movie_state, ["movie_id"]).join(movies.select("movie_id", "title"), "movie_id")
    candidates = stats.where((F.col(N_RATINGS) >= min_ratings) & ~F.isnan(AVG_RATING))
    return top_one(
        candidates,
        [F.col(AVG_RATING).desc(), F.col("movie_id").asc(), F.col("title").asc()],
    ).select("movie_id", "title", AVG_RATING, N_RATINGS)
