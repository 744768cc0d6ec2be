"""Time series of ratings: moving averages and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.time import UNKNOWN, event_date, month_text, rating_year
from reelstats.operators.aggregate import (
    AVG_RATING,
    N_RATINGS,
    RATING_SUM,
    counted,
    rating_state,
)
from reelstats.session import shared_dir

TRAILING_MONTHS = 3


def monthly_moving_average(ratings: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Monthly average with a trailing ``months``-month average, empty months included.

    Each month's state is sent to itself and the next ``months - 1`` months and
    summed there, so the trailing window is an ordinary aggregate instead of a
    window over one ordered partition.  The calendar of months between the
    first and last rated month is generated from their bounds.
    """
    dated = counted(ratings).select(
        F.trunc(event_date("ts"), "month").alias("month"), "rating"
    ).where(F.col("month").isNotNull())
    shared_dir(ratings.sparkSession)
    monthly = rating_state(dated, ["month"]).checkpoint()  # a row a month, read three times below
    calendar = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    shifted = monthly.select(
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("lag"), "month", RATING_SUM, N_RATINGS
    ).select(
        F.add_months("month", F.col("lag")).alias("month"),
        F.col(RATING_SUM).alias("trail_sum"),
        F.col(N_RATINGS).alias("trail_n"),
    )
    trailing = shifted.groupBy("month").agg(
        F.sum("trail_sum").alias("trail_sum"), F.sum("trail_n").alias("trail_n")
    )
    filled = calendar.join(monthly, "month", "left").join(trailing, "month", "left")
    n = F.coalesce(F.col(N_RATINGS), F.lit(0)).cast("bigint")
    trail_n = F.coalesce(F.col("trail_n"), F.lit(0))
    return filled.select(
        month_text(F.col("month")).alias("rating_month"),
        F.when(n > 0, F.col(RATING_SUM) / n).alias(AVG_RATING),
        n.alias(N_RATINGS),
        F.when(trail_n > 0, F.col("trail_sum") / trail_n).alias("trailing_avg_3m"),
    )


def movie_cumulative_yearly_counts(ratings: DataFrame) -> DataFrame:
    """Per movie and readable year, that year's count and the running total up to it.

    The running total is a window per movie ordered by numeric year; a movie
    has at most one row per calendar year, so each window partition is small.
    """
    keyed = (
        counted(ratings)
        .where(F.col("movie_id").isNotNull())
        .select("movie_id", rating_year("ts").alias("rating_year"))
        .where(F.col("rating_year") != UNKNOWN)
    )
    yearly = keyed.groupBy("movie_id", "rating_year").agg(F.count(F.lit(1)).alias(N_RATINGS))
    running = Window.partitionBy("movie_id").orderBy(F.col("rating_year").cast("int")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return yearly.select(
        "movie_id",
        "rating_year",
        N_RATINGS,
        F.sum(N_RATINGS).over(running).alias("cumulative_ratings"),
    )

