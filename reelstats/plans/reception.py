"""How raters relate to time: what a movie had received before each rating, and who stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.time import event_date, event_second, month_text
from reelstats.operators.aggregate import counted

HOUR = 3600


def prior_reception(ratings: DataFrame) -> DataFrame:
    """Each rating with the number and average of its movie's ratings in earlier seconds.

    A movie's ratings are summed hour by hour, and those sums run on from hour
    to hour.  Within an hour they run from second to second.  So no task holds
    more than one hour of a movie's ratings, however popular it is, and the
    hourly sums are so few that one task can take all those of a movie.
    """
    used = (
        counted(ratings)
        .where("movie_id is not null")
        .select("user_id", "movie_id", "rating", event_second("ts").alias("second"))
        .where("second is not null")
        .withColumn("hour", F.floor(F.col("second") / HOUR))
    )
    earlier = Window.partitionBy("movie_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        used.groupBy("movie_id", "hour")
        .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
        .select(
            "movie_id",
            "hour",
            F.sum("total").over(earlier).alias("total_before_hour"),
            F.sum("n").over(earlier).alias("n_before_hour"),
        )
    )
    in_hour = (
        Window.partitionBy("movie_id", "hour").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    )
    n_before = F.coalesce("n_before_hour", F.lit(0)) + F.count(F.lit(1)).over(in_hour)
    total = F.coalesce("total_before_hour", F.lit(0.0)) + F.coalesce(
        F.sum("rating").over(in_hour), F.lit(0.0)
    )
    return (
        used.join(hours, ["movie_id", "hour"])
        .withColumns({"n_before": n_before, "total_before": total})
        .select(
            "user_id",
            "movie_id",
            "rating",
            F.timestamp_seconds("second").alias("event_time"),
            "n_before",
            F.when(F.col("n_before") > 0, F.col("total_before") / F.col("n_before")).alias("avg_before"),
        )
    )


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Of the users who first rated in a month, how many rate in each later one.

    A user is reduced to the months they rated in before anything else, so a
    very active one weighs no more than the calendar allows.
    """
    day = event_date("ts")
    months = (
        counted(ratings)
        .where("user_id is not null")
        .select("user_id", F.trunc(day, "month").alias("month"))
        .where("month is not null")
        .distinct()
    )
    since = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    active = (
        months.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("first", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    # Everyone is active in their first month.
    n_users = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(
        Window.partitionBy("first")
    )
    return active.withColumn("n_users", n_users).select(
        month_text(F.col("first")).alias("cohort_month"),
        "months_since",
        "n_active",
        "n_users",
        (F.col("n_active") / F.col("n_users")).alias("retention"),
    )
