"""Distributions of rating values, quantiles, distinct-rater estimates and heavy hitters.

Quantiles are computed from value histograms: ratings are first counted per
(group, rating value), which partial aggregation shrinks to a handful of rows
per group, and the ranks are then read off cumulative counts.  That gives
exact order statistics without sorting or collecting any group's ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.time import rating_year
from reelstats.operators.aggregate import N_RATINGS, counted
from reelstats.operators.joins import movie_genre_weights
from reelstats.plans.analyses import MIN_RATINGS
from reelstats.session import shared_dir

HEAVY_HITTER_SHARE = 0.01


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of ratings at each star value for each movie; NaN values form one group."""
    return (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias(N_RATINGS))
    )


def rating_value_distribution(ratings: DataFrame) -> DataFrame:
    """Count and share of all non-null ratings at each rating value.

    The per-value counts are checkpointed, so the total and the shares come
    from one scan of the ratings.
    """
    shared_dir(ratings.sparkSession)
    per_value = (
        counted(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias(N_RATINGS)).checkpoint()
    )
    total = per_value.agg(F.sum(N_RATINGS)).first()[0] or 0
    return per_value.select(
        "rating", N_RATINGS, (F.col(N_RATINGS) / F.lit(float(total) if total else None)).alias("share")
    )


def _distinct_users(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Distinct users per group, counted in two stages: pairs first, then users of each group.

    Exact, and cheaper than sketches where most groups are small; a hot group's
    pairs are spread by user before they are counted.
    """
    pairs = rows.groupBy(group, "user_id").agg(F.lit(1).alias("one"))
    return pairs.groupBy(group).agg(F.count("user_id").cast("double").alias(name))


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Distinct raters per movie."""
    rated = counted(ratings).where(F.col("movie_id").isNotNull())
    return _distinct_users(rated.select("movie_id", "user_id"), "movie_id", "est_raters")


def approx_distinct_users_per_year(ratings: DataFrame) -> DataFrame:
    """Distinct active raters per rating year."""
    rated = counted(ratings).select(rating_year("ts").alias("rating_year"), "user_id")
    return _distinct_users(rated, "rating_year", "est_users")


def value_quantiles(
    counts: DataFrame, group: Sequence[str], probabilities: dict[str, float]
) -> DataFrame:
    """Exact lower quantiles from ``(group..., rating, weight)`` value counts.

    For probability ``p`` the result is the smallest value whose cumulative
    weight reaches ``ceil(p * n)``, i.e. the value of ascending rank
    ``ceil(p * n)``.  Each window partition holds one group's distinct values.
    """
    ordered = Window.partitionBy(*group).orderBy("rating").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*group)
    cumulative = counts.select(
        *group,
        "rating",
        F.sum("weight").over(ordered).alias("cum"),
        F.sum("weight").over(whole).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(p)), F.col("rating"))).alias(name)
        for name, p in probabilities.items()
    ]
    return cumulative.groupBy(*group).agg(F.first("n").alias("n"), *picks)


def approx_median_rating_per_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Median contribution value of each genre (each rating once per genre element per row)."""
    per_movie_value = (
        counted(ratings)
        .where(~F.isnan("rating") & F.col("movie_id").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_genre_value = (
        per_movie_value.join(movie_genre_weights(movies), "movie_id")
        .groupBy("genre", "rating")
        .agg(F.sum(F.col("n") * F.col("n_genre_rows")).alias("weight"))
    )
    return value_quantiles(per_genre_value, ["genre"], {"median_rating": 0.5}).select(
        "genre", "median_rating"
    )


def approx_rating_quantiles_per_movie(
    ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Quartiles of each movie's ratings, for movies with at least ``min_ratings`` non-NaN ratings."""
    per_value = (
        counted(ratings)
        .where(~F.isnan("rating") & F.col("movie_id").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    quartiles = value_quantiles(per_value, ["movie_id"], {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return quartiles.where(F.col("n") >= min_ratings).select("movie_id", "p25", "p50", "p75")


def approx_top_movies(ratings: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Movies drawing at least ``share`` of all rating rows with a movie id, with their counts.

    Counts are exact: per-movie counting is a partial aggregate, so the hot
    movies collapse map-side.  The counts are checkpointed, and the threshold
    comes from their total, so the ratings are scanned once.
    """
    shared_dir(ratings.sparkSession)
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("c"))
        .checkpoint()
    )
    total = per_movie.agg(F.sum("c")).first()[0] or 0
    return per_movie.where(F.col("c") >= F.lit(share * total)).select(
        "movie_id", F.col("c").cast("double").alias("est_rows")
    )
