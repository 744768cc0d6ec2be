"""Top-k movie lists and movie scores.

Per-group top-k uses ``row_number() <= k``, which Spark limits per group
before and after the shuffle, so a group holding most candidates is cut to
``k`` rows per map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import age_group, split_genres
from reelstats.functions.time import UNKNOWN, rating_year
from reelstats.operators.aggregate import (
    AVG_RATING,
    N_RATINGS,
    RATING_SUM,
    counted,
    finish,
    rating_state,
)
from reelstats.operators.joins import catalogue_ids
from reelstats.operators.ranking import RANK, best_rated_order, top_k_per_group
from reelstats.plans.analyses import MIN_RATINGS, movie_attribute_state, movie_state
from reelstats.session import shared_dir

TOP_K = 10


def _qualified(stats: DataFrame, min_ratings: int) -> DataFrame:
    return stats.where((F.col(N_RATINGS) >= min_ratings) & ~F.isnan(F.col(AVG_RATING)))


def _ranked(candidates: DataFrame, group: str, k: int) -> DataFrame:
    ranked = top_k_per_group(candidates, [group], best_rated_order(), k)
    return ranked.select(group, F.col(RANK), "movie_id", AVG_RATING, N_RATINGS)


def movie_stats(ratings: DataFrame) -> DataFrame:
    """``movie_id, avg_rating, n_ratings`` per non-null movie id, catalogued or not."""
    return finish(movie_state(ratings), ["movie_id"])


def movies_with_min_ratings(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Movies with at least ``min_ratings`` counted ratings, with their figures."""
    return movie_stats(ratings).where(F.col(N_RATINGS) >= min_ratings)


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_K, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """The ``k`` best-rated movies of each genre among movies with ``min_ratings`` ratings.

    A movie's figures count each rating once; it belongs to every genre any of
    its catalogue rows lists.
    """
    membership = (
        movies.select("movie_id", F.explode(split_genres("genres")).alias("genre"))
        .distinct()
    )
    candidates = _qualified(movie_stats(ratings), min_ratings).join(membership, "movie_id")
    return _ranked(candidates, "genre", k)


def _top_movies_per_user_attribute(
    ratings, users, movies, attribute, expression, k, min_ratings
) -> DataFrame:
    state = movie_attribute_state(ratings, users, attribute, expression).join(
        catalogue_ids(movies), "movie_id", "left_semi"
    )
    candidates = _qualified(finish(state, [attribute, "movie_id"]), min_ratings)
    return _ranked(candidates, attribute, k)


def top_movies_per_age_group(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = TOP_K,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """The ``k`` best-rated catalogued movies for each rater age band (null band included)."""
    return _top_movies_per_user_attribute(
        ratings, users, movies, "age_group", age_group("age"), k, min_ratings
    )


def top_movies_per_gender(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = TOP_K,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """The ``k`` best-rated catalogued movies for each rater gender code (null included)."""
    return _top_movies_per_user_attribute(
        ratings, users, movies, "gender", F.col("gender"), k, min_ratings
    )


def top_movies_per_year(
    ratings: DataFrame, k: int = TOP_K, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """The ``k`` best-rated movies of each readable rating year."""
    keyed = (
        counted(ratings)
        .where(F.col("movie_id").isNotNull())
        .select("movie_id", rating_year("ts").alias("rating_year"), "rating")
        .where(F.col("rating_year") != UNKNOWN)
    )
    stats = finish(rating_state(keyed, ["rating_year", "movie_id"]), ["rating_year", "movie_id"])
    return _ranked(_qualified(stats, min_ratings), "rating_year", k)


def weighted_movie_score(ratings: DataFrame, prior_weight: int = MIN_RATINGS) -> DataFrame:
    """Movie averages shrunk toward the overall mean: ``(v*R + m*C) / (v + m)``.

    The per-movie states (ratings without a movie id form one more state) are
    checkpointed once; ``C``, the mean of all counted ratings, is read from
    them, and the scores are built from the same checkpoint, so the ratings
    are scanned once.
    """
    shared_dir(ratings.sparkSession)
    every_state = rating_state(counted(ratings), ["movie_id"]).checkpoint()
    overall = every_state.agg(F.sum(RATING_SUM).alias("s"), F.sum(N_RATINGS).alias("n")).first()
    mean = overall["s"] / overall["n"] if overall["n"] else None
    state = every_state.where(F.col("movie_id").isNotNull())
    v, m = F.col(N_RATINGS), F.lit(float(prior_weight))
    r = F.col(RATING_SUM) / v
    return state.select(
        "movie_id",
        r.alias(AVG_RATING),
        N_RATINGS,
        ((v * r + m * F.lit(mean).cast("double")) / (v + m)).alias("weighted_score"),
    )
