"""The seven rating analyses.

Each one returns an unevaluated DataFrame.  The common shape is: aggregate the
fact table to a ``(rating_sum, n_ratings)`` state as early as the semantics
allow, join the much smaller state to a dimension, then roll it up.  Titles
are attached after aggregation, genres are exploded after aggregation, and the
occupation lookup joins one row per user instead of one row per rating.

Counted ratings are rows with a non-null rating; repeated rows count every
time; a NaN rating makes its group's average NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import age_group
from reelstats.functions.time import rating_year
from reelstats.operators.aggregate import (
    N_RATINGS,
    RATING_SUM,
    counted,
    finish,
    merge_state,
    rating_state,
    scale_state,
)
from reelstats.operators.dimensions import user_attribute_weights, user_occupation_lookup
from reelstats.operators.joins import movie_genre_weights
from reelstats.operators.ranking import top_one

MIN_RATINGS = 5
UNKNOWN = "unknown"


def movie_state(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating_sum, n_ratings`` over counted ratings of known movie ids."""
    rated = counted(ratings).where(F.col("movie_id").isNotNull())
    return rating_state(rated, ["movie_id"])


def movie_stats_from_state(state: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`movie_rating_stats` from an already computed :func:`movie_state`."""
    titled = state.join(movies.select("movie_id", "title"), "movie_id")
    return finish(titled, ["movie_id", "title"])


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Average and count per rated movie, with one row per catalogue row of that movie.

    Ratings of movies missing from the catalogue, and unrated movies, give no row.
    """
    return movie_stats_from_state(movie_state(ratings), movies)


def top_from_stats(stats: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """:func:`top_rated_movie` from :func:`movie_rating_stats` rows."""
    candidates = stats.where(
        (F.col(N_RATINGS) >= min_ratings) & ~F.isnan(F.col("avg_rating"))
    )
    return top_one(
        candidates,
        [F.col("avg_rating").desc(), F.col("movie_id").asc(), F.col("title").asc()],
    )


def top_rated_movie(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """The movie with the highest average among those with at least ``min_ratings`` ratings.

    Ties go to the smallest movie id, then the smallest title.  NaN averages are
    not candidates.  No candidate gives no row.
    """
    return top_from_stats(movie_rating_stats(ratings, movies), min_ratings)


def genre_state(state: DataFrame, movies: DataFrame, keys: list[str]) -> DataFrame:
    """Spread per-movie states over the movie's genres and roll them up to ``genre`` + ``keys``.

    ``state`` carries ``movie_id``, ``keys`` and a rating state.  Each genre
    element of each movies row takes the whole state, so a rating counts once
    for every genre listed on its movie.  The explode happens per movie, not
    per rating.
    """
    spread = state.join(movie_genre_weights(movies), "movie_id").select(
        *keys, "genre", *scale_state("n_genre_rows")
    )
    return merge_state(spread, [*keys, "genre"])


def genre_stats_from_state(state: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`genre_rating_stats` from an already computed :func:`movie_state`."""
    per_genre = genre_state(state, movies, [])
    return finish(per_genre, ["genre"]).orderBy(
        F.col("avg_rating").desc(), F.col("genre").asc()
    )


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Average and count per genre, best first, then by genre."""
    return genre_stats_from_state(movie_state(ratings), movies)


def movie_attribute_state(
    ratings: DataFrame, users: DataFrame, attribute: str, expression
) -> DataFrame:
    """``movie_id, <attribute>, rating_sum, n_ratings`` over (rating, users row) contributions.

    Every users row of the rating's user contributes the rating once; ratings
    of users missing from ``users`` drop out.
    """
    weights = user_attribute_weights(
        users.select("user_id", expression.alias(attribute)), attribute
    )
    contributions = counted(ratings).select("user_id", "movie_id", "rating").join(
        weights, "user_id"
    )
    return contributions.groupBy("movie_id", attribute).agg(
        F.sum(F.col("rating") * F.col("n_user_rows")).alias(RATING_SUM),
        F.sum("n_user_rows").alias(N_RATINGS),
    )


def _movie_attribute_stats(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, attribute: str, expression
) -> DataFrame:
    state = movie_attribute_state(ratings, users, attribute, expression)
    titled = state.join(movies.select("movie_id", "title"), "movie_id")
    return finish(titled, ["movie_id", "title", attribute]).orderBy("movie_id")


def movie_gender_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Average and count per movie and rater gender code as stored, by movie id."""
    return _movie_attribute_stats(ratings, users, movies, "gender", F.col("gender"))


def movie_age_group_stats(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Average and count per movie and rater age band, by movie id."""
    return _movie_attribute_stats(ratings, users, movies, "age_group", age_group("age"))


def occupation_state(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame, keys: list[str]
) -> DataFrame:
    """``occupation, keys..., rating_sum, n_ratings`` with every counted rating exactly once.

    Ratings are first aggregated per user (and ``keys``), so the hot users
    collapse map-side and the lookup joins one row per user.  A missing user or
    a null code reads ``unknown``.
    """
    per_user = rating_state(counted(ratings), ["user_id", *keys])
    lookup = user_occupation_lookup(users, occupations).select("user_id", "occupation")
    labelled = per_user.join(lookup, "user_id", "left").select(
        F.coalesce(F.col("occupation"), F.lit(UNKNOWN)).alias("occupation"),
        *keys,
        RATING_SUM,
        N_RATINGS,
    )
    return merge_state(labelled, ["occupation", *keys])


def occupation_rating_stats(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Average and count per occupation name, by name; the counts add up to all counted ratings."""
    state = occupation_state(ratings, users, occupations, [])
    return finish(state, ["occupation"]).orderBy("occupation")


def yearly_rating_stats(ratings: DataFrame) -> DataFrame:
    """Average and count per UTC calendar year of the rating, by year as text."""
    yearly = counted(ratings).select(rating_year("ts").alias("rating_year"), "rating")
    return finish(rating_state(yearly, ["rating_year"]), ["rating_year"]).orderBy(
        "rating_year"
    )


def all_analyses(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    movie_totals: DataFrame | None = None,
    min_ratings: int = MIN_RATINGS,
) -> dict[str, DataFrame]:
    """The seven analyses over one set of inputs, by name.

    ``movie_totals``, a materialised :func:`movie_state` of ``ratings``, lets
    the per-movie, top-movie and genre analyses share one aggregation.
    """
    state = movie_totals if movie_totals is not None else movie_state(ratings)
    per_movie = movie_stats_from_state(state, movies)
    return {
        "movie_rating_stats": per_movie,
        "top_rated_movie": top_from_stats(per_movie, min_ratings),
        "genre_rating_stats": genre_stats_from_state(state, movies),
        "movie_gender_stats": movie_gender_stats(ratings, users, movies),
        "movie_age_group_stats": movie_age_group_stats(ratings, users, movies),
        "occupation_rating_stats": occupation_rating_stats(ratings, users, occupations),
        "yearly_rating_stats": yearly_rating_stats(ratings),
    }
