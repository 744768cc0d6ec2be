"""Average rating and count broken down by two attributes, and related profiles.

The same early-aggregation rules as the core analyses apply: genres are
spread over per-movie (or per-movie-and-attribute) states, never over single
ratings, and user attributes join one row per distinct (user, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import age_group, release_year
from reelstats.functions.time import event_time, rating_month, rating_year
from reelstats.operators.aggregate import (
    AVG_RATING,
    N_RATINGS,
    RATING_SUM,
    counted,
    finish,
    merge_state,
    rating_state,
    scale_state,
)
from reelstats.operators.dimensions import user_occupation_lookup, user_profile
from reelstats.operators.joins import movie_row_weights
from reelstats.plans.analyses import (
    UNKNOWN,
    genre_state,
    movie_attribute_state,
    movie_state,
)


def genre_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Average and count per genre and rating year."""
    rated = counted(ratings).where(F.col("movie_id").isNotNull())
    state = rating_state(
        rated.select("movie_id", rating_year("ts").alias("rating_year"), "rating"),
        ["movie_id", "rating_year"],
    )
    return finish(genre_state(state, movies, ["rating_year"]), ["genre", "rating_year"])


def occupation_genre_stats(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame, movies: DataFrame
) -> DataFrame:
    """Average and count per rater occupation and genre; each rating once per genre element."""
    lookup = user_occupation_lookup(users, occupations).select("user_id", "occupation")
    labelled = (
        counted(ratings)
        .select("user_id", "movie_id", "rating")
        .join(lookup, "user_id", "left")
        .select(
            F.coalesce(F.col("occupation"), F.lit(UNKNOWN)).alias("occupation"),
            "movie_id",
            "rating",
        )
    )
    state = rating_state(labelled, ["movie_id", "occupation"])
    return finish(genre_state(state, movies, ["occupation"]), ["occupation", "genre"])


def _attribute_genre_state(ratings, users, movies, attribute, expression) -> DataFrame:
    state = movie_attribute_state(ratings, users, attribute, expression)
    return genre_state(state, movies, [attribute])


def gender_genre_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Average and count per rater gender code and genre."""
    state = _attribute_genre_state(ratings, users, movies, "gender", F.col("gender"))
    return finish(state, ["gender", "genre"])


def age_group_genre_stats(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Average and count per rater age band and genre."""
    state = _attribute_genre_state(ratings, users, movies, "age_group", age_group("age"))
    return finish(state, ["age_group", "genre"])


def genre_gender_pivot(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, male, female and other raters' averages and counts side by side.

    An empty cell has a count of 0 and a null average.
    """
    bucket = (
        F.when(F.col("gender") == "M", "m").when(F.col("gender") == "F", "f").otherwise("other")
    )
    state = _attribute_genre_state(ratings, users, movies, "gender_bucket", bucket)
    cells = []
    for b in ("m", "f", "other"):
        n = F.sum(F.when(F.col("gender_bucket") == b, F.col(N_RATINGS)).otherwise(0))
        s = F.sum(F.when(F.col("gender_bucket") == b, F.col(RATING_SUM)))
        cells += [F.when(n > 0, s / n).alias(f"avg_{b}"), n.alias(f"n_{b}")]
    return state.groupBy("genre").agg(*cells)


def movie_year_stats(ratings: DataFrame) -> DataFrame:
    """Average and count per movie id and rating year; catalogue membership not required."""
    rated = counted(ratings).where(F.col("movie_id").isNotNull())
    keyed = rated.select("movie_id", rating_year("ts").alias("rating_year"), "rating")
    return finish(rating_state(keyed, ["movie_id", "rating_year"]), ["movie_id", "rating_year"])


def movie_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Average and count per movie id and UTC month ``'YYYY-MM'`` (or ``'unknown'``)."""
    rated = counted(ratings).where(F.col("movie_id").isNotNull())
    keyed = rated.select("movie_id", rating_month("ts").alias("rating_month"), "rating")
    return finish(rating_state(keyed, ["movie_id", "rating_month"]), ["movie_id", "rating_month"])


def monthly_rating_stats(ratings: DataFrame) -> DataFrame:
    """Average and count per UTC calendar month ``'YYYY-MM'`` (or ``'unknown'``)."""
    keyed = counted(ratings).select(rating_month("ts").alias("rating_month"), "rating")
    return finish(rating_state(keyed, ["rating_month"]), ["rating_month"])


def user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's average and count per genre, the input to taste profiling."""
    rows = counted(ratings).where(F.col("user_id").isNotNull()).select(
        "user_id",
        "movie_id",
        F.col("rating").alias(RATING_SUM),
        F.lit(1).cast("bigint").alias(N_RATINGS),
    )
    return finish(genre_state(rows, movies, ["user_id"]), ["user_id", "genre"])


def release_year_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Average and count by the ``(YYYY)`` release year at the end of the movie title."""
    years = movie_row_weights(movies.select("movie_id", release_year("title").alias("release_year")), "release_year")
    spread = movie_state(ratings).join(years, "movie_id").select(
        "release_year", *scale_state("n_movie_rows")
    )
    return finish(merge_state(spread, ["release_year"]), ["release_year"])


def demographic_rating_cube(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Average and count over all eight subsets of (gender, age band, occupation).

    ``grouping_id`` has bit 4 for gender rolled up, 2 for age band and 1 for
    occupation; rolled-up columns are null.  Each rating counts once, with the
    attributes of the user's latest line.
    """
    per_user = rating_state(counted(ratings), ["user_id"])
    labelled = per_user.join(user_profile(users, occupations), "user_id", "left").select(
        "gender",
        "age_group",
        F.coalesce(F.col("occupation"), F.lit(UNKNOWN)).alias("occupation"),
        RATING_SUM,
        N_RATINGS,
    )
    cube = labelled.cube("gender", "age_group", "occupation").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum(RATING_SUM).alias(RATING_SUM),
        F.sum(N_RATINGS).alias(N_RATINGS),
    )
    return finish(cube, ["gender", "age_group", "occupation", "grouping_id"])


def gender_rating_gap(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, min_each: int = 5
) -> DataFrame:
    """Per catalogued movie, male minus female average, when each side has ``min_each`` contributions."""
    binary = users.where(F.col("gender").isin("M", "F"))
    state = movie_attribute_state(ratings, binary, "gender", F.col("gender")).join(
        movies.select("movie_id"), "movie_id", "left_semi"
    )
    per_movie = state.groupBy("movie_id").agg(
        *[
            agg
            for g in ("M", "F")
            for agg in (
                F.sum(F.when(F.col("gender") == g, F.col(RATING_SUM))).alias(f"s_{g}"),
                F.sum(F.when(F.col("gender") == g, F.col(N_RATINGS)).otherwise(0)).alias(f"n_{g}"),
            )
        ]
    )
    return per_movie.where((F.col("n_M") >= min_each) & (F.col("n_F") >= min_each)).select(
        "movie_id",
        (F.col("s_M") / F.col("n_M")).alias("avg_m"),
        F.col("n_M").alias("n_m"),
        (F.col("s_F") / F.col("n_F")).alias("avg_f"),
        F.col("n_F").alias("n_f"),
        (F.col("s_M") / F.col("n_M") - F.col("s_F") / F.col("n_F")).alias("gap"),
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rater: count, average, distinct movies and first and last readable event time.

    Distinct movies are counted in two stages, by (user, movie) then by user,
    so a very active user is never gathered into one task.
    """
    rated = counted(ratings).where(F.col("user_id").isNotNull())
    per_pair = rated.groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias(RATING_SUM),
        F.count(F.lit(1)).alias(N_RATINGS),
        F.min(event_time("ts")).alias("first_rated"),
        F.max(event_time("ts")).alias("last_rated"),
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.sum(RATING_SUM).alias(RATING_SUM),
        F.sum(N_RATINGS).alias(N_RATINGS),
        F.count("movie_id").alias("n_movies"),
        F.min("first_rated").alias("first_rated"),
        F.max("last_rated").alias("last_rated"),
    )
    return per_user.select(
        "user_id",
        (F.col(RATING_SUM) / F.col(N_RATINGS)).alias(AVG_RATING),
        N_RATINGS,
        "n_movies",
        "first_rated",
        "last_rated",
    )
