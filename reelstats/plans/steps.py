"""The single steps the analyses are made of, each applied to the tables on its own.

Useful for checking one step in isolation and for building new analyses from
the same parts: projection, the minimum-count filter, the title, genre, user
and occupation joins, the sum-and-count aggregates, the sorts and the top
row, and the column functions (genre split and explode, age band, rating
year, gender label, title cut, average text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import age_group as age_band
from reelstats.functions.labels import gender_label as gender_text
from reelstats.functions.labels import split_genres as genre_list
from reelstats.functions.text import format_average as average_text
from reelstats.functions.text import truncate_title as short_title
from reelstats.functions.time import rating_year
from reelstats.operators.aggregate import (
    AVG_RATING,
    N_RATINGS,
    RATING_SUM,
    counted,
    finish,
    rating_state,
)
from reelstats.operators.dimensions import user_occupation_lookup
from reelstats.plans import analyses
from reelstats.plans.analyses import MIN_RATINGS, UNKNOWN


def project_columns(ratings: DataFrame) -> DataFrame:
    """The three fields every rating analysis needs; the scan reads only these columns."""
    return ratings.select("user_id", "movie_id", "rating")


def filter_min_ratings(stats: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Groups with at least ``min_ratings`` ratings (SQL ``HAVING``)."""
    return stats.where(F.col(N_RATINGS) >= min_ratings)


def sum_count_by_key(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """``key, rating_sum, n_ratings`` over counted ratings."""
    return rating_state(counted(ratings), [key])


def sum_count_by_composite_key(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``movie_id, gender, rating_sum, n_ratings`` over (rating, users row) contributions."""
    return analyses.movie_attribute_state(ratings, users, "gender", F.col("gender"))


def mean_by_key(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """``key, avg_rating, n_ratings`` over counted ratings."""
    return finish(sum_count_by_key(ratings, key), [key])


def join_movie_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie state with the title of every catalogue row; unknown movies drop out."""
    state = sum_count_by_key(ratings).join(movies.select("movie_id", "title"), "movie_id")
    return state.select("movie_id", "title", RATING_SUM, N_RATINGS)


def join_movie_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each counted rating with the genre text of every catalogue row of its movie."""
    return (
        counted(ratings)
        .select("user_id", "movie_id", "rating")
        .join(movies.select("movie_id", "genres"), "movie_id")
        .select("user_id", "movie_id", "rating", "genres")
    )


def join_user_attributes(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Each counted rating with the gender and age band of every users row of its user."""
    return (
        counted(ratings)
        .select("user_id", "movie_id", "rating")
        .join(users.select("user_id", "gender", age_band("age").alias("age_group")), "user_id")
    )


def lookup_occupation_name(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """``user_id, occupation``: current occupation name, else the code as text."""
    return user_occupation_lookup(users, occupations).select("user_id", "occupation")


def lookup_rating_occupation(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Each counted rating with its user's occupation, ``unknown`` when there is none."""
    lookup = lookup_occupation_name(users, occupations)
    return (
        counted(ratings)
        .select("user_id", "movie_id", "rating")
        .join(lookup, "user_id", "left")
        .select(
            "user_id",
            "movie_id",
            "rating",
            F.coalesce(F.col("occupation"), F.lit(UNKNOWN)).alias("occupation"),
        )
    )


def sort_by_average_desc(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Genre figures, highest average first, ties by genre."""
    return analyses.genre_rating_stats(ratings, movies)


def sort_by_key_asc(ratings: DataFrame) -> DataFrame:
    """Per-movie figures ordered by movie id."""
    return mean_by_key(ratings).orderBy("movie_id")


def top1_by_average(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The single best row by average among movies with enough ratings."""
    return analyses.top_rated_movie(ratings, movies)


def split_genres(movies: DataFrame) -> DataFrame:
    """Each catalogue row's genre list."""
    return movies.select("movie_id", genre_list("genres").alias("genre_list"))


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per genre element of each catalogue row, repeats kept."""
    return movies.select("movie_id", F.explode(genre_list("genres")).alias("genre"))


def age_group(users: DataFrame) -> DataFrame:
    """Each users row's age band."""
    return users.select("user_id", "line_no", "age", age_band("age").alias("age_group"))


def epoch_year(ratings: DataFrame) -> DataFrame:
    """Each rating's UTC year text from ``ts``, ``unknown`` when unreadable."""
    return ratings.select("ts", rating_year("ts").alias("rating_year"))


def gender_label(users: DataFrame) -> DataFrame:
    """Each users row's report label for its gender code."""
    return users.select("user_id", "line_no", "gender", gender_text("gender").alias("gender_label"))


def truncate_title(movies: DataFrame) -> DataFrame:
    """Each catalogue title cut to its first 30 characters."""
    return movies.select("movie_id", "title", short_title("title").alias("short_title"))


def format_average(ratings: DataFrame) -> DataFrame:
    """Per-movie average with its two-decimal report text."""
    return mean_by_key(ratings).select(
        "movie_id", AVG_RATING, average_text(AVG_RATING).alias("avg_text")
    )
