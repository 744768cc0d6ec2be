"""Dimension views: current users and occupations, the genre bridge, catalogue checks and
the enriched rating table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import split_genres
from reelstats.functions.time import rating_year
from reelstats.operators import dimensions
from reelstats.operators.aggregate import N_RATINGS, RATING_SUM, counted, finish, rating_state
from reelstats.plans.analyses import UNKNOWN

users_current = dimensions.users_current
occupations_current = dimensions.occupations_current
user_occupation_lookup = dimensions.user_occupation_lookup


def upsert_latest(current: DataFrame, updates: DataFrame, key: str, order: str) -> DataFrame:
    """Merge ``updates`` into ``current`` keeping, per ``key``, the row with the largest ``order``.

    Applying the same updates again gives the same table, so a reload is harmless.
    """
    return dimensions.latest_by(current.unionByName(updates), key, order)


def movie_genre_bridge(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) over all catalogue rows; null genres give no row."""
    return movies.select("movie_id", F.explode(split_genres("genres")).alias("genre")).distinct()


def genre_cooccurrence_stats(movies: DataFrame) -> DataFrame:
    """Pairs of genres listed together on a catalogue row, with the number of such movies.

    Pairs are formed inside each row's own, de-duplicated genre list, so the
    work per row is bounded by that row's list.
    """
    genre_set = F.array_distinct(split_genres("genres"))
    pairs = F.flatten(
        F.transform(
            genre_set,
            lambda a: F.transform(
                F.filter(genre_set, lambda b: a < b),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    per_movie = (
        movies.select("movie_id", F.explode(pairs).alias("pair"))
        .select("movie_id", "pair.genre_a", "pair.genre_b")
        .distinct()
    )
    return per_movie.groupBy("genre_a", "genre_b").agg(F.count("movie_id").alias("n_movies"))


def conflicting_movie_ids(movies: DataFrame) -> DataFrame:
    """Movie ids whose catalogue rows disagree on (title, genres), compared exactly."""
    versions = movies.groupBy("movie_id", "title", "genres").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("movie_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_versions") >= 2)


def films_under_several_ids(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Titles that several movie ids carry, with the figures of all their ratings together.

    Titles are compared in lower case, without spaces around them and with
    single spaces within.  Ratings are summed per movie first, so the join
    with titles moves a row for each movie.
    """
    title_key = F.lower(F.regexp_replace(F.trim("title"), " +", " "))
    titles = (
        movies.where("movie_id is not null")
        .select("movie_id", title_key.alias("title_key"))
        .where("title_key <> ''")
        .distinct()
    )
    rated = rating_state(counted(ratings).where("movie_id is not null"), ["movie_id"])
    together = (
        titles.join(rated, "movie_id", "left")
        .groupBy("title_key")
        .agg(
            F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
            F.sum(RATING_SUM).alias(RATING_SUM),
            F.coalesce(F.sum(N_RATINGS), F.lit(0)).alias(N_RATINGS),
        )
        .where(F.size("movie_ids") > 1)
    )
    return finish(together, ["title_key", "movie_ids"])


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue movie ids with no counted rating."""
    rated = counted(ratings).select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return (
        movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
        .join(rated, "movie_id", "left_anti")
    )


def enriched_ratings(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Every ratings row with the rater's current gender, age band, occupation and the rating year."""
    profile = dimensions.user_profile(users, occupations)
    return ratings.select("user_id", "movie_id", "rating", "ts").join(
        profile, "user_id", "left"
    ).select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "gender",
        "age_group",
        F.coalesce(F.col("occupation"), F.lit(UNKNOWN)).alias("occupation"),
        rating_year("ts").alias("rating_year"),
    )
