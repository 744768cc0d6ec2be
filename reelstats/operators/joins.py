"""Join helpers.

No side is hinted for broadcast.  Joins are left to Spark: with adaptive execution it broadcasts a side whose
measured shuffle output is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
and otherwise sort-merge joins, splitting skewed partitions of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import split_genres


def movie_genre_weights(movies: DataFrame) -> DataFrame:
    """``movie_id, genre, n_genre_rows``: how many (movies row, list element) give each pair.

    A rating counts once per genre element on every movies row of its movie,
    so a genre listed twice, or a repeated movies row, weighs twice.
    """
    return (
        movies.select("movie_id", F.explode(split_genres("genres")).alias("genre"))
        .groupBy("movie_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_genre_rows"))
    )


def movie_row_weights(movies: DataFrame, *columns: str) -> DataFrame:
    """``movie_id, columns..., n_movie_rows``: multiplicity of each distinct movies row value."""
    return movies.groupBy("movie_id", *columns).agg(F.count(F.lit(1)).alias("n_movie_rows"))


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Distinct movie ids present in the catalogue."""
    return movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()


def user_ids(users: DataFrame) -> DataFrame:
    """Distinct user ids present in the user dimension."""
    return users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
