"""Work on rating files as delivered: the seven analyses, and what arrived more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.plans.analyses import all_analyses, movie_state
from reelstats.sources.landing import good_lines, parse_rating_lines

# The column that tells an analysis's groups apart, besides the movie.
GROUPED_BY = {
    "movie_rating_stats": None,
    "top_rated_movie": None,
    "genre_rating_stats": "genre",
    "movie_gender_stats": "gender",
    "movie_age_group_stats": "age_group",
    "occupation_rating_stats": "occupation",
    "yearly_rating_stats": "rating_year",
}


def landed_rating_analyses(
    lines: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    min_ratings: int,
    folder: str,
) -> DataFrame:
    """The seven analyses over the good lines among ``lines``, each line once, in one table.

    ``min_ratings`` is what the top movie needs.  ``analysis`` names each row's
    analysis; ``movie_id``, ``title`` and ``group_value`` are null where it has
    none.  Lines are parsed once: the ratings they hold and the totals of each
    movie are written to the new ``folder``, from where all analyses read them.
    """
    spark = lines.sparkSession
    parsed = good_lines(parse_rating_lines(lines)).select("user_id", "movie_id", "rating", "ts")
    parsed.write.parquet(f"{folder}/ratings")
    ratings = spark.read.schema(parsed.schema).parquet(f"{folder}/ratings")
    totals = movie_state(ratings)
    totals.write.parquet(f"{folder}/movie_totals")
    totals = spark.read.schema(totals.schema).parquet(f"{folder}/movie_totals")
    results = all_analyses(ratings, movies, users, occupations, totals, min_ratings)

    def column(result: DataFrame, name: str | None, kind: str) -> F.Column:
        return F.col(name) if name in result.columns else F.lit(None).cast(kind)

    return reduce(
        DataFrame.unionByName,
        (
            result.select(
                F.lit(name).alias("analysis"),
                column(result, "movie_id", "bigint").alias("movie_id"),
                column(result, "title", "string").alias("title"),
                column(result, GROUPED_BY[name], "string").alias("group_value"),
                "avg_rating",
                "n_ratings",
            )
            for name, result in results.items()
        ),
    )


def redelivery_report(lines: DataFrame) -> DataFrame:
    """Per landed file, its lines, those that arrived more than once, and those quarantined.

    A line is a file name and line number, however many copies of it arrived.
    Blank lines and headers count as lines but are never quarantined.
    """
    keys = ["file_name", "line_no"]
    arrived = lines.select(*keys, F.lit(1).alias("copies"), F.lit(False).alias("bad"))
    bad = parse_rating_lines(lines).where("reason is not null")
    per_line = (
        arrived.unionByName(bad.select(*keys, F.lit(0).alias("copies"), F.lit(True).alias("bad")))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("copies"), F.max("bad").alias("bad"))
    )
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("copies") > 1).alias("n_redelivered"),
        F.count_if("bad").alias("n_quarantined"),
    )
