"""Fixed-width text reports of the analyses.

A report is one text line per result row, built with column expressions and
written with ``DataFrame.write.text`` by the executors; nothing is printed
from the driver.  Cells are joined by ``' | '`` and padded on the right to a
minimum width; only titles are cut, to 30 characters.  Averages have two
decimals and counts are unpadded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import gender_label
from reelstats.functions.text import fixed_width_line, format_average, truncate_title
from reelstats.plans import analyses

Layout = Sequence[tuple[Column, int | None]]


def report_lines(result: DataFrame, layout: Layout) -> DataFrame:
    """One ``line`` per row of ``result``, in the row order of ``result``."""
    return result.select(fixed_width_line(layout).alias("line"))


def movie_rating_layout() -> Layout:
    """Movie id (5), title cut to 30 (30), average (10), count."""
    return [
        (F.col("movie_id"), 5),
        (truncate_title("title"), 30),
        (format_average("avg_rating"), 10),
        (F.col("n_ratings"), None),
    ]


def top_movie_layout() -> Layout:
    """Whole title, average and count, unpadded."""
    return [
        (F.col("title"), None),
        (format_average("avg_rating"), None),
        (F.col("n_ratings"), None),
    ]


def genre_layout() -> Layout:
    """Genre (20), average (10), count."""
    return [(F.col("genre"), 20), (format_average("avg_rating"), 10), (F.col("n_ratings"), None)]


def movie_gender_layout() -> Layout:
    """Movie id (5), title (30), gender label (10), average (10), count."""
    return [
        (F.col("movie_id"), 5),
        (truncate_title("title"), 30),
        (gender_label("gender"), 10),
        (format_average("avg_rating"), 10),
        (F.col("n_ratings"), None),
    ]


def movie_age_group_layout() -> Layout:
    """Movie id (5), title (30), age band (12), average (10), count."""
    return [
        (F.col("movie_id"), 5),
        (truncate_title("title"), 30),
        (F.col("age_group"), 12),
        (format_average("avg_rating"), 10),
        (F.col("n_ratings"), None),
    ]


def occupation_layout() -> Layout:
    """Occupation (25), average (10), count."""
    return [
        (F.col("occupation"), 25),
        (format_average("avg_rating"), 10),
        (F.col("n_ratings"), None),
    ]


def yearly_layout() -> Layout:
    """Rating year (10), average (15), count."""
    return [
        (F.col("rating_year"), 10),
        (format_average("avg_rating"), 15),
        (F.col("n_ratings"), None),
    ]


# Layout of the report of each analysis.
LAYOUTS = {
    "movie_rating_stats": movie_rating_layout,
    "top_rated_movie": top_movie_layout,
    "genre_rating_stats": genre_layout,
    "movie_gender_stats": movie_gender_layout,
    "movie_age_group_stats": movie_age_group_layout,
    "occupation_rating_stats": occupation_layout,
    "yearly_rating_stats": yearly_layout,
}


def report_for(analysis: str, result: DataFrame) -> DataFrame:
    """Report lines of ``result``, the output of ``analysis``."""
    return report_lines(result, LAYOUTS[analysis]())


def movie_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Report lines of the per-movie averages."""
    return report_for("movie_rating_stats", analyses.movie_rating_stats(ratings, movies))


def top_movie_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The one report line of the top-rated movie (none if there is no candidate)."""
    return report_for("top_rated_movie", analyses.top_rated_movie(ratings, movies))


def genre_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Report lines of the per-genre averages, best first."""
    return report_for("genre_rating_stats", analyses.genre_rating_stats(ratings, movies))


def movie_gender_report(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Report lines of the per-movie, per-gender averages, by movie id."""
    return report_for("movie_gender_stats", analyses.movie_gender_stats(ratings, users, movies))


def movie_age_group_report(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Report lines of the per-movie, per-age-band averages, by movie id."""
    return report_for(
        "movie_age_group_stats", analyses.movie_age_group_stats(ratings, users, movies)
    )


def occupation_rating_report(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Report lines of the per-occupation averages, by occupation."""
    return report_for(
        "occupation_rating_stats", analyses.occupation_rating_stats(ratings, users, occupations)
    )


def yearly_rating_report(ratings: DataFrame) -> DataFrame:
    """Report lines of the per-year averages, by year."""
    return report_for("yearly_rating_stats", analyses.yearly_rating_stats(ratings))


def all_report_lines(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """``analysis, line``: the report lines of all seven analyses in one table."""
    results = analyses.all_analyses(ratings, movies, users, occupations)
    tagged = [
        report_for(name, result).select(F.lit(name).alias("analysis"), "line")
        for name, result in results.items()
    ]
    combined = tagged[0]
    for part in tagged[1:]:
        combined = combined.unionByName(part)
    return combined


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines as text files under ``path`` (a new folder), keeping row order."""
    lines.write.mode("errorifexists").text(path)
