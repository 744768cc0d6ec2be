"""One entry point per analysis: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the ``ratings``, ``rating_lines``,
``movies``, ``users`` and ``occupations`` parquet tables.  Each job reads the
tables it needs with their declared schemas and returns the analysis as an
unevaluated DataFrame; jobs that write tables or text do so under the
session's shared work folder (see :mod:`reelstats.session`) and return what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans import (
    analyses,
    audience,
    backtest,
    batch,
    breakdowns,
    catalogue,
    distributions,
    landed,
    modeling,
    movie_stats,
    quality,
    rankings,
    reception,
    reports,
    similarity,
    steps,
    trends,
)
from reelstats.session import run_dir
from reelstats.streaming import ingest as stream_ingest
from reelstats.streaming import running
from reelstats.sources import versions
from reelstats.sources.landing import bad_lines, parse_rating_lines
from reelstats.sources.tables import USERS_SCHEMA, load_tables
from reelstats.sources.text import text_dimensions


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per rated movie, one row per catalogue row of the movie."""
    t = load_tables(spark, tables_dir)
    return analyses.movie_rating_stats(t.ratings, t.movies)


def top_rated_movie(
    spark: SparkSession, tables_dir: str, min_ratings: int = analyses.MIN_RATINGS
) -> DataFrame:
    """The best-rated movie among those with enough ratings (ties: smallest id, then title)."""
    t = load_tables(spark, tables_dir)
    return analyses.top_rated_movie(t.ratings, t.movies, min_ratings)


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per genre, a rating counting once per genre listed; best first."""
    t = load_tables(spark, tables_dir)
    return analyses.genre_rating_stats(t.ratings, t.movies)


def movie_gender_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per movie and rater gender code, ordered by movie id."""
    t = load_tables(spark, tables_dir)
    return analyses.movie_gender_stats(t.ratings, t.users, t.movies)


def movie_age_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per movie and rater age band, ordered by movie id."""
    t = load_tables(spark, tables_dir)
    return analyses.movie_age_group_stats(t.ratings, t.users, t.movies)


def occupation_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per occupation of the rater's current line, every rating once."""
    t = load_tables(spark, tables_dir)
    return analyses.occupation_rating_stats(t.ratings, t.users, t.occupations)


def yearly_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per UTC year of the rating, 'unknown' for unreadable times."""
    t = load_tables(spark, tables_dir)
    return analyses.yearly_rating_stats(t.ratings)


# Breakdowns by two attributes and profiles.


def genre_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per genre and rating year."""
    t = load_tables(spark, tables_dir)
    return breakdowns.genre_year_stats(t.ratings, t.movies)


def occupation_genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per rater occupation and genre."""
    t = load_tables(spark, tables_dir)
    return breakdowns.occupation_genre_stats(t.ratings, t.users, t.occupations, t.movies)


def gender_genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per rater gender code and genre."""
    t = load_tables(spark, tables_dir)
    return breakdowns.gender_genre_stats(t.ratings, t.users, t.movies)


def age_group_genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per rater age band and genre."""
    t = load_tables(spark, tables_dir)
    return breakdowns.age_group_genre_stats(t.ratings, t.users, t.movies)


def genre_gender_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, male, female and other raters' averages and counts side by side."""
    t = load_tables(spark, tables_dir)
    return breakdowns.genre_gender_pivot(t.ratings, t.users, t.movies)


def movie_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per movie id and rating year."""
    t = load_tables(spark, tables_dir)
    return breakdowns.movie_year_stats(t.ratings)


def monthly_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per UTC month of the rating ('YYYY-MM')."""
    t = load_tables(spark, tables_dir)
    return breakdowns.monthly_rating_stats(t.ratings)


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's average rating and count per genre."""
    t = load_tables(spark, tables_dir)
    return breakdowns.user_genre_profile(t.ratings, t.movies)


def release_year_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count by the '(YYYY)' release year at the end of the title."""
    t = load_tables(spark, tables_dir)
    return breakdowns.release_year_rating_stats(t.ratings, t.movies)


def demographic_rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averages and counts over all subsets of gender, age band and occupation, with grouping_id."""
    t = load_tables(spark, tables_dir)
    return breakdowns.demographic_rating_cube(t.ratings, t.users, t.occupations)


def gender_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, male minus female average when each side has at least five ratings."""
    t = load_tables(spark, tables_dir)
    return breakdowns.gender_rating_gap(t.ratings, t.users, t.movies)


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rater: count, average, distinct movies, first and last rating time."""
    t = load_tables(spark, tables_dir)
    return breakdowns.user_rating_stats(t.ratings)


# Rankings and scores.


def movies_with_min_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies with at least five counted ratings, with their figures."""
    t = load_tables(spark, tables_dir)
    return rankings.movies_with_min_ratings(t.ratings)


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated movies (five ratings or more) of each genre."""
    t = load_tables(spark, tables_dir)
    return rankings.top_movies_per_genre(t.ratings, t.movies)


def top_movies_per_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated catalogued movies for each rater age band."""
    t = load_tables(spark, tables_dir)
    return rankings.top_movies_per_age_group(t.ratings, t.users, t.movies)


def top_movies_per_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated catalogued movies for each rater gender code."""
    t = load_tables(spark, tables_dir)
    return rankings.top_movies_per_gender(t.ratings, t.users, t.movies)


def top_movies_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated movies of each readable rating year."""
    t = load_tables(spark, tables_dir)
    return rankings.top_movies_per_year(t.ratings)


def weighted_movie_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie averages shrunk toward the overall mean with a prior of five ratings."""
    t = load_tables(spark, tables_dir)
    return rankings.weighted_movie_score(t.ratings)


# Time series.


def monthly_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly average with a trailing three-month average, empty months included."""
    t = load_tables(spark, tables_dir)
    return trends.monthly_moving_average(t.ratings)


def movie_cumulative_yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie and year, that year's ratings and the running total."""
    t = load_tables(spark, tables_dir)
    return trends.movie_cumulative_yearly_counts(t.ratings)


# Distributions, quantiles and estimates.


def movie_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ratings at each rating value for each movie."""
    t = load_tables(spark, tables_dir)
    return distributions.movie_rating_histogram(t.ratings)


def rating_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of all ratings at each rating value."""
    t = load_tables(spark, tables_dir)
    return distributions.rating_value_distribution(t.ratings)


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++ sketch)."""
    t = load_tables(spark, tables_dir)
    return distributions.approx_distinct_raters_per_movie(t.ratings)


def approx_distinct_users_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per rating year (HyperLogLog++ sketch)."""
    t = load_tables(spark, tables_dir)
    return distributions.approx_distinct_users_per_year(t.ratings)


def approx_median_rating_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median rating contribution of each genre, exact, from value histograms."""
    t = load_tables(spark, tables_dir)
    return distributions.approx_median_rating_per_genre(t.ratings, t.movies)


def approx_rating_quantiles_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of each movie's ratings (movies with five or more), exact."""
    t = load_tables(spark, tables_dir)
    return distributions.approx_rating_quantiles_per_movie(t.ratings)


def approx_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies drawing at least one percent of all rating rows, with their counts."""
    t = load_tables(spark, tables_dir)
    return distributions.approx_top_movies(t.ratings)


# Dimensions and catalogue.


def users_current(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The latest line of each user, kept in a lasting table.

    ``table`` is the table's folder; without it, a new one is made.
    """
    users = load_tables(spark, tables_dir).users
    folder = table or run_dir(spark, "users_current")
    return versions.upsert(
        spark,
        folder,
        USERS_SCHEMA,
        lambda current: catalogue.upsert_latest(current, users, "user_id", "line_no"),
    )


def occupations_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest line of each occupation code."""
    return catalogue.occupations_current(load_tables(spark, tables_dir).occupations)


def user_occupation_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current occupation code and its current name."""
    t = load_tables(spark, tables_dir)
    return catalogue.user_occupation_lookup(t.users, t.occupations)


def movie_genre_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (movie, genre) pairs over all catalogue rows."""
    return catalogue.movie_genre_bridge(load_tables(spark, tables_dir).movies)


def genre_cooccurrence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of genres listed together, with the number of movies listing both."""
    return catalogue.genre_cooccurrence_stats(load_tables(spark, tables_dir).movies)


def conflicting_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids whose catalogue rows disagree on title or genres."""
    return catalogue.conflicting_movie_ids(load_tables(spark, tables_dir).movies)


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movies without any counted rating."""
    t = load_tables(spark, tables_dir)
    return catalogue.unrated_movies(t.ratings, t.movies)


def enriched_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched rating table to a new run folder and return it."""
    t = load_tables(spark, tables_dir)
    folder = run_dir(spark, "enriched_ratings")
    return batch.write_enriched_ratings(spark, t.ratings, t.users, t.occupations, folder)


# Data quality.


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings whose movie or user is null or missing from its dimension."""
    t = load_tables(spark, tables_dir)
    return quality.orphan_ratings(t.ratings, t.movies, t.users)


def repeat_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and movie pairs rated more than once, with their rating spread and files."""
    return quality.repeat_ratings(load_tables(spark, tables_dir).ratings)


def ratings_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows matching each of nine data-quality checks."""
    t = load_tables(spark, tables_dir)
    return quality.ratings_quality_summary(t.ratings, t.movies, t.users)


def late_rating_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, unreadable times, rows over seven days late and future rows."""
    return quality.late_rating_audit(load_tables(spark, tables_dir).ratings)


def latest_user_movie_ratings(
    spark: SparkSession, tables_dir: str, table: str | None = None
) -> DataFrame:
    """Each user's latest rating of each movie by event time, kept in a lasting table.

    ``table`` is the table's folder; without it, a new one is made.
    """
    ratings = load_tables(spark, tables_dir).ratings
    current = versions.upsert(
        spark,
        table or run_dir(spark, "latest_user_movie_ratings"),
        quality.CURRENT_RATINGS_SCHEMA,
        lambda current: quality.upsert_current_ratings(current, ratings),
    )
    return current.drop("loaded_at")


# Reports.  Each job writes its lines as text into a new run folder and
# returns them in report order.


def _written_report(spark: SparkSession, name: str, lines: DataFrame) -> DataFrame:
    folder = run_dir(spark, name)
    lines = lines.checkpoint()  # keeps the order, and the analysis runs once
    reports.write_report(lines, folder)
    return lines


def movie_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width report of the per-movie averages, written as text."""
    t = load_tables(spark, tables_dir)
    return _written_report(spark, "movie_rating_report", reports.movie_rating_report(t.ratings, t.movies))


def top_movie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text line naming the top-rated movie, its average and count."""
    t = load_tables(spark, tables_dir)
    return _written_report(spark, "top_movie_report", reports.top_movie_report(t.ratings, t.movies))


def genre_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width report of the per-genre averages, best first, written as text."""
    t = load_tables(spark, tables_dir)
    return _written_report(spark, "genre_rating_report", reports.genre_rating_report(t.ratings, t.movies))


def movie_gender_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width report of the per-movie, per-gender averages, written as text."""
    t = load_tables(spark, tables_dir)
    return _written_report(
        spark, "movie_gender_report", reports.movie_gender_report(t.ratings, t.users, t.movies)
    )


def movie_age_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width report of the per-movie, per-age-band averages, written as text."""
    t = load_tables(spark, tables_dir)
    return _written_report(
        spark, "movie_age_group_report", reports.movie_age_group_report(t.ratings, t.users, t.movies)
    )


def occupation_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width report of the per-occupation averages, written as text."""
    t = load_tables(spark, tables_dir)
    return _written_report(
        spark,
        "occupation_rating_report",
        reports.occupation_rating_report(t.ratings, t.users, t.occupations),
    )


def yearly_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width report of the per-year averages, written as text."""
    t = load_tables(spark, tables_dir)
    return _written_report(spark, "yearly_rating_report", reports.yearly_rating_report(t.ratings))


# Jobs that write.


def rating_analyses_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the seven analyses into a new run folder; rows written per analysis."""
    t = load_tables(spark, tables_dir)
    folder = run_dir(spark, "rating_analyses")
    return batch.run_rating_analyses(spark, t.ratings, t.movies, t.users, t.occupations, folder)


def ratings_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export ratings partitioned by rating year into a new run folder; rows per partition."""
    t = load_tables(spark, tables_dir)
    return batch.export_ratings_by_year(spark, t.ratings, run_dir(spark, "ratings_by_year"))


def rating_lines_ingest(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Landed lines added once each to a typed ratings table, or else to a quarantine.

    ``table`` is the folder that holds both; without it, a new one is made.
    Returns the ratings table as it then stands.
    """
    lines = load_tables(spark, tables_dir).rating_lines
    folder = table or run_dir(spark, "rating_lines")
    good, _ = batch.ingest_rating_lines(spark, lines, f"{folder}/ratings", f"{folder}/quarantine")
    return good


def landed_rating_analyses(
    spark: SparkSession, tables_dir: str, min_ratings: int = 50, dimensions: str | None = None
) -> DataFrame:
    """The seven analyses over the rating lines as delivered, in one table.

    ``dimensions`` is a folder of headerless ``movies.txt``, ``users.txt`` and
    ``occupations.txt`` to use in place of the tables of these names.
    """
    t = load_tables(spark, tables_dir)
    named = (
        text_dimensions(spark, dimensions)
        if dimensions
        else {"movies": t.movies, "users": t.users, "occupations": t.occupations}
    )
    folder = run_dir(spark, "landed_rating_analyses")
    return landed.landed_rating_analyses(
        t.rating_lines, min_ratings=min_ratings, folder=folder, **named
    )


def movie_stats_refresh(
    spark: SparkSession, tables_dir: str, table: str | None = None
) -> DataFrame:
    """Per-movie figures brought up to date with the landed rating lines.

    ``table`` is the folder of the lasting table; it begins with the ratings
    table if it does not exist yet.  Without it, a new one is made.
    """
    t = load_tables(spark, tables_dir)
    folder = table or run_dir(spark, "movie_stats")
    if not versions.committed_runs(spark, folder):
        movie_stats.start_movie_stats(t.ratings, folder)
    movie_stats.land_rating_lines(t.rating_lines, folder)
    return movie_stats.movie_stats(spark, folder)


def landed_file_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, its lines, those delivered more than once, and those quarantined."""
    return landed.redelivery_report(load_tables(spark, tables_dir).rating_lines)


def rating_prior_reception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating with the number and average of its movie's earlier ratings."""
    return reception.prior_reception(load_tables(spark, tables_dir).ratings)


def rater_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who first rated in a month, how many rate in each later one."""
    return reception.cohort_retention(load_tables(spark, tables_dir).ratings)


def rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sittings: when, how many ratings and movies, and how generous."""
    return audience.rating_sessions(load_tables(spark, tables_dir).ratings)


def audience_balanced_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's average if its raters were made up like all users."""
    t = load_tables(spark, tables_dir)
    return audience.audience_balanced_scores(t.ratings, t.users)


def movie_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and count per movie and month."""
    return breakdowns.movie_monthly_trend(load_tables(spark, tables_dir).ratings)


def films_under_several_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles listed under several movie ids, with the figures of their ratings together."""
    t = load_tables(spark, tables_dir)
    return catalogue.films_under_several_ids(t.ratings, t.movies)


def rating_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that fail parsing, with the first rule each breaks."""
    return bad_lines(parse_rating_lines(load_tables(spark, tables_dir).rating_lines))


# Streams.  Each job streams the table's files once to completion
# (``availableNow``) into a new run folder and returns the current result;
# in production the same ``start_*`` calls run with a processing-time trigger.


def _stream_path(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table, usable as a stream source for a file or a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _run_change_log(spark: SparkSession, name: str, state: DataFrame, keys: list[str]) -> DataFrame:
    folder = run_dir(spark, name)
    query = running.start_change_log(
        state, f"{folder}/changes", f"{folder}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return running.current_state(spark, f"{folder}/changes", keys)


def streaming_rating_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines streamed into the typed ratings table and a quarantine; the table as ingested."""
    folder = run_dir(spark, "streaming_rating_ingest")
    lines = stream_ingest.rating_line_stream(spark, _stream_path(tables_dir, "rating_lines"))
    query = stream_ingest.start_line_ingest(
        spark,
        lines,
        f"{folder}/ratings",
        f"{folder}/quarantine",
        f"{folder}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return stream_ingest.ingested(spark, f"{folder}/ratings")


def streaming_movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running average and count per movie over the rating stream."""
    ratings = running.rating_stream(spark, _stream_path(tables_dir, "ratings"))
    state = _run_change_log(
        spark, "streaming_movie_rating_stats", running.movie_state_stream(ratings), ["movie_id"]
    )
    return running.finished(state, ["movie_id"])


def streaming_yearly_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running average and count per rating year over the rating stream."""
    ratings = running.rating_stream(spark, _stream_path(tables_dir, "ratings"))
    state = _run_change_log(
        spark, "streaming_yearly_rating_stats", running.yearly_state_stream(ratings), ["rating_year"]
    )
    return running.finished(state, ["rating_year"])


def streaming_genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running average and count per genre, the stream joined to the catalogue."""
    t = load_tables(spark, tables_dir)
    ratings = running.rating_stream(spark, _stream_path(tables_dir, "ratings"))
    state = _run_change_log(
        spark,
        "streaming_genre_rating_stats",
        running.genre_state_stream(ratings, t.movies),
        ["genre"],
    )
    return running.finished(state, ["genre"])


def streaming_occupation_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running average and count per rater occupation over the rating stream."""
    t = load_tables(spark, tables_dir)
    ratings = running.rating_stream(spark, _stream_path(tables_dir, "ratings"))
    state = _run_change_log(
        spark,
        "streaming_occupation_rating_stats",
        running.occupation_state_stream(ratings, t.users, t.occupations),
        ["occupation"],
    )
    return running.finished(state, ["occupation"])


def streaming_daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily event-time counts and averages of ratings loaded at most seven days late."""
    ratings = running.rating_stream(spark, _stream_path(tables_dir, "ratings"))
    state = _run_change_log(
        spark, "streaming_daily_rating_counts", running.daily_state_stream(ratings), ["rating_day"]
    )
    return running.finished(state, ["rating_day"])


def streaming_daily_rating_counts_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts and averages of the days that can no longer change."""
    folder = run_dir(spark, "streaming_daily_rating_counts_final")
    ratings = running.rating_stream(spark, _stream_path(tables_dir, "ratings"))
    query = running.start_final_daily(
        ratings, f"{folder}/days", f"{folder}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return spark.read.schema(running.FINAL_DAYS).parquet(f"{folder}/days")


def streaming_top_rated_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-rated movie kept current over the rating stream."""
    t = load_tables(spark, tables_dir)
    ratings = running.rating_stream(spark, _stream_path(tables_dir, "ratings"))
    state = _run_change_log(
        spark, "streaming_top_rated_movie", running.movie_state_stream(ratings), ["movie_id"]
    )
    return running.top_rated_from_state(state, t.movies)


# Models.


def rating_baseline_biases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global mean and regularised user and movie biases (exact least squares)."""
    return modeling.rating_baseline_biases(load_tables(spark, tables_dir).ratings)


def als_user_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten catalogued movies per user from an ALS factorisation."""
    t = load_tables(spark, tables_dir)
    return modeling.als_user_recommendations(t.ratings, t.movies)


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether personal or merely popular suggestions hold the movie each user rated last."""
    return backtest.recommendation_backtest(load_tables(spark, tables_dir).ratings)


def user_taste_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means taste groups of users by their per-genre rating deviations."""
    t = load_tables(spark, tables_dir)
    return modeling.user_taste_clusters(t.ratings, t.movies)


def rating_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of a rating predictor against the global-mean predictor."""
    t = load_tables(spark, tables_dir)
    return modeling.rating_prediction_model(t.ratings, t.users, t.movies, t.occupations)


# Single steps of the analyses, each over the tables.


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user, movie and rating fields of every rating."""
    return steps.project_columns(load_tables(spark, tables_dir).ratings)


def filter_min_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie figures of movies with at least five counted ratings."""
    rated = load_tables(spark, tables_dir).ratings.where("movie_id IS NOT NULL")
    return steps.filter_min_ratings(steps.mean_by_key(rated))


def join_movie_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie rating sum and count with the title of every catalogue row."""
    t = load_tables(spark, tables_dir)
    return steps.join_movie_titles(t.ratings, t.movies)


def join_movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted rating with the genre text of every catalogue row of its movie."""
    t = load_tables(spark, tables_dir)
    return steps.join_movie_genres(t.ratings, t.movies)


def join_user_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted rating with the gender and age band of every users row of its user."""
    t = load_tables(spark, tables_dir)
    return steps.join_user_attributes(t.ratings, t.users)


def lookup_occupation_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current occupation name, else the code as text."""
    t = load_tables(spark, tables_dir)
    return steps.lookup_occupation_name(t.users, t.occupations)


def lookup_rating_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted rating with its user's occupation, or 'unknown'."""
    t = load_tables(spark, tables_dir)
    return steps.lookup_rating_occupation(t.ratings, t.users, t.occupations)


def sum_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating sum and count per movie id."""
    return steps.sum_count_by_key(load_tables(spark, tables_dir).ratings)


def sum_count_by_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating sum and count per movie and rater gender code."""
    t = load_tables(spark, tables_dir)
    return steps.sum_count_by_composite_key(t.ratings, t.users)


def mean_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and count per movie id."""
    return steps.mean_by_key(load_tables(spark, tables_dir).ratings)


def sort_by_average_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre figures, highest average first."""
    t = load_tables(spark, tables_dir)
    return steps.sort_by_average_desc(t.ratings, t.movies)


def sort_by_key_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie figures ordered by movie id."""
    return steps.sort_by_key_asc(load_tables(spark, tables_dir).ratings)


def top1_by_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single best-rated movie with at least five ratings."""
    t = load_tables(spark, tables_dir)
    return steps.top1_by_average(t.ratings, t.movies)


def split_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue row's genre list."""
    return steps.split_genres(load_tables(spark, tables_dir).movies)


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre element of each catalogue row."""
    return steps.explode_genres(load_tables(spark, tables_dir).movies)


def age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each users row's age band."""
    return steps.age_group(load_tables(spark, tables_dir).users)


def epoch_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating's UTC year text."""
    return steps.epoch_year(load_tables(spark, tables_dir).ratings)


def gender_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each users row's report label for its gender code."""
    return steps.gender_label(load_tables(spark, tables_dir).users)


def truncate_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title cut to its first 30 characters."""
    return steps.truncate_title(load_tables(spark, tables_dir).movies)


def format_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie average with its two-decimal report text."""
    return steps.format_average(load_tables(spark, tables_dir).ratings)


def movie_similarity_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each movie, the ten most cosine-similar movies sharing three or more raters."""
    return similarity.movie_similarity_top_k(load_tables(spark, tables_dir).ratings)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed-width report lines of all seven analyses, tagged with the analysis name."""
    t = load_tables(spark, tables_dir)
    return reports.all_report_lines(t.ratings, t.movies, t.users, t.occupations)
