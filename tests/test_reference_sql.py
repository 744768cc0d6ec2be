"""Every query that has a reference statement, against it, on clean and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, ddl_pairs, duck, duck_rows, schema_pairs, spark_rows
from reelstats import jobs
from reelstats.plans.sql import available, reference_sql

# Result columns of each query.
COLUMNS = {
    "genre_year_stats": "genre STRING, rating_year STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "occupation_genre_stats": "occupation STRING, genre STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "gender_genre_stats": "gender STRING, genre STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "age_group_genre_stats": "age_group STRING, genre STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "genre_gender_pivot": "genre STRING, avg_m DOUBLE, n_m BIGINT, avg_f DOUBLE, n_f BIGINT, "
    "avg_other DOUBLE, n_other BIGINT",
    "movie_year_stats": "movie_id BIGINT, rating_year STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "monthly_rating_stats": "rating_month STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "user_genre_profile": "user_id BIGINT, genre STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "release_year_rating_stats": "release_year STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "demographic_rating_cube": "gender STRING, age_group STRING, occupation STRING, grouping_id INT, "
    "avg_rating DOUBLE, n_ratings BIGINT",
    "gender_rating_gap": "movie_id BIGINT, avg_m DOUBLE, n_m BIGINT, avg_f DOUBLE, n_f BIGINT, gap DOUBLE",
    "user_rating_stats": "user_id BIGINT, avg_rating DOUBLE, n_ratings BIGINT, n_movies BIGINT, "
    "first_rated TIMESTAMP, last_rated TIMESTAMP",
    "movies_with_min_ratings": "movie_id BIGINT, avg_rating DOUBLE, n_ratings BIGINT",
    "top_movies_per_genre": "genre STRING, rank INT, movie_id BIGINT, avg_rating DOUBLE, n_ratings BIGINT",
    "top_movies_per_age_group": "age_group STRING, rank INT, movie_id BIGINT, avg_rating DOUBLE, "
    "n_ratings BIGINT",
    "top_movies_per_gender": "gender STRING, rank INT, movie_id BIGINT, avg_rating DOUBLE, n_ratings BIGINT",
    "top_movies_per_year": "rating_year STRING, rank INT, movie_id BIGINT, avg_rating DOUBLE, "
    "n_ratings BIGINT",
    "weighted_movie_score": "movie_id BIGINT, avg_rating DOUBLE, n_ratings BIGINT, weighted_score DOUBLE",
    "monthly_moving_average": "rating_month STRING, avg_rating DOUBLE, n_ratings BIGINT, "
    "trailing_avg_3m DOUBLE",
    "movie_cumulative_yearly_counts": "movie_id BIGINT, rating_year STRING, n_ratings BIGINT, "
    "cumulative_ratings BIGINT",
    "movie_rating_histogram": "movie_id BIGINT, rating DOUBLE, n_ratings BIGINT",
    "rating_value_distribution": "rating DOUBLE, n_ratings BIGINT, share DOUBLE",
    "approx_top_movies": "movie_id BIGINT, est_rows DOUBLE",
    "users_current": "user_id BIGINT, gender STRING, age INT, occupation_id BIGINT, zip_code STRING, "
    "line_no BIGINT",
    "occupations_current": "occupation_id BIGINT, occupation STRING, line_no BIGINT",
    "user_occupation_lookup": "user_id BIGINT, occupation_id BIGINT, occupation STRING",
    "movie_genre_bridge": "movie_id BIGINT, genre STRING",
    "genre_cooccurrence_stats": "genre_a STRING, genre_b STRING, n_movies BIGINT",
    "conflicting_movie_ids": "movie_id BIGINT, n_rows BIGINT, n_versions BIGINT",
    "unrated_movies": "movie_id BIGINT",
    "enriched_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts STRING, gender STRING, "
    "age_group STRING, occupation STRING, rating_year STRING",
    "orphan_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts STRING, file_name STRING, "
    "missing STRING",
    "repeat_ratings": "user_id BIGINT, movie_id BIGINT, n_rows BIGINT, min_rating DOUBLE, "
    "max_rating DOUBLE, n_files BIGINT",
    "ratings_quality_summary": "check STRING, n_rows BIGINT",
    "late_rating_audit": "file_name STRING, loaded_at TIMESTAMP, n_rows BIGINT, n_unreadable_ts BIGINT, "
    "n_late BIGINT, n_future BIGINT",
    "latest_user_movie_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, event_time TIMESTAMP",
    "movie_rating_report": "line STRING",
    "top_movie_report": "line STRING",
    "genre_rating_report": "line STRING",
    "movie_gender_report": "line STRING",
    "movie_age_group_report": "line STRING",
    "occupation_rating_report": "line STRING",
    "yearly_rating_report": "line STRING",
    "ratings_partitioned_export": "rating_year STRING, n_rows BIGINT",
    "rating_analyses_batch": "analysis STRING, n_rows BIGINT",
    "approx_median_rating_per_genre": "genre STRING, median_rating DOUBLE",
    "approx_rating_quantiles_per_movie": "movie_id BIGINT, p25 DOUBLE, p50 DOUBLE, p75 DOUBLE",
    "approx_distinct_raters_per_movie": "movie_id BIGINT, est_raters DOUBLE",
    "approx_distinct_users_per_year": "rating_year STRING, est_users DOUBLE",
    "movie_similarity_top_k": "movie_id BIGINT, rank INT, other_movie_id BIGINT, similarity DOUBLE, "
    "n_common BIGINT",
    "rating_lines_ingest": "file_name STRING, line_no BIGINT, user_id BIGINT, movie_id BIGINT, "
    "rating DOUBLE, ts STRING",
    "rating_prior_reception": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, event_time TIMESTAMP, "
    "n_before BIGINT, avg_before DOUBLE",
    "rater_cohort_retention": "cohort_month STRING, months_since INT, n_active BIGINT, n_users BIGINT, "
    "retention DOUBLE",
    "rating_sessions": "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, n_ratings BIGINT, "
    "n_movies BIGINT, avg_rating DOUBLE",
    "audience_balanced_scores": "movie_id BIGINT, avg_rating DOUBLE, n_ratings BIGINT, "
    "balanced_rating DOUBLE, represented_share DOUBLE",
    "recommendation_backtest": "user_id BIGINT, held_out_movie_id BIGINT, model_rank INT, popular_rank INT",
    "films_under_several_ids": "title_key STRING, movie_ids ARRAY<BIGINT>, avg_rating DOUBLE, "
    "n_ratings BIGINT",
    "movie_monthly_trend": "movie_id BIGINT, rating_month STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "movie_stats_refresh": "movie_id BIGINT, avg_rating DOUBLE, n_ratings BIGINT, n_new BIGINT, "
    "avg_before DOUBLE",
    "landed_file_redelivery_report": "file_name STRING, n_lines BIGINT, n_redelivered BIGINT, "
    "n_quarantined BIGINT",
    "rating_lines_quarantine": "file_name STRING, line_no BIGINT, line STRING, reason STRING",
}

ORDERED = {
    "sort_by_average_desc",
    "genre_rating_report",
    "occupation_rating_report",
    "yearly_rating_report",
}

STATED = sorted(available())


@pytest.mark.parametrize("name", STATED)
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables_dir)
    expected = duck_rows(duck(tables_dir), reference_sql(name))
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_query_columns(spark, tiny_dir, name):
    df = getattr(jobs, name)(spark, tiny_dir)
    assert schema_pairs(df) == ddl_pairs(COLUMNS[name])
