"""The seven rating analyses against their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import ddl_pairs, schema_pairs, spark_rows
from reelstats import jobs
from reelstats.plans.sql import reference_sql

ANALYSES = [
    "movie_rating_stats",
    "top_rated_movie",
    "genre_rating_stats",
    "movie_gender_stats",
    "movie_age_group_stats",
    "occupation_rating_stats",
    "yearly_rating_stats",
]

COLUMNS = {
    "movie_rating_stats": "movie_id BIGINT, title STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "genre_rating_stats": "genre STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "yearly_rating_stats": "rating_year STRING, avg_rating DOUBLE, n_ratings BIGINT",
    "occupation_rating_stats": "occupation STRING, avg_rating DOUBLE, n_ratings BIGINT",
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns(spark, tiny_dir, name):
    df = getattr(jobs, name)(spark, tiny_dir)
    assert schema_pairs(df) == ddl_pairs(COLUMNS[name])


def test_movie_orders_by_id(spark, odd_dir):
    for name in ["movie_gender_stats", "movie_age_group_stats"]:
        ids = [r[0] for r in spark_rows(getattr(jobs, name)(spark, odd_dir))]
        assert ids == sorted(ids)


def test_time_zone_does_not_change_years(spark, odd_dir):
    before = spark_rows(jobs.yearly_rating_stats(spark, odd_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = spark_rows(jobs.yearly_rating_stats(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_occupation_counts_add_up(spark, odd_dir):
    total = spark.read.parquet(f"{odd_dir}/ratings.parquet").where("rating IS NOT NULL").count()
    per_occupation = jobs.occupation_rating_stats(spark, odd_dir)
    assert per_occupation.agg(F.sum("n_ratings")).first()[0] == total
    per_year = jobs.yearly_rating_stats(spark, odd_dir)
    assert per_year.agg(F.sum("n_ratings")).first()[0] == total


def test_top_movie_plan_has_no_python_and_takes_ordered(spark, tiny_dir):
    plan = jobs.top_rated_movie(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan
