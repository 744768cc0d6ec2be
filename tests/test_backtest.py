"""The recommendation backtest against plain computations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from conftest import duck, duck_rows
from reelstats import jobs
from reelstats.plans.sql import reference_sql


def _plain(tables_dir):
    """Held-out movie and its place among popular ones, list by list."""
    seen = defaultdict(dict)
    for user, movie, _, second in duck_rows(duck(tables_dir), reference_sql("latest_user_movie_ratings")):
        seen[user][movie] = second
    held = {
        user: max(movies, key=lambda m: (movies[m], m)) for user, movies in seen.items() if len(movies) > 1
    }
    own = {user: set(movies) - {held.get(user)} for user, movies in seen.items()}
    counts = Counter(m for movies in own.values() for m in movies)
    ranked = sorted(counts, key=lambda m: (-counts[m], m))
    expected = {}
    for user, movie in held.items():
        first = [m for m in ranked if m not in own[user]][:10]
        expected[user] = (movie, first.index(movie) + 1 if movie in first else None)
    return expected


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_held_out_movies_and_popular_ranks(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = jobs.recommendation_backtest(spark, tables_dir).collect()
    got = {r["user_id"]: (r["held_out_movie_id"], r["popular_rank"]) for r in rows}
    assert len(got) == len(rows)
    assert got == _plain(tables_dir)
    ranks = [r["model_rank"] for r in rows if r["model_rank"] is not None]
    assert ranks and set(ranks) <= set(range(1, 11))


def _ratings(spark, rows):
    """Made-up ratings (user, movie, second)."""
    return spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, ts STRING").selectExpr(
        "user_id", "movie_id", "4.0D AS rating", "ts", "'a' AS file_name", "timestamp_seconds(0) AS loaded_at"
    )
