"""Estimated and quantile queries against exact answers, within their stated tolerances."""

from __future__ import annotations

import math

import pytest

from conftest import duck
from reelstats import jobs

RANK_CHECK_SQL = """
WITH picks AS (SELECT * FROM picked)
SELECT p.grp, p.q, p.value,
       count(*) FILTER (WHERE c.rating < p.value) AS below,
       count(*) FILTER (WHERE c.rating <= p.value) AS upto,
       count(*) AS n
FROM picks p JOIN contributions c ON c.grp = p.grp
GROUP BY 1, 2, 3
"""


def _rank_ok(below: int, upto: int, n: int, prob: float) -> bool:
    target = math.ceil(prob * n)
    slack = max(1, 0.01 * n)
    return upto >= target - slack and below + 1 <= target + slack


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir", "large_dir"])
def test_distinct_raters_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in jobs.approx_distinct_raters_per_movie(spark, tables_dir).collect()}
    exact = dict(
        duck(tables_dir)
        .execute(
            "SELECT movie_id, count(DISTINCT user_id) FROM ratings "
            "WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for movie, n in exact.items():
        assert abs(got[movie] - n) <= 0.05 * n, (movie, got[movie], n)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_distinct_users_per_year_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in jobs.approx_distinct_users_per_year(spark, tables_dir).collect()}
    exact = dict(
        duck(tables_dir)
        .execute(
            r"""
            WITH r AS (SELECT user_id,
                              try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS s
                       FROM ratings
                       WHERE rating IS NOT NULL)
            SELECT CASE WHEN s BETWEEN -62135596800 AND 253402300799
                        THEN CAST(year(make_timestamp(s * 1000000)) AS VARCHAR) ELSE 'unknown' END,
                   count(DISTINCT user_id)
            FROM r GROUP BY 1
            """
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)


def _check_ranks(con, picked_rows, contributions_sql, prob_of):
    con.execute(f"CREATE OR REPLACE TEMP VIEW contributions AS {contributions_sql}")
    con.execute("CREATE OR REPLACE TEMP TABLE picked (grp VARCHAR, q VARCHAR, value DOUBLE)")
    con.executemany("INSERT INTO picked VALUES (?, ?, ?)", picked_rows)
    checked = con.execute(RANK_CHECK_SQL).fetchall()
    assert len(checked) == len(picked_rows)
    for grp, q, value, below, upto, n in checked:
        assert _rank_ok(below, upto, n, prob_of[q]), (grp, q, value, below, upto, n)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_genre_median_rank(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = jobs.approx_median_rating_per_genre(spark, tables_dir).collect()
    con = duck(tables_dir)
    contributions = """
        SELECT genre AS grp, rating FROM (
          SELECT r.rating, unnest(string_split(m.genres, '|')) AS genre
          FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
          WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)) t
    """
    genres = {g for (g,) in con.execute(f"SELECT DISTINCT grp FROM ({contributions})").fetchall()}
    assert {r[0] for r in rows} == genres
    _check_ranks(con, [(r[0], "p50", r[1]) for r in rows], contributions, {"p50": 0.5})


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_movie_quartile_ranks(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = jobs.approx_rating_quantiles_per_movie(spark, tables_dir).collect()
    con = duck(tables_dir)
    contributions = """
        SELECT CAST(movie_id AS VARCHAR) AS grp, rating FROM ratings
        WHERE rating IS NOT NULL AND NOT isnan(rating) AND movie_id IS NOT NULL
    """
    eligible = {
        int(g)
        for (g,) in con.execute(
            f"SELECT grp FROM ({contributions}) GROUP BY grp HAVING count(*) >= 5"
        ).fetchall()
    }
    assert {r[0] for r in rows} == eligible
    picked = []
    for movie, p25, p50, p75 in rows:
        assert p25 <= p50 <= p75
        picked += [(str(movie), "p25", p25), (str(movie), "p50", p50), (str(movie), "p75", p75)]
    _check_ranks(con, picked, contributions, {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def test_heavy_hitters_cover_every_movie_over_one_percent(spark, odd_dir):
    got = {r[0]: r[1] for r in jobs.approx_top_movies(spark, odd_dir).collect()}
    con = duck(odd_dir)
    counts = dict(
        con.execute("SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1").fetchall()
    )
    total = sum(counts.values())
    must = {m for m, c in counts.items() if c >= 0.01 * total}
    may = {m for m, c in counts.items() if c >= 0.005 * total}
    assert must <= set(got) <= may
    for movie, est in got.items():
        assert abs(est - counts[movie]) <= 0.001 * total
