"""Model queries: exact biases against a direct solve, the others by structure and held-out error."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import duck
from reelstats import jobs
from reelstats.plans import modeling
from reelstats.sources.tables import load_tables


def _direct_biases(tables_dir: str):
    """Solve the regularised normal equations densely with numpy."""
    rows = duck(tables_dir).execute(
        "SELECT user_id, movie_id, sum(rating), count(*) FROM ratings "
        "WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 "
        "GROUP BY 1, 2"
    ).fetchall()
    users = sorted({r[0] for r in rows})
    movies = sorted({r[1] for r in rows})
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: len(users) + i for i, m in enumerate(movies)}
    size = len(users) + len(movies)
    a = np.eye(size) * 10.0
    s_total = sum(r[2] for r in rows)
    n_total = sum(r[3] for r in rows)
    mu = s_total / n_total
    b = np.zeros(size)
    for u, m, s, c in rows:
        i, j = ui[u], mi[m]
        a[i, i] += c
        a[j, j] += c
        a[i, j] += c
        a[j, i] += c
        b[i] += s - c * mu
        b[j] += s - c * mu
    x = np.linalg.solve(a, b)
    exact = {("user", u): x[ui[u]] for u in users}
    exact.update({("movie", m): x[mi[m]] for m in movies})
    exact[("global", 0)] = mu
    return exact


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_biases_match_direct_solve(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {(r[0], r[1]): r[2] for r in jobs.rating_baseline_biases(spark, tables_dir).collect()}
    exact = _direct_biases(tables_dir)
    assert set(got) == set(exact)
    worst = max(abs(got[k] - exact[k]) for k in exact)
    assert worst <= 1e-4, worst


def test_recommendations_are_ranked_catalogued_movies(spark, tiny_dir):
    t = load_tables(spark, tiny_dir)
    recs = jobs.als_user_recommendations(spark, tiny_dir)
    rows = recs.collect()
    catalogue = {r[0] for r in t.movies.select("movie_id").collect()}
    by_user = {}
    for user, rank, movie, score in rows:
        assert movie in catalogue
        assert np.isfinite(score)
        by_user.setdefault(user, []).append((rank, score))
    for ranks in by_user.values():
        ranks.sort()
        assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1))
        assert len(ranks) <= modeling.AlsSettings().top_n
        scores = [s for _, s in ranks]
        assert scores == sorted(scores, reverse=True)


def test_clusters_cover_each_rater_once(spark, tiny_dir):
    clusters = jobs.user_taste_clusters(spark, tiny_dir).collect()
    users = [r[0] for r in clusters]
    assert len(users) == len(set(users))
    assert all(0 <= r[1] < modeling.ClusterSettings().k for r in clusters)
    raters = duck(tiny_dir).execute(
        "SELECT count(DISTINCT r.user_id) FROM ratings r JOIN movies m ON r.movie_id = m.movie_id "
        "WHERE r.user_id IS NOT NULL AND r.rating BETWEEN 0.5 AND 5.0 "
        "AND m.genres IS NOT NULL"
    ).fetchone()[0]
    assert len(users) == raters


def test_prediction_beats_global_mean_on_held_out(spark, odd_dir):
    metrics = {r[0]: r[1] for r in jobs.rating_prediction_model(spark, odd_dir).collect()}
    assert metrics["n_test"] > 0 and metrics["n_train"] > 3 * metrics["n_test"]
    assert metrics["rmse_model"] < 0.95 * metrics["rmse_global_mean"]


@pytest.mark.parametrize("blocks", [(50_000, 200_000, 16, 256, 4096), (30, 40, 2, 7, 20)])
def test_best_movies_of_blocks_match_one_product(spark, monkeypatch, blocks):
    names = ("BLOCK_USERS", "BLOCK_MOVIES", "USER_BLOCKS", "SCORED_USERS", "SCORED_MOVIES")
    for name, value in zip(names, blocks):
        monkeypatch.setattr(modeling, name, value)
    # Made-up factors in small whole numbers, so that scores are exact and often equal.
    rng = np.random.default_rng(1)
    users, movies = rng.integers(-3, 4, (90, 4)), rng.integers(-3, 4, (150, 4))
    tables = [
        spark.createDataFrame([(i, row) for i, row in enumerate(m.tolist())], "id INT, features ARRAY<INT>")
        .selectExpr("id", "CAST(features AS ARRAY<FLOAT>) AS features")
        for m in (users, movies)
    ]
    got = {(r["user_id"], r["rank"]): (r["movie_id"], r["score"]) for r in modeling.best_movies(*tables, 5).collect()}
    scores = users @ movies.T
    expected = {}
    for user, row in enumerate(scores):
        for rank, movie in enumerate(np.lexsort((np.arange(150), -row))[:5], 1):
            expected[user, rank] = (movie, row[movie])
    assert got == expected


def test_recommendations_renumber_ids_beyond_32_bits(spark, tiny_dir):
    from pyspark.sql import functions as F

    t = load_tables(spark, tiny_dir)
    # Shift every id past the 32-bit range, as ids of a very large catalogue would be.
    shift = F.lit(10**12)
    ratings = t.ratings.withColumn("user_id", F.col("user_id") + shift).withColumn(
        "movie_id", F.col("movie_id") + shift
    )
    movies = t.movies.withColumn("movie_id", F.col("movie_id") + shift)
    recs = modeling.als_user_recommendations(ratings, movies).collect()
    assert recs
    raters = {r[0] for r in ratings.where("rating BETWEEN 0.5 AND 5.0").select("user_id").collect()}
    catalogue = {r[0] for r in movies.select("movie_id").collect()}
    assert all(r["user_id"] in raters and r["movie_id"] in catalogue for r in recs)
    assert min(r["movie_id"] for r in recs) > 2**31


def test_dense_index_numbers_distinct_values_in_order(spark):
    df = spark.createDataFrame([(5,), (10**15,), (5,), (None,), (-3,)], "v BIGINT")
    got = sorted(tuple(r) for r in modeling.dense_index(df, "v", "ix").collect())
    assert got == [(-3, 0), (5, 1), (10**15, 2)]


def test_every_genre_has_a_feature_of_its_own(spark, odd_dir):
    from pyspark.sql import functions as F

    genres = load_tables(spark, odd_dir).movies.select(F.explode(F.split("genres", r"\|")).alias("genre"))
    slots, n_slots = modeling.genre_slots(genres)
    rows = slots.collect()
    assert len({r["genre"] for r in rows}) == len(rows) == n_slots
    assert sorted(r["slot"] for r in rows) == list(range(n_slots))


def test_biases_that_do_not_converge_are_an_error(spark, tiny_dir):
    with pytest.raises(RuntimeError, match="did not converge"):
        modeling.rating_baseline_biases(load_tables(spark, tiny_dir).ratings, max_iterations=1)


def test_an_impossible_rating_does_not_change_clusters(spark, tiny_dir):
    t = load_tables(spark, tiny_dir)
    one = t.ratings.where("rating = 4.0 AND user_id IS NOT NULL AND movie_id IS NOT NULL").limit(1)
    from pyspark.sql import functions as F

    spoiled = t.ratings.unionByName(one.withColumn("rating", F.lit(45.0)))
    plain = modeling.user_taste_clusters(t.ratings, t.movies).collect()
    assert sorted(plain) == sorted(modeling.user_taste_clusters(spoiled, t.movies).collect())


def test_biases_converge_in_few_iterations(spark, tiny_dir):
    few = modeling.rating_baseline_biases(load_tables(spark, tiny_dir).ratings, max_iterations=5)
    exact = _direct_biases(tiny_dir)
    assert max(abs(r["bias"] - exact[r["kind"], r["id"]]) for r in few.collect()) <= 1e-4


def test_held_out_ratings_are_marked_in_one_table(spark, tiny_dir):
    ratings = load_tables(spark, tiny_dir).ratings
    marked = dict(modeling.with_holdout(ratings).groupBy("held_out").count().collect())
    train, test = modeling.holdout_split(ratings)
    assert marked == {False: train.count(), True: test.count()}
