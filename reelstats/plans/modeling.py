"""Rating models: baseline biases, low-rank recommendations, taste clusters and a rating predictor.

All fitting runs on Spark.  The bias solver is preconditioned conjugate
gradient whose matrix-vector product is two joins of the (user, movie) pair
table with the current direction; the other models are MLlib estimators.
Recommendations are matrix products of blocks of user and movie factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.labels import split_genres
from reelstats.operators.dimensions import user_profile
from reelstats.operators.joins import catalogue_ids
from reelstats.operators.ranking import top_k_per_group
from reelstats.plans.breakdowns import user_genre_profile
from reelstats.session import shared_dir



def genre_slots(genres: DataFrame) -> tuple[DataFrame, int]:
    """``genre, slot``: a feature slot of its own for each distinct genre text, and their number."""
    slots = dense_index(genres, "genre", "slot").checkpoint()
    return slots, slots.count()


def genre_vector(values: DataFrame, key: str, slots: DataFrame, n_slots: int) -> DataFrame:
    """``key, genres``: one vector per key with each genre's ``value`` in its slot, 0 elsewhere."""
    placed = values.join(slots, "genre").groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("known")
    )
    every_slot = F.sequence(F.lit(0).cast("bigint"), F.lit(n_slots - 1).cast("bigint"))
    dense = F.transform(every_slot, lambda i: F.coalesce(F.try_element_at("known", i), F.lit(0.0)))
    return placed.select(key, array_to_vector(dense).alias("genres"))


# Ratings on the star scale used to fit models.
MIN_STAR, MAX_STAR = 0.5, 5.0
BIAS_REGULARISATION = 10.0
# Stop when no residual is above this.  In each of the normal equations the diagonal exceeds
# all else together by the regularisation, so the largest error of a bias is at most the largest
# residual divided by it: 5e-6, however many users and movies there are.
BIAS_RESIDUAL_TOLERANCE = 5e-5
MAX_SOLVER_ITERATIONS = 200
INT_LIMIT = 2**31 - 1


def star_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with user, movie and a rating on the star scale (NaN excluded)."""
    return ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").between(MIN_STAR, MAX_STAR)
    )


def _pair_table(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, s, c``: rating sum and count per pair, checkpointed."""
    pairs = star_ratings(ratings).groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).cast("double").alias("c")
    )
    return pairs.checkpoint()


def _side(pairs: DataFrame, key: str, mu: float, lam: float) -> DataFrame:
    """``key, diag, b``: diagonal and right-hand side of the normal equations."""
    return pairs.groupBy(key).agg(F.sum("s").alias("s"), F.sum("c").alias("n")).select(
        key, (F.col("n") + F.lit(lam)).alias("diag"), (F.col("s") - F.col("n") * F.lit(mu)).alias("b")
    )


def _across(pairs: DataFrame, values: DataFrame, key: str, other: str) -> DataFrame:
    """``other, off``: the sum of ``v`` over the ratings of each user's movies or movie's users.

    ``values`` has ``key, v``.
    """
    return pairs.join(values, key).groupBy(other).agg(F.sum(F.col("c") * F.col("v")).alias("off"))


def rating_baseline_biases(
    ratings: DataFrame,
    regularisation: float = BIAS_REGULARISATION,
    tolerance: float = BIAS_RESIDUAL_TOLERANCE,
    max_iterations: int = MAX_SOLVER_ITERATIONS,
) -> DataFrame:
    """Global mean and the regularised user and movie biases that minimise the squared error.

    Minimises ``sum (r - mu - b_u - b_m)^2 + reg * (sum b_u^2 + sum b_m^2)``
    over star-scale ratings.  Given the users' biases, each movie's follows at
    once, so only the users' are sought, by Jacobi-preconditioned conjugate
    gradient on what is left of the normal equations.  This takes about half
    the iterations that both together would.  Each one joins the pair table
    twice and checkpoints the result to the shared checkpoint folder, so the
    lineage stays one step long.
    Raises ``RuntimeError`` if the tolerance is not reached in ``max_iterations``.
    Returns ``kind, id, bias``.
    """
    spark = ratings.sparkSession
    shared_dir(spark)
    pairs = _pair_table(ratings)
    totals = pairs.agg(F.sum("s").alias("s"), F.sum("c").alias("c")).first()
    if not totals["c"]:
        return spark.createDataFrame([], "kind STRING, id BIGINT, bias DOUBLE")
    mu = totals["s"] / totals["c"]
    lam = float(regularisation)
    movies = _side(pairs, "movie_id", mu, lam).checkpoint()
    own = movies.select("movie_id", (F.col("b") / F.col("diag")).alias("v"))
    # x = 0, r = b less what the movies explain, p = r / diag
    r = F.col("b") - F.col("off")
    state = (
        _side(pairs, "user_id", mu, lam)
        .join(_across(pairs, own, "movie_id", "user_id"), "user_id")
        .select("user_id", "diag", F.lit(0.0).alias("x"), r.alias("r"), (r / F.col("diag")).alias("p"))
        .checkpoint()
    )
    rz, worst = state.agg(F.sum(F.col("r") ** 2 / F.col("diag")), F.max(F.abs("r"))).first()
    for _ in range(max_iterations):
        if worst < tolerance:
            break
        step = _across(pairs, state.select("user_id", F.col("p").alias("v")), "user_id", "movie_id")
        through = step.join(movies, "movie_id").select("movie_id", (F.col("off") / F.col("diag")).alias("v"))
        product = (
            state.join(_across(pairs, through, "movie_id", "user_id"), "user_id")
            .withColumn("ap", F.col("diag") * F.col("p") - F.col("off"))
            .drop("off")
            .checkpoint()
        )
        alpha = rz / product.agg(F.sum(F.col("p") * F.col("ap"))).first()[0]
        r_next = F.col("r") - F.lit(alpha) * F.col("ap")
        rz_next, worst = product.agg(
            F.sum(r_next * r_next / F.col("diag")), F.max(F.abs(r_next))
        ).first()
        beta = rz_next / rz
        rz = rz_next
        state = product.select(
            "user_id",
            "diag",
            (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
            r_next.alias("r"),
            (r_next / F.col("diag") + F.lit(beta) * F.col("p")).alias("p"),
        )
    if worst >= tolerance:
        raise RuntimeError(f"biases did not converge in {max_iterations} iterations")
    given = _across(pairs, state.select("user_id", F.col("x").alias("v")), "user_id", "movie_id")
    of_movies = movies.join(given, "movie_id").select(
        F.lit("movie").alias("kind"),
        F.col("movie_id").alias("id"),
        ((F.col("b") - F.col("off")) / F.col("diag")).alias("bias"),
    )
    of_users = state.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("x").alias("bias"))
    overall = spark.range(1).select(
        F.lit("global").alias("kind"), F.lit(0).cast("bigint").alias("id"), F.lit(mu).alias("bias")
    )
    return overall.unionByName(of_users).unionByName(of_movies)


def dense_index(df: DataFrame, column: str, index: str) -> DataFrame:
    """``column, index``: each distinct non-null value numbered 0, 1, 2, ... in value order.

    Each partition of the sorted values numbers its own rows, and a small table
    holds where each partition starts, so no single task sees all values.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    # The generated id holds the partition above bit 33 and the row below it.
    own = F.monotonically_increasing_id()
    placed = values.select(
        column, F.shiftright(own, 33).alias("part"), own.bitwiseAND((1 << 33) - 1).alias("row")
    ).checkpoint()
    sizes = placed.groupBy("part").agg((F.max("row") + 1).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return placed.join(starts, "part").select(column, (F.col("start") + F.col("row")).alias(index))


def _als_ids(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``column`` renumbered to the 32-bit ids ALS requires, and the index used.

    Fails only beyond 2^31 distinct ids.
    """
    index = dense_index(df, column, f"{column}_ix").checkpoint()
    checked = F.when(F.col(f"{column}_ix") <= INT_LIMIT, F.col(f"{column}_ix").cast("int")).otherwise(
        F.raise_error(F.lit(f"more distinct {column} values than ALS can number"))
    )
    return df.join(index, column).withColumn(column, checked).drop(f"{column}_ix"), index


def _original_ids(df: DataFrame, column: str, index: DataFrame) -> DataFrame:
    restored = index.select(
        F.col(f"{column}_ix").cast("int").alias(column), F.col(column).alias(f"_{column}")
    )
    return df.join(restored, column).drop(column).withColumnRenamed(f"_{column}", column)


# Users and movies whose factors a task multiplies, and the least number of user blocks.
BLOCK_USERS, BLOCK_MOVIES, USER_BLOCKS = 50_000, 200_000, 16
SCORED_USERS, SCORED_MOVIES = 256, 4096  # scores that a task holds at once


def _make_best(top_n: int, scored_users: int, scored_movies: int):
    """The function that finds the ``top_n`` movies of a block for each user of another block.

    It is created here so that Spark ships it to the Python workers by value.
    """

    def best(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        if users.empty or movies.empty:
            return pd.DataFrame({"user_id": [0], "movie_id": [0], "score": [0.0]})[:0]
        factors, weights = np.stack(movies["features"]), np.stack(users["features"])
        # Long factors make high scores, so the first movies tell what the others must exceed.
        order = np.argsort(-np.linalg.norm(factors, axis=1), kind="stable")
        ids, factors = movies["id"].to_numpy()[order], np.ascontiguousarray(factors[order].T)
        found = []
        for start in range(0, len(weights), scored_users):
            some = weights[start : start + scored_users]
            least = np.full((len(some), 1), -np.inf, "float32")
            kept = []
            for at in range(0, len(ids), scored_movies):
                scores = some @ factors[:, at : at + scored_movies]
                if at == 0 and scores.shape[1] > top_n:
                    least = np.partition(scores, -top_n, axis=1)[:, -top_n, None]
                row, column = np.divmod(np.flatnonzero(scores >= least), scores.shape[1])
                kept.append((row, ids[at + column], scores[row, column]))
            row, movie, score = map(np.concatenate, zip(*kept))
            ranked = np.lexsort((movie, -score, row))
            row = row[ranked]
            first = np.arange(len(row)) - np.searchsorted(row, row) < top_n
            ranked = ranked[first]
            found.append((start + row[first], movie[ranked], score[ranked]))
        row, movie, score = map(np.concatenate, zip(*found))
        return pd.DataFrame({"user_id": users["id"].to_numpy()[row], "movie_id": movie, "score": score})

    return best


def best_movies(user_factors: DataFrame, movie_factors: DataFrame, top_n: int) -> DataFrame:
    """``user_id, rank, movie_id, score``: each user's ``top_n`` movies by product of their factors.

    Both tables have ``id`` and ``features``.  A task multiplies a block of users with a block
    of movies and returns ``top_n`` rows for each user, whatever the number of movies.
    """
    across = max(USER_BLOCKS, user_factors.count() // BLOCK_USERS + 1)
    down = movie_factors.count() // BLOCK_MOVIES + 1

    def dealt(factors: DataFrame, own: int, others: int, cell) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own))
        every = F.sequence(F.lit(0), F.lit(others - 1))
        cells = F.explode(F.transform(every, lambda other: cell(block, other))).alias("cell")
        return factors.select("id", "features", cells).repartition(4 * across * down, "cell").groupBy("cell")

    users = dealt(user_factors, across, down, lambda user, movie: user * down + movie)
    movies = dealt(movie_factors, down, across, lambda movie, user: user * down + movie)
    scored = users.cogroup(movies).applyInPandas(
        _make_best(top_n, SCORED_USERS, SCORED_MOVIES), "user_id INT, movie_id INT, score FLOAT"
    )
    order = [F.col("score").desc(), F.col("movie_id").asc()]
    return top_k_per_group(scored, ["user_id"], order, top_n)


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    top_n: int = 10
    seed: int = 42


def als_user_recommendations(
    ratings: DataFrame, movies: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Top-N catalogued movies per user by predicted rating from an ALS factorisation.

    The model is fitted on each (user, movie) pair's mean star rating, for
    movies in the catalogue.  ALS checkpoints its factors to the shared
    checkpoint folder every few iterations, so a lost executor does not replay
    the whole fit.  Returns ``user_id, rank, movie_id, predicted_rating``.
    """
    shared_dir(ratings.sparkSession)
    pairs = (
        star_ratings(ratings)
        .join(catalogue_ids(movies), "movie_id", "left_semi")
        .groupBy("user_id", "movie_id")
        .agg(F.avg("rating").alias("rating"))
    )
    pairs, user_index = _als_ids(pairs, "user_id")
    pairs, movie_index = _als_ids(pairs, "movie_id")
    als = ALS(
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        coldStartStrategy="drop",
        nonnegative=False,
        checkpointInterval=5,
        seed=settings.seed,
    )
    model = als.fit(pairs)
    flat = best_movies(model.userFactors, model.itemFactors, settings.top_n).withColumn(
        "predicted_rating", F.col("score").cast("double")
    )
    flat = _original_ids(_original_ids(flat, "user_id", user_index), "movie_id", movie_index)
    return flat.select("user_id", "rank", "movie_id", "predicted_rating")


@dataclass(frozen=True)
class ClusterSettings:
    k: int = 8
    max_iter: int = 20
    seed: int = 42


def user_taste_clusters(
    ratings: DataFrame, movies: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """K-means taste groups over each user's per-genre deviation from their own mean.

    A user's feature for a genre is their average rating in it minus their
    overall average (0 where they rated none of it), so the clusters reflect
    relative taste, not generosity.  Only ratings on the star scale count, so an
    impossible one cannot form a cluster.  Returns ``user_id, cluster, n_ratings``.
    """
    shared_dir(ratings.sparkSession)
    profile = user_genre_profile(star_ratings(ratings), movies).checkpoint()
    overall = profile.groupBy("user_id").agg(
        (F.sum(F.col("avg_rating") * F.col("n_ratings")) / F.sum("n_ratings")).alias("mean"),
        F.sum("n_ratings").alias("n_ratings"),
    )
    deviations = profile.join(overall.select("user_id", "mean"), "user_id").select(
        "user_id", "genre", (F.col("avg_rating") - F.col("mean")).alias("value")
    )
    tastes = genre_vector(deviations, "user_id", *genre_slots(profile)).checkpoint()
    kmeans = KMeans(
        k=settings.k, maxIter=settings.max_iter, seed=settings.seed, featuresCol="genres"
    )
    model = kmeans.fit(tastes)
    return (
        model.transform(tastes)
        .select("user_id", F.col("prediction").cast("int").alias("cluster"))
        .join(overall.select("user_id", "n_ratings"), "user_id")
    )


HOLDOUT_BUCKETS = 5


def with_holdout(ratings: DataFrame) -> DataFrame:
    """Star ratings with ``held_out``, true for a fifth of them by a hash of each row's content."""
    bucket = F.pmod(
        F.xxhash64("user_id", "movie_id", "rating", "ts", "file_name", "loaded_at"),
        F.lit(HOLDOUT_BUCKETS),
    )
    return star_ratings(ratings).withColumn("held_out", bucket == 0)


def holdout_split(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deterministic 80/20 split by :func:`with_holdout`."""
    tagged = with_holdout(ratings)
    return tagged.where("not held_out").drop("held_out"), tagged.where("held_out").drop("held_out")


def _damped_means(train: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """Global mean and damped movie and user offsets learned from ``train``."""
    mu = train.agg(F.avg("rating")).first()[0]
    movie_bias = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(25.0))).alias("b_m"),
        F.count(F.lit(1)).alias("n_m"),
    )
    user_bias = (
        train.join(movie_bias.select("movie_id", "b_m"), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            (
                F.sum(F.col("rating") - F.lit(mu) - F.coalesce(F.col("b_m"), F.lit(0.0)))
                / (F.count(F.lit(1)) + F.lit(10.0))
            ).alias("b_u"),
            F.count(F.lit(1)).alias("n_u"),
        )
    )
    return mu, movie_bias, user_bias


def _category(column: str):
    """A categorical feature value; null and empty text become one ``'?'`` level."""
    value = F.col(column)
    return F.when(value.isNull() | (value == ""), F.lit("?")).otherwise(value).alias(column)


def _features(
    rows: DataFrame,
    mu: float,
    movie_bias: DataFrame,
    user_bias: DataFrame,
    profile: DataFrame,
    genre_flags: DataFrame,
    n_slots: int,
) -> DataFrame:
    no_genre = array_to_vector(F.array_repeat(F.lit(0.0), n_slots))
    return (
        rows.join(movie_bias, "movie_id", "left")
        .join(user_bias, "user_id", "left")
        .join(profile, "user_id", "left")
        .join(genre_flags, "movie_id", "left")
        .select(
            "held_out",
            "rating",
            F.lit(mu).alias("mu"),
            F.coalesce("b_m", F.lit(0.0)).alias("b_m"),
            F.coalesce("b_u", F.lit(0.0)).alias("b_u"),
            F.log1p(F.coalesce("n_m", F.lit(0)).cast("double")).alias("log_n_m"),
            F.log1p(F.coalesce("n_u", F.lit(0)).cast("double")).alias("log_n_u"),
            _category("gender"),
            _category("age_group"),
            _category("occupation"),
            F.coalesce("genres", no_genre).alias("genres"),
        )
    )


def rating_prediction_model(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Fit a rating predictor on 80% of ratings and report its error on the held-out 20%.

    Features: damped movie and user offsets learned from the training part,
    their log counts, the user's current gender, age band and occupation
    (one-hot), and the movie's genres (one flag per genre).  The model is a
    linear regression.  Returns ``metric, value`` rows: held-out RMSE of the
    model and of the global-mean predictor, and the row counts of each part.
    """
    shared_dir(ratings.sparkSession)
    train, _ = holdout_split(ratings)
    mu, movie_bias, user_bias = _damped_means(train)
    profile = user_profile(users, occupations)
    listed = movies.select("movie_id", F.explode(split_genres("genres")).alias("genre")).distinct()
    slots, n_slots = genre_slots(listed)
    genre_flags = genre_vector(listed.withColumn("value", F.lit(1.0)), "movie_id", slots, n_slots)
    # Fitting and both evaluations read the features, so they are joined once, for both parts together.
    rows = with_holdout(ratings)
    features = _features(rows, mu, movie_bias, user_bias, profile, genre_flags, n_slots).checkpoint()
    train_x, test_x = features.where("not held_out"), features.where("held_out")
    categorical = ["gender", "age_group", "occupation"]
    indexer = StringIndexer(
        inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    numeric = ["b_m", "b_u", "log_n_m", "log_n_u", "genres"]
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="raw"
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False)
    regression = LinearRegression(
        featuresCol="features", labelCol="rating", regParam=0.01, elasticNetParam=0.0
    )
    model = Pipeline(stages=[indexer, encoder, assembler, scaler, regression]).fit(train_x)
    scored = model.transform(test_x)
    evaluator = RegressionEvaluator(labelCol="rating", predictionCol="prediction", metricName="rmse")
    rmse_model = evaluator.evaluate(scored)
    rmse_mean = evaluator.evaluate(test_x.withColumn("prediction", F.lit(mu)))
    spark = ratings.sparkSession
    return spark.createDataFrame(
        [
            ("rmse_model", float(rmse_model)),
            ("rmse_global_mean", float(rmse_mean)),
            ("n_train", float(train_x.count())),
            ("n_test", float(test_x.count())),
        ],
        "metric STRING, value DOUBLE",
    )

