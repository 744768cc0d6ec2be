"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors are scaled and given one more component, after which the largest inner product is
the smallest distance.  They are dealt into lists around centres fitted on a bounded
sample, and a query probes the lists nearest to it.  Within a list, randomly rotated
vectors are scanned in blocks of columns: after each block the distance so far estimates
the whole distance, and a hypothesis test abandons candidates that are almost surely
farther than the nearest ones already known.  Survivors get their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.stored import stored
from reelstats.llm.vectors import best, matrix, meet, usable

SAMPLE = 20_000  # rows on which lists, rotation and probes are fitted; all rows are indexed
IN_LIST = 8  # sampled rows for each list, at least; up to that, lists grow with the table
CALIBRATED = 200  # sampled rows whose neighbours set how many lists a query probes
RECALL = 0.97  # of the sampled rows' neighbours that the probed lists must hold
COLUMNS = 16  # dimensions in a block
CONFIDENCE = 2.1  # the test's width; a true neighbour fails it once in about 1,000 times


class Index(NamedTuple):
    """What is fitted on the sample; its size does not depend on the corpus."""

    scale: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    sample: np.ndarray
    sample_lists: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and of ``b``."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.maximum(squares, 0)


def placed(vectors: np.ndarray, scale: float, rotation: np.ndarray, query: bool) -> np.ndarray:
    """Rotated points whose distance from a query falls as the inner product grows."""
    if query:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        last = np.zeros(len(unit))
    else:
        unit = vectors / scale
        last = np.sqrt(np.maximum(0, 1 - (unit * unit).sum(axis=1)))
    return np.column_stack((unit, last)) @ rotation


def fit(sample: np.ndarray, n_rows: int, scale: float, k: int, seed: int) -> Index:
    """Rotation, list centres and number of probes for a sample of ``n_rows`` vectors."""
    random = np.random.default_rng(seed)
    width = sample.shape[1] + 1
    rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
    points = placed(sample, scale, rotation, query=False)
    n_lists = max(1, min(len(points) // IN_LIST, int(np.sqrt(n_rows))))
    centres = points[random.choice(len(points), n_lists, replace=False)]
    for _ in range(10):
        nearest = distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=n_lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    nearest = distances(points, centres).argmin(axis=1)

    asked = random.choice(len(points), min(CALIBRATED, len(points)), replace=False)
    queries = placed(sample[asked], scale, rotation, query=True)
    known = np.argsort(distances(queries, points), axis=1)[:, 1 : k + 1]
    order = np.argsort(distances(queries, centres), axis=1)
    turn = np.empty_like(order)
    np.put_along_axis(turn, order, np.arange(n_lists)[None, :], axis=1)
    needed = np.take_along_axis(turn, nearest[known], axis=1).ravel()
    probes = int(np.quantile(needed, RECALL, method="higher")) + 1 if needed.size else n_lists
    return Index(scale, rotation, centres, probes, points, nearest)


def probe(index: Index, query: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """The lists to search for a placed query, and a squared distance that holds ``k`` rows.

    The distance is that of a sampled row in these lists, with one to spare for the query
    itself, so the search always finds enough.
    """
    order = np.argsort(distances(query[None], index.centres)[0])
    held = np.cumsum(np.bincount(index.sample_lists, minlength=len(order))[order])
    enough = int(np.searchsorted(held, k + 1)) + 1
    if enough > len(order):
        return order, np.inf
    lists = order[: max(index.probes, enough)]
    there = index.sample[np.isin(index.sample_lists, lists)]
    return lists, float(np.partition(distances(query[None], there)[0], k)[k])


def scan(points: np.ndarray, query: np.ndarray, radius: float) -> np.ndarray:
    """Positions of the points that are not shown to be farther than ``radius`` (squared)."""
    width = points.shape[1]
    left = np.arange(len(points))
    so_far = np.zeros(len(points))
    for a in range(0, width, COLUMNS):
        b = min(a + COLUMNS, width)
        gap = points[left, a:b] - query[a:b]
        so_far += np.einsum("ij,ij->i", gap, gap)
        slack = (1 + CONFIDENCE / np.sqrt(b)) ** 2 if b < width else 1 + 1e-9
        near = so_far * (width / b) <= radius * slack + 1e-9
        left, so_far = left[near], so_far[near]
    return left


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """About the ``k`` rows of ``vectors`` with the largest inner product for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product of the original
    vectors in double precision; a row with the query's own id is no candidate and ties go
    to the smaller id.  Vectors that are null, zero, or hold null or non-finite components
    take no part; all others must have one length.  A query with fewer than ``k`` candidates
    gets them all.  An id that repeats counts as often as it occurs.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"

    def nonzero(table: DataFrame) -> DataFrame:
        return usable(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    rows = nonzero(vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n_rows, longest = rows.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if longest is None:
        return best(spark.createDataFrame([], schema), k)
    drawn = rows.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLE).select("vector")
    index = fit(matrix(drawn.toArrow()["vector"]), n_rows, float(longest), k, seed)
    shared = spark.sparkContext.broadcast(index)

    def with_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            if batch.num_rows:
                points = placed(matrix(batch["vector"]), index.scale, index.rotation, query=False)
                lists = distances(points, index.centres).argmin(axis=1)
                yield batch.append_column("list", pa.array(lists, pa.int32()))

    def with_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            if batch.num_rows:
                asked = placed(matrix(batch["vector"]), index.scale, index.rotation, query=True)
                lists, radii = zip(*(probe(index, query, k) for query in asked))
                lengths = [len(found) for found in lists]
                spread = batch.take(pa.array(np.repeat(np.arange(len(asked)), lengths)))
                spread = spread.append_column("list", pa.array(np.concatenate(lists), pa.int32()))
                yield spread.append_column("radius", pa.array(np.repeat(radii, lengths)))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if rows.num_rows and queries.num_rows:
            index = shared.value
            ids, originals = rows["id"].to_numpy(), matrix(rows["vector"])
            points = placed(originals, index.scale, index.rotation, query=False)
            asked = matrix(queries["vector"])
            turned = placed(asked, index.scale, index.rotation, query=True)
            radii = queries["radius"].to_numpy()
            for i, query_id in enumerate(queries["id"].to_numpy().tolist()):
                near = scan(points, turned[i], radii[i])
                near = near[ids[near] != query_id]
                scores = originals[near] @ asked[i]
                top = np.lexsort((ids[near], -scores))[:k]
                for column, part in zip(
                    found, (np.full(len(top), query_id), ids[near][top], scores[top])
                ):
                    column.append(part)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        columns = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(found, kinds)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    plain = "id long, vector array<double>, list int"
    listed = rows.mapInArrow(with_list, plain)
    asked = nonzero(queries).mapInArrow(with_probes, f"{plain}, radius double")
    found = stored(best(meet(listed, asked, search, schema), k), "neighbours")
    # The test errs now and then.  Queries that it leaves with too few rows are searched again
    # without it, in the same lists, which hold enough.
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id")).distinct()
    short = stored(asked.join(full, "id", "left_anti"), "neighbours-short")
    if short.isEmpty():
        return found
    again = best(meet(listed, short.withColumn("radius", F.lit(float("inf"))), search, schema), k)
    return found.join(full, found["query_id"] == full["id"], "left_semi").unionByName(again)
