"""Meeting queries and vectors in blocks of bounded size, for searches over embeddings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS = 16_384  # vectors in a block
QUERIES = 4_096  # queries in a block


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (array of double) of rows without nulls or non-finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def meet(
    rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``search(rows, queries)`` over every pair of blocks of the same ``list``.

    A list of any length is dealt into blocks by a hash of ``id``, so no task holds more
    than about ROWS vectors and QUERIES queries, whatever one list holds.
    """

    def blocks(table: DataFrame, most: int, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    counts = blocks(rows, ROWS, "row_blocks").join(blocks(queries, QUERIES, "query_blocks"), "list")
    counts = F.broadcast(counts.checkpoint())  # a row for each list; the lists are bounded

    def dealt(table: DataFrame, own: str, others: str) -> DataFrame:
        placed = table.join(counts, "list")
        return placed.select(
            *table.columns,
            F.pmod(F.xxhash64("id"), own).cast("int").alias(own.removesuffix("s")),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others.removesuffix("s")),
        )

    key = ["list", "row_block", "query_block"]
    left = dealt(rows, "row_blocks", "query_blocks").groupBy(*key)
    right = dealt(queries, "query_blocks", "row_blocks").groupBy(*key)

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return search(rows, queries)

    return left.cogroup(right).applyInArrow(run, schema)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
