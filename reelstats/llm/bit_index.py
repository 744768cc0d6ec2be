"""Exact top-k search by inner product with a bit-sliced index.

Each vector component is an attribute, cut into bit slices: one bitmap over the rows of a
block for each bit.  For a query the leading slices are added up, weighted by the leading
bits of the query, with bitmap arithmetic only.  The sums rank all rows up to a known
error: the top rows are read off from the most significant slice downward, and the rows
near the boundary are resolved with exact whole numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.vectors import best, matrix, meet, usable

SLICES = 6  # leading bits of each component that are indexed
WEIGHT_BITS = 5  # leading bits of each query component that weigh the slices


def add_up(weighted: list[list[int]]) -> list[int]:
    """The bit slices of a sum; ``weighted[i]`` are the bitmaps that count ``2 ** i`` each."""
    total = []
    level = 0
    while level < len(weighted):
        bitmaps = weighted[level]
        if len(bitmaps) > 1 and level + 1 == len(weighted):
            weighted.append([])
        while len(bitmaps) > 2:
            a, b, c = bitmaps.pop(), bitmaps.pop(), bitmaps.pop()
            half = a ^ b
            bitmaps.append(half ^ c)
            weighted[level + 1].append(a & b | half & c)
        if len(bitmaps) == 2:
            a, b = bitmaps
            weighted[level + 1].append(a & b)
            bitmaps = [a ^ b]
        total.append(bitmaps[0] if bitmaps else 0)
        level += 1
    return total


def kth_largest(slices: list[int], rows: int, k: int) -> int:
    """The k-th largest sum, found from the most significant slice downward."""
    among, above, value = rows, 0, 0
    for i in range(len(slices) - 1, -1, -1):
        ones = among & slices[i]
        if above + ones.bit_count() >= k:
            among, value = ones, value | 1 << i
        else:
            above += ones.bit_count()
            among ^= ones
    return value


def at_least(slices: list[int], rows: int, value: int) -> int:
    """The rows whose sum is ``value`` or more."""
    if value <= 0:
        return rows
    if value >> len(slices):
        return 0
    equal, more = rows, 0
    for i in range(len(slices) - 1, -1, -1):
        if value >> i & 1:
            equal &= slices[i]
        else:
            more |= equal & slices[i]
            equal &= ~slices[i]
    return equal | more


def bitmap(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


class BitSlicedIndex:
    """The leading bit slices of whole-number vectors, and the vectors for exact answers."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.all = (1 << len(values)) - 1
        self.lowest = int(values.min())
        self.shift = max(0, int(values.max() - self.lowest).bit_length() - SLICES)
        lead = (values - self.lowest) >> self.shift
        self.slices = [[bitmap(column >> i & 1) for i in range(SLICES)] for column in lead.T]
        centre = (1 << self.shift) / 2
        rest = values - self.lowest - (lead << self.shift) - centre
        self.rest_length = math.sqrt((rest * rest).sum(axis=1).max())
        self.length = math.sqrt((values.astype(float) ** 2).sum(axis=1).max())

    def near_top(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of all rows that can be among the ``k`` highest inner products."""
        shift = max(0, int(np.abs(query).max()).bit_length() - WEIGHT_BITS)
        weights = np.sign(query) * ((np.abs(query) + (1 << shift >> 1)) >> shift)
        weighted: list[list[int]] = [[] for _ in range(SLICES + WEIGHT_BITS + 1)]
        for weight, slices in zip(weights.tolist(), self.slices):
            # A negative weight counts what the component lacks to the full.
            bitmaps = slices if weight > 0 else [self.all ^ s for s in slices]
            for j in range(abs(weight).bit_length()):
                if abs(weight) >> j & 1:
                    for i, one in enumerate(bitmaps):
                        weighted[i + j].append(one)
        sums = add_up(weighted)
        coarse = weights << shift
        error = math.sqrt((coarse * coarse).sum()) * self.rest_length
        error += math.sqrt(((query - coarse) ** 2).sum()) * self.length
        unit = 1 << (shift + self.shift)
        least = kth_largest(sums, self.all, k) - math.ceil(2 * error / unit) - 1
        rows = at_least(sums, self.all, least)
        size = (len(self.values) + 7) // 8
        bits = np.frombuffer(rows.to_bytes(size, "little"), np.uint8)
        return np.flatnonzero(np.unpackbits(bits, bitorder="little", count=len(self.values)))


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query, exactly.

    Components become ``floor(scale * x)``.  Returns ``query_id``, ``rank``, ``vec_id`` and the
    whole-number ``score``; a row with the query's own id is no candidate, ties go to the
    smaller id, and a query with fewer candidates gets them all.  Vectors that are null or
    hold null or non-finite components take no part, as rows or as queries; all others must
    have one length.  An id that repeats counts as often as it occurs.
    """

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if rows.num_rows and queries.num_rows:
            ids = rows["id"].to_numpy()
            index = BitSlicedIndex(matrix(rows["vector"]))
            asked = zip(queries["id"].to_numpy().tolist(), matrix(queries["vector"]))
            for query_id, query in asked:
                own = int((ids == query_id).sum())
                near = index.near_top(query, min(k + own, len(ids)))
                near = near[ids[near] != query_id]
                scores = index.values[near] @ query
                top = np.lexsort((ids[near], -scores))[:k]
                for column, part in zip(
                    found, (np.full(len(top), query_id), ids[near][top], scores[top])
                ):
                    column.append(part)
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in found]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def whole(table: DataFrame) -> DataFrame:
        numbers = F.transform("vector", lambda x: F.floor(x * scale))
        return usable(table, id_col, vector_col).select(
            "id", numbers.alias("vector"), F.lit(0).alias("list")
        )

    schema = "query_id long, vec_id long, score long"
    return best(meet(whole(vectors), whole(queries), search, schema), k)
