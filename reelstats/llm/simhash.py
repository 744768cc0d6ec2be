"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are cut into ``distance + 2`` blocks of bits.  Two that differ in at most
``distance`` bits agree on two whole blocks at least, so only fingerprints that share a
pair of blocks are compared.  Within such a group the fingerprints are stored as bit
planes, one whole number for each bit position, and one fingerprint is compared with all
others at once: carry-save counters add up the planes that differ, and a block of
candidates is abandoned as soon as every one of them is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.graph import connected_components

BITS = 64
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
AT_ONCE = 1 << 16  # shingles whose hashes are held together
GROUP = 4096  # fingerprints on either side of a comparison; larger groups are split
BLOCK = 4096  # candidates in one set of bit planes


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` lower-cased words; 0 without words."""
    found = text.encode().translate(LOWER).split()
    if not found:
        return 0
    ones = np.zeros(BITS, np.int64)
    count = max(1, len(found) - words + 1)
    for start in range(0, count, AT_ONCE):
        part = found[start : start + AT_ONCE + words - 1]
        shingles = zip(*(part[i:] for i in range(words))) if len(part) >= words else [part]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``fingerprint``, a signed long, of every whole text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a text with
    fewer than ``words`` words is one shingle.  Null and empty texts have fingerprint 0.
    """

    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([fingerprint(t, words) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"id": frame["id"], "fingerprint": prints.view(np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .mapInPandas(compute, f"id {kind}, fingerprint long")
        .withColumnRenamed("id", id_col)
    )


class BitPlanes:
    """Fingerprints stored vertically: bit ``i`` of plane ``b`` is bit ``b`` of the i-th one."""

    def __init__(self, prints: np.ndarray):
        bits = np.unpackbits(prints.astype("<u8").view(np.uint8), bitorder="little")
        planes = np.packbits(bits.reshape(-1, BITS).T, axis=1, bitorder="little")
        self.planes = [int.from_bytes(plane.tobytes(), "little") for plane in planes]
        self.all = (1 << len(prints)) - 1

    def near(self, wanted: int, distance: int, among: int) -> int:
        """Which fingerprints ``among`` those given differ from ``wanted`` in few bits."""
        width = distance.bit_length()
        start = (1 << width) - 1 - distance  # counters overflow at distance + 1
        counters = [self.all if start >> i & 1 else 0 for i in range(width)]
        for b, plane in enumerate(self.planes):
            carry = plane ^ self.all if wanted >> b & 1 else plane
            for i, counter in enumerate(counters):
                counters[i] = counter ^ carry
                carry &= counter
            among &= ~carry
            if not among:
                break
        return among


def ones(number: int) -> Iterator[int]:
    """Positions of the one bits."""
    while number:
        low = number & -number
        yield low.bit_length() - 1
        number ^= low


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints which near ones connect; positions in ``prints``.

    Each fingerprint is compared once with all that nothing has reached yet.
    """
    blocks = [BitPlanes(prints[i : i + BLOCK]) for i in range(0, len(prints), BLOCK)]
    unreached = [block.all for block in blocks]
    values = prints.astype(np.uint64).tolist()
    links = []
    for first in range(len(values)):
        if not unreached[first // BLOCK] >> (first % BLOCK) & 1:
            continue
        unreached[first // BLOCK] ^= 1 << (first % BLOCK)
        reached = [first]
        while reached:
            at = reached.pop()
            for k, block in enumerate(blocks):
                if unreached[k] and (near := block.near(values[at], distance, unreached[k])):
                    unreached[k] ^= near
                    found = [k * BLOCK + i for i in ones(near)]
                    links += [(at, i) for i in found]
                    reached += found
    return links


def block_masks(distance: int) -> list[int]:
    """Masks, as signed longs, of every pair of the ``distance + 2`` blocks of bits."""
    edges = np.linspace(0, BITS, distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [((x | y) ^ 1 << 63) - (1 << 63) for x, y in combinations(blocks, 2)]


def links_within(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints as all near pairs would.

    A group of more than GROUP fingerprints is dealt into parts, and each two parts are
    compared in a task of their own.
    """

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                (prints[i], prints[j])
                for prints in frame["prints"]
                for i, j in spanning_links(np.asarray(prints).view(np.uint64), distance)
            ]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    masks = [
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits"))
        for i, m in enumerate(block_masks(distance))
    ]
    keyed = prints.select("fingerprint", F.explode(F.array(*masks)).alias("key")).select(
        "fingerprint", "key.*"
    )
    sizes = keyed.groupBy("mask", "bits").count().where("count > 1")
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    pairs = F.when(F.col("parts") == 1, F.array(F.struct(F.lit(0), F.lit(0)))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != own),
            lambda i: F.struct(F.least(i, own).cast("int"), F.greatest(i, own).cast("int")),
        )
    )
    return (
        keyed.join(sizes, ["mask", "bits"])
        .withColumn("parts", F.ceil(F.col("count") / GROUP))
        .select("mask", "bits", "fingerprint", F.explode(pairs).alias("pair"))
        .groupBy("mask", "bits", "pair")
        .agg(F.collect_list("fingerprint").alias("prints"))
        .select("prints")
        .mapInPandas(link, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    words: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links reach, its own included.  Texts without
    words have fingerprint 0 and link like any other.  Rows with a null id are left out;
    repeated rows each get a row.  No rows give no rows.
    """
    prints = fingerprints(docs.where(F.col(id_col).isNotNull()), words, id_col, text_col)
    prints = prints.withColumnRenamed(id_col, "id").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    linked = connected_components(links_within(distinct, distance), "a", "b")
    grouped = distinct.join(
        linked.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left"
    ).select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )
