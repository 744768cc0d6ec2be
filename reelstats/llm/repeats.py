"""Removing passages that repeat, byte for byte, anywhere in a corpus.

Suffixes are ordered by their first ``length`` bytes only, most significant digit first, and
a group of one needs no further digit.  Digits are digests instead of single bytes:

1. the smallest digest of the 64-byte blocks in the suffix's first ``length`` bytes.
   Neighbouring suffixes mostly share it, so they are sorted as one run;
2. the digest of all that a run covers: runs that agree repeat as a whole;
3. for runs that share the first digit only, the digests of single suffixes.  Runs are dealt
   out by first digit for this; one that very many runs share is sorted by suffix instead.

Groups that agree to the end are the repeated windows, up to collisions of 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.stored import stored

BLOCK = 64
AT_ONCE = 1 << 20  # suffixes whose digests are held together
GROUP = 20_000  # runs whose suffixes are sorted together
MANY = 5_000  # runs of one first digit above which each suffix is dealt out by itself
ODD = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word, in place."""
    values ^= values >> np.uint64(32)
    values *= ODD[0]
    values ^= values >> np.uint64(29)
    return values


def digests(data: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A digest of the ``width`` bytes from each position; ``width`` is at least 8."""
    count = len(data) - 7
    found = mixed(np.ndarray(count, "<u8", data, 0, (1,)) * ODD[1] + np.uint64(seed))
    done = 8
    while done < width:
        step = min(done, width - done)  # the second half may overlap the first
        found = mixed(found[:-step] * ODD[2] + found[step:])
        done += step
    return found


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def runs(data: bytes, length: int) -> Iterator[dict[str, np.ndarray]]:
    """The runs of a text: digits, first suffix, number of suffixes.

    ``twice`` tells that a run may hold one suffix several times, since the block that is
    its first digit stands in it more than once.
    """
    reach = length - BLOCK + 1
    for start in range(0, len(data) - length + 1, AT_ONCE):
        part = np.frombuffer(data[start : start + AT_ONCE + length - 1], np.uint8)
        blocks = digests(part, BLOCK)
        keys = lowest(blocks, reach)
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts = np.diff(first, append=len(keys))
        whole = np.add.reduceat(mixed(digests(part, length, 1)), first) + counts.astype(np.uint64)
        edge = np.full(reach - 1, ~np.uint64(0))
        chosen = blocks[~lowest(np.concatenate((edge, ~keys, edge)), reach) == blocks]
        again = chosen[1:][chosen[1:] == chosen[:-1]]
        yield {
            "digit": keys[first].view(np.int64),
            "whole": whole.view(np.int64),
            "first": start + first,
            "suffixes": counts,
            "twice": np.isin(keys[first], again),
        }


def repeated(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its suffixes begin like another one, of any text."""
    values = [digests(np.frombuffer(text, np.uint8), length, 2) for text in texts]
    _, place, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    return np.split(counts[place] > 1, np.cumsum([len(v) for v in values])[:-1])


def without(text: bytes, first: list[int], suffixes: list[int], length: int) -> tuple[int, bytes]:
    """The number of removed passages and the bytes outside of runs of repeated suffixes."""
    edges = np.zeros(len(text) + 1, np.int32)
    starts = np.asarray(first, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + np.asarray(suffixes, np.int64) + length - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
    return spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeats(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without the bytes covered by a string of ``length`` bytes that starts elsewhere too.

    Texts count as UTF-8 bytes; matches stay within a text, and overlapping ones count.
    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    the bytes left.  All copies of a string go, the first one included.  Null texts are
    empty; rows with a null id are left out; repeated rows repeat each other.
    """
    if length < BLOCK:
        raise ValueError(f"length must be at least {BLOCK}")
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"),
    )
    kind = docs.schema[id_col].dataType.simpleString()

    def find_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(i, one) for i, text in enumerate(frame["text"]) for one in runs(text, length)]
            if found:
                columns = {c: np.concatenate([one[c] for _, one in found]) for c in found[0][1]}
                owner = np.repeat([i for i, _ in found], [len(one["first"]) for _, one in found])
                yield pd.DataFrame(columns).assign(id=frame["id"].to_numpy()[owner])

    # First and second digit: groups of one go, and so do questions about runs that all agree.
    plain = f"digit long, whole long, first int, suffixes int, twice boolean, id {kind}"
    found = stored(texts.mapInPandas(find_runs, plain), "repeat-runs")
    groups = (
        found.groupBy("digit")
        .agg(
            F.count("*").alias("n"),
            F.min("whole").alias("low"),
            F.max("whole").alias("high"),
            F.max("twice").alias("twice"),
        )
        .where("n > 1 or twice")
    )
    shared = stored(
        found.drop("twice").join(groups, "digit").select(
            "id", "first", "suffixes", "digit", "n", F.expr("n > 1 and low = high").alias("alike")
        ),
        "repeat-shared",
    )

    # Third digit: runs that agree in part, with the bytes that they cover.
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = frame["first"].map(len)
            one = {c: np.concatenate(frame[c]) for c in ("digit", "n", "first", "suffixes")}
            texts = np.repeat(frame["text"].to_numpy(), counts)
            ends = one["first"] + one.pop("suffixes") + length - 1
            pieces = [text[a:b] for text, a, b in zip(texts, one["first"], ends)]
            yield pd.DataFrame(one | {"bytes": pieces, "id": np.repeat(frame["id"], counts)})

    unsure = shared.where("not alike")
    by_text = unsure.groupBy("id").agg(
        F.collect_list(F.struct("digit", "n", "first", "suffixes")).alias("runs")
    ).select("id", "runs.digit", "runs.n", "runs.first", "runs.suffixes")
    pieces = stored(
        texts.join(by_text, "id").mapInPandas(
            cut, f"digit long, n long, first int, bytes binary, id {kind}"
        ),
        "repeat-pieces",
    )
    result = f"id {kind}, first int, suffixes int"

    def sort_group(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc_id, first, marks in zip(
            frame["id"], frame["first"], repeated(frame["bytes"].tolist(), length)
        ):
            edges = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0))
            rows += [(doc_id, first + a, b - a) for a, b in edges.reshape(-1, 2).tolist()]
        return pd.DataFrame(rows, columns=["id", "first", "suffixes"])

    n_groups = pieces.count() // GROUP + 1
    few = (
        pieces.where(F.col("n") <= MANY)
        .groupBy(F.pmod(F.xxhash64("digit"), F.lit(n_groups)))
        .applyInPandas(sort_group, result)
    )

    def each_suffix(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, first, piece in zip(frame["id"], frame["first"], frame["bytes"]):
                values = digests(np.frombuffer(piece, np.uint8), length, 2).view(np.int64)
                at = first + np.arange(len(values))
                yield pd.DataFrame({"id": doc_id, "first": at, "digest": values})

    suffixes = pieces.where(F.col("n") > MANY).mapInPandas(
        each_suffix, f"id {kind}, first int, digest long"
    )
    often = suffixes.groupBy("digest").count().where("count > 1").select("digest")
    many = suffixes.join(often, "digest").select("id", "first", F.lit(1).alias("suffixes"))

    marked = (
        shared.where("alike")
        .select("id", "first", "suffixes")
        .unionByName(few)
        .unionByName(many)
        .groupBy("id")
        .agg(F.collect_list(F.struct("first", "suffixes")).alias("runs"))
        .select("id", "runs.first", "runs.suffixes")
    )

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept = [
                (0, text) if first is None else without(text, first, suffixes, length)
                for text, first, suffixes in zip(frame["text"], frame["first"], frame["suffixes"])
            ]
            yield pd.DataFrame(
                {
                    "id": frame["id"],
                    "n_bytes": frame["text"].map(len),
                    "n_removed": [len(t) - len(k) for t, (_, k) in zip(frame["text"], kept)],
                    "n_spans": [spans for spans, _ in kept],
                    "kept": [k for _, k in kept],
                }
            )

    return (
        texts.join(marked, "id", "left")
        .mapInPandas(remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id_col)
    )
