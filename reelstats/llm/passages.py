"""Removing passages of words that stand earlier in a corpus, by seed and extend.

1. Seeds: of every ``length`` consecutive words, the ANCHOR words with the smallest digest are
   the anchor.  Equal passages have equal anchors, so only documents that share an anchor can
   repeat each other.  Neighbouring passages mostly share theirs and form one seed.
2. Seeds join on their anchors.  A seed whose whole surroundings are the same as those of an
   earlier one repeats it altogether; one that stands alone repeats nothing.
3. Where surroundings differ, each seed is extended both ways, by as many words to the left as
   to the right leave ``length`` in all.  Seeds that agree on an extension match there.

Matches that touch or overlap make up the maximal repeats, which are cut out.  Equal words are
told by 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.repeats import lowest, mixed
from reelstats.llm.stored import stored

ANCHOR = 8  # words in an anchor
AT_ONCE = 1 << 20  # passages whose digests are held together
ODD = [np.uint64(m) for m in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def word_digests(words: list[bytes]) -> np.ndarray:
    """A digest of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def sequences(words: np.ndarray, width: int) -> np.ndarray:
    """A digest of the ``width`` words from each position, of words given as digests."""
    found, done = words * ODD[0], 1
    while done < width:
        step = min(done, width - done)  # the second half may overlap the first
        found = mixed(found[:-step] * ODD[1] + found[step:])
        done += step
    return found


def seeds(text: bytes, length: int) -> Iterator[dict[str, np.ndarray]]:
    """The seeds of a text: anchor, digest of all around it, first passage, number of passages."""
    words = text.split()
    reach = length - ANCHOR + 1
    for start in range(0, len(words) - length + 1, AT_ONCE):
        part = word_digests(words[start : start + AT_ONCE + length - 1])
        anchors = sequences(part, ANCHOR)
        smallest = lowest(anchors, reach)
        # A seed ends where the anchor changes, or stands again before it has left the passage.
        again = np.flatnonzero(anchors[:-1][: len(smallest) - 1] == smallest[:-1]) + 1
        changed = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
        first = np.union1d(np.union1d([0], changed), again).astype(np.int64)
        counts = np.diff(first, append=len(smallest))
        passages = sequences(part, length)
        around = mixed(passages[first] * ODD[0] + passages[first + counts - 1])
        yield {
            "anchor": smallest[first].view(np.int64),
            "around": (around + counts.astype(np.uint64)).view(np.int64),
            "first": start + first,
            "passages": counts,
        }


def covered(n_words: int, first: list[int], passages: list[int], length: int) -> np.ndarray:
    """Which words stand in the passages that start at these places."""
    edges = np.zeros(n_words + 1, np.int32)
    starts = np.asarray(first, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + np.asarray(passages, np.int64) + length - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_later_passages(
    docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without the words of passages that start earlier in the corpus too.

    A passage is ``length`` consecutive words of one text, words being runs of anything but ASCII
    white space.  Earlier means in a document with a smaller id, or further up in the same one.
    Returns ``id_col``, ``n_words``, ``n_removed``, ``n_spans`` (the maximal repeats cut out) and
    ``kept``, the other words joined by single spaces.

    Null and empty texts have no words; rows with a null id are left out.  Rows that repeat both
    id and text are one document, whose result each of them gets.  Where different texts may
    share an id, name an ``id_col`` that tells them apart, such as a struct of id and digest.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"),
    )
    kind = docs.schema[id_col].dataType.simpleString()

    def find_seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(i, one) for i, text in enumerate(frame["text"]) for one in seeds(text, length)]
            if found:
                columns = {c: np.concatenate([one[c] for _, one in found]) for c in found[0][1]}
                owner = np.repeat([i for i, _ in found], [len(one["first"]) for _, one in found])
                yield pd.DataFrame(columns).assign(id=frame["id"].to_numpy()[owner])

    found = stored(
        texts.mapInPandas(
            find_seeds, f"anchor long, around long, first int, passages int, id {kind}"
        ),
        "passage-seeds",
    )
    # Written tables on both sides let Spark split the join where one anchor has very many seeds.
    repeated = stored(
        found.groupBy("anchor").count().where("count > 1").select("anchor"), "passage-anchors"
    )
    shared = stored(found.join(repeated, "anchor"), "passage-shared")

    # The earliest seed of each surroundings stands for all of them.
    place = F.struct("id", "first", "passages")
    earliest = stored(
        shared.groupBy("anchor", "around").agg(F.min(place).alias("origin"), F.count("*").alias("n")),
        "passage-surroundings",
    )
    copies = (
        shared.join(earliest.where("n > 1"), ["anchor", "around"])
        .where((F.col("id") != F.col("origin.id")) | (F.col("first") != F.col("origin.first")))
        .select("id", "first", "passages")
    )
    contested = earliest.groupBy("anchor").count().where("count > 1").select("anchor")
    by_text = (
        earliest.join(contested, "anchor")
        .groupBy(F.col("origin.id").alias("id"))
        .agg(F.collect_list(F.struct("origin.first", "origin.passages")).alias("seeds"))
        .select("id", "seeds.first", "seeds.passages")
    )

    def extend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text, first, passages in zip(
                frame["id"], frame["text"], frame["first"], frame["passages"]
            ):
                starts = np.repeat(first, passages)
                starts += np.arange(len(starts)) - np.repeat(np.cumsum(passages) - passages, passages)
                digests = sequences(word_digests(text.split()), length)[starts]
                columns = {"first": starts, "extension": digests.view(np.int64)}
                yield pd.DataFrame(columns).assign(id=[doc_id] * len(starts))

    extended = stored(
        texts.join(by_text, "id").mapInPandas(extend, f"first int, extension long, id {kind}").distinct(),
        "passage-extensions",
    )
    origins = stored(
        extended.groupBy("extension")
        .agg(F.min(F.struct("id", "first")).alias("origin"), F.count("*").alias("n"))
        .where("n > 1"),
        "passage-matches",
    )
    matches = (
        extended.join(origins, "extension")
        .where((F.col("id") != F.col("origin.id")) | (F.col("first") != F.col("origin.first")))
        .select("id", "first", F.lit(1).alias("passages"))
    )
    marked = (
        copies.unionByName(matches)
        .groupBy("id")
        .agg(F.collect_list(F.struct("first", "passages")).alias("repeats"))
        .select("id", "repeats.first", "repeats.passages")
    )

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, first, passages in zip(frame["text"], frame["first"], frame["passages"]):
                words, removed, spans = text.split(), 0, 0
                n_words = len(words)
                if first is not None:
                    gone = covered(n_words, first, passages, length)
                    removed = int(gone.sum())
                    spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                    words = [word for word, cut in zip(words, gone.tolist()) if not cut]
                rows.append((n_words, removed, spans, b" ".join(words).decode()))
            columns = ["n_words", "n_removed", "n_spans", "kept"]
            yield pd.DataFrame(rows, columns=columns).assign(id=frame["id"].to_numpy())

    return (
        texts.join(marked, "id", "left")
        .mapInPandas(remove, f"id {kind}, n_words long, n_removed long, n_spans long, kept string")
        .withColumnRenamed("id", id_col)
    )
