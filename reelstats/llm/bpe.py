"""Byte-level BPE encoding and decoding of whole documents.

Encoding cuts a text before every run of white space, which is always a token
boundary, and looks each chunk up in a bounded per-worker cache.  Chunks not seen
before are merged together through a pair occurrence index: every adjacent pair is
mapped to all its positions in the batch, active ranks are applied in ascending
order, and only the lists of pairs that a merge touches are updated.

``ids`` columns hold a document's token ids as packed little-endian unsigned 32-bit
integers, so ``length(ids) / 4`` is the number of tokens.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.chunks import CachedEncoder, in_batches

# The split pattern of the byte-level vocabulary.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte value in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def distinct_sorted(lists: list[np.ndarray]) -> np.ndarray:
    """The distinct numbers of all lists, ascending."""
    joined = np.sort(np.concatenate(lists))
    first = np.ones(len(joined), dtype=bool)
    np.not_equal(joined[1:], joined[:-1], out=first[1:])
    return joined[first]


class PairIndexEncoder(CachedEncoder):
    """Encodes texts with the vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.of_byte = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile(
            "(" + ("|".join(map(re.escape, sorted(self.special, key=len)[::-1])) or "(?!)") + ")"
        )
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        keys = (self.left << 32) | self.right
        self.rank_order = np.argsort(keys)
        self.sorted_keys = keys[self.rank_order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or -1."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[at] == keys, self.rank_order[at], -1)

    def merge_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece, merged together through one pair occurrence index."""
        if not pieces:
            return []
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        ends = np.cumsum(lengths)
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        n = len(symbols)
        after = np.arange(1, n + 1, dtype=np.int32)
        after[ends - 1] = -1
        before = np.arange(-1, n - 1, dtype=np.int32)
        before[ends - lengths] = -1

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            """Enter the pairs that start at these positions into the index."""
            ranks = self.ranks(symbols[positions], symbols[after[positions]])
            known = ranks >= 0
            positions, ranks = positions[known], ranks[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for a, b in zip(starts, [*starts[1:], len(ranks)]):
                rank = int(ranks[a])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(positions[a:b])

        add(np.flatnonzero(after >= 0).astype(np.int32))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else distinct_sorted(lists)
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (after[at] >= 0)]
            at = at[symbols[after[at]] == right]
            if left == right and len(at) > 1:  # in a run of one symbol every other pair merges
                new_run = np.concatenate(([True], after[at[:-1]] != at[1:]))
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self.merged[rank]
            symbols[gone] = -1
            following = after[gone]
            after[at] = following
            has_next = following >= 0
            before[following[has_next]] = at[has_next]
            previous = before[at]
            add(distinct_sorted([previous[previous >= 0], at[has_next]]))

        kept = symbols >= 0
        packed = symbols[kept].astype("<u4").tobytes()
        stops = (4 * np.cumsum(kept)[ends - 1]).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def pieces_of(self, chunk: str) -> list[str]:
        """The pieces of one chunk, special tokens among them as pieces of their own."""
        return [
            piece
            for segment in self.specials.split(chunk)
            for piece in ([segment] if segment in self.special else PIECE.findall(segment))
        ]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks into the cache."""
        unusual = [
            c for c in chunks if c[0] != " " or c[-1].isspace() or self.specials.search(c)
        ]
        pieces = [self.pieces_of(c) for c in unusual]
        # Other chunks start with a space and end without one, so together they read as a text.
        usual = list(chunks.difference(unusual))
        flat = PIECE.findall("".join(usual))
        distinct = list({*flat, *(p for found in pieces for p in found)} - self.special.keys())
        ids = dict(zip(distinct, self.merge_pieces(list(map(str.encode, distinct)))))
        ids |= {s: i.to_bytes(4, "little") for s, i in self.special.items()}
        self.cache.update((c, b"".join(map(ids.get, p))) for c, p in zip(unusual, pieces))
        ends = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)))
        stops = np.cumsum(np.fromiter(map(len, usual), np.int64, len(usual)))
        stops = (np.searchsorted(ends, stops) + 1).tolist()
        packed = list(map(ids.get, flat))
        self.cache.update(
            (c, packed[a] if b == a + 1 else b"".join(packed[a:b]))
            for c, a, b in zip(usual, [0, *stops], stops)
        )


class Decoder:
    """Turns packed ids back into text; invalid UTF-8 becomes replacement characters."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        of_letter = {letter: b for b, letter in byte_letters().items()}
        words = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = [b""] * (max(words.values()) + 1)
        for word, i in words.items():
            self.token[i] = bytes(of_letter[letter] for letter in word)

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.token.__getitem__, numbers)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> PairIndexEncoder:
    """This worker's encoder."""
    return PairIndexEncoder(path)


@functools.lru_cache(maxsize=1)
def decoder(path: str) -> Decoder:
    """This worker's decoder."""
    return Decoder(path)


def encode_rows(rows: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    """``id`` and ``ids`` of rows with ``id`` and ``text``, in batches of bounded size."""
    bpe = encoder(tokenizer_path)
    try:
        for batch in rows:
            start = 0
            for texts in in_batches(text.as_py() for text in batch["text"]):
                ids = pa.array(bpe.encode(texts), pa.binary())
                same_rows = batch["id"].slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([same_rows, ids], ["id", "ids"])
                start += len(texts)
    finally:
        bpe.cache.clear()  # the worker goes on to other tasks, which need the memory


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and the packed ``ids`` of each whole text.

    One row per input row; a null or empty text has no ids.  The strings of special
    tokens become those tokens, and none is added.  Other columns are left out.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .mapInArrow(lambda rows: encode_rows(rows, tokenizer_path), f"id {kind}, ids binary")
        .withColumnRenamed("id", id_col)
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """``encoded`` with ``text_col``, the text its packed ids stand for; null ids give null."""

    @F.arrow_udf("string")
    def text_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = decoder(tokenizer_path)
        for column in columns:
            for part in in_batches(ids.as_py() for ids in column):
                texts = [None if ids is None else bpe.decode(ids) for ids in part]
                yield pa.array(texts, pa.string())

    return encoded.withColumn(text_col, text_of(ids_col))
