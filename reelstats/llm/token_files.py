"""Token-id files: documents' ids in one array, with Elias-Fano coded boundaries.

A corpus is a folder of shards in ascending id order.  A shard holds

    magic | bytes of each section | document ids | boundaries | token ids

where document ids (less the smallest) and boundaries are Elias-Fano coded and token
ids are little-endian unsigned integers of 2 or 4 bytes.  The corpus is the shards
that its manifest, a Parquet table written last, lists: files of failed or repeated
task attempts are in no manifest and are never read.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from reelstats.llm.chunks import WORD, CachedEncoder
from reelstats.llm.elias_fano import EliasFano

MAGIC = b"TOKSHRD1"
HEADER = struct.Struct("<8sqQQQQ")  # magic, smallest id, id bytes, then bytes of each section
SHARD_IDS = 32_000_000  # a shard is closed once it holds so many token ids
# How the vocabulary cuts lower-case texts in Latin-1, in which no letters combine.
SPACE, LETTER, NUMBER = r"\t-\r \x85\xa0", "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
OTHERS = r"A-ZÀ-ÖØ-Þ\u0100-\U0010ffff"
PIECE = re.compile(
    f"[{LETTER}]+|[{NUMBER}]|'s|'t|'re|'ve|'m|'ll|'d|[^{SPACE}{LETTER}{NUMBER}{OTHERS}]+"
)
WORDS = 20_000  # words that are encoded together
SEPARATOR = "|"  # stands between them
BATCH_IDS = 4_000_000  # token ids of documents that are read together
MANIFEST = "part int, shard int, path string, n_docs long, n_ids long"


class WordTokenizer(CachedEncoder):
    """A tokenizers file for lower-case words, which never joins text across white space."""

    chunk = WORD
    remembered = 1_000_000  # about 200 MB

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Pieces are cut and in lower case already.
        self.pieces = Tokenizer.from_str(self.tokenizer.to_str())
        self.pieces.normalizer = normalizers.Sequence([])
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(" ", "removed"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A byte-level vocabulary has an id for each byte, which stands for nothing else.
        (self.separator,) = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def cut(self, text: str) -> list[str]:
        """Lower-case pieces of texts in Latin-1; words of all others, which may need more care."""
        if any(token in text for token in self.special):
            return super().cut(text)
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return super().cut(text)
        return PIECE.findall(text.lower())

    def encode_words(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """The packed ids of each word; none may hold the separator."""
        text = f" {SEPARATOR} ".join([*words, ""])
        found = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.array(found.ids, self.dtype)
        ends = np.flatnonzero(ids == self.separator)
        packed, width = ids.tobytes(), self.dtype.itemsize
        starts = [0, *((ends + 1) * width).tolist()]
        return [packed[a:b] for a, b in zip(starts, (ends * width).tolist())]

    def learn(self, chunks: set[str]) -> None:
        for word in (w for w in chunks if SEPARATOR in w):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            self.cache[word] = np.array(ids, self.dtype).tobytes()
        plain = chunks.difference(self.cache)
        pieces = set(filter(PIECE.fullmatch, plain))
        for tokenizer, new in ((self.pieces, pieces), (self.tokenizer, plain - pieces)):
            ordered = list(new)
            for start in range(0, len(ordered), WORDS):
                words = ordered[start : start + WORDS]
                self.cache.update(zip(words, self.encode_words(words, tokenizer), strict=True))


@functools.lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer; its cache outlives a task."""
    return WordTokenizer(path)


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that all executors share, and the path in it."""
    if uri.startswith("file:"):
        uri = uri.removeprefix("file:").replace("///", "/", 1)
    elif uri.startswith("s3a:"):
        uri = "s3" + uri.removeprefix("s3a")
    return fs.FileSystem.from_uri(uri)


def shard_bytes(doc_ids: list[int], lengths: list[int], ids: bytes, dtype: np.dtype) -> bytes:
    """One shard: ``ids`` are the packed token ids of documents in ascending order."""
    first = doc_ids[0]
    numbers = EliasFano.of(np.array(doc_ids, np.int64) - first).to_bytes()
    ends = EliasFano.of(np.cumsum(lengths)).to_bytes()
    return HEADER.pack(MAGIC, first, dtype.itemsize, len(numbers), len(ends), len(ids)) + (
        numbers + ends + ids
    )


def read_shard(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of a shard's document ids, their offsets in it, and all their token ids."""
    magic, first, width, *sizes = HEADER.unpack(file.read(HEADER.size))
    if magic != MAGIC:
        raise ValueError("not a token-id shard")
    doc_ids = EliasFano.from_bytes(file.read(sizes[0])).to_numpy() + first
    offsets = np.concatenate(([0], EliasFano.from_bytes(file.read(sizes[1])).to_numpy()))
    a = 0
    while a < len(doc_ids):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + BATCH_IDS, side="right")) - 1)
        ids = np.frombuffer(file.read(int(offsets[b] - offsets[a]) * width), f"<u{width}")
        yield doc_ids[a:b], offsets[a : b + 1], ids
        a = b


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the token ids of each whole text, then ``end_id``, to a new ``folder``.

    A null or empty text has only the end id.  Repeated ids follow each other in no
    set order; rows with a null id are left out, since the format orders by id.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = tokenizer(tokenizer_path)
        end = np.array([end_id], words.dtype).tobytes()
        store, base = storage(folder)
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        packed: list[bytes] = []
        size = 0

        def close() -> pd.DataFrame:
            nonlocal shard, size
            path = f"{part:06d}-{shard:04d}-{uuid.uuid4().hex}.tokens"
            lengths = [len(p) // words.dtype.itemsize for p in packed]
            with store.open_output_stream(f"{base}/shards/{path}") as file:
                file.write(shard_bytes(doc_ids, lengths, b"".join(packed), words.dtype))
            done = (part, shard, path, len(doc_ids), sum(lengths))
            doc_ids.clear()
            packed.clear()
            shard, size = shard + 1, 0
            return pd.DataFrame([done], columns=["part", "shard", "path", "n_docs", "n_ids"])

        store.create_dir(f"{base}/shards", recursive=True)
        for frame in frames:
            for doc_id, ids in zip(frame["id"].tolist(), words.encode_all(frame["text"])):
                doc_ids.append(doc_id)
                packed.append(ids + end)
                size += len(packed[-1]) // words.dtype.itemsize
                if size >= SHARD_IDS:
                    yield close()
        if doc_ids:
            yield close()

    (
        docs.select(
            F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
        )
        .where("id is not null")
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInPandas(write, MANIFEST)
        .write.parquet(f"{folder}/manifest")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a folder of shards: ``doc_id``, ``start`` and packed ``ids``.

    ``start`` counts the token ids of all documents before it; ``ids`` are packed as
    little-endian unsigned 32-bit integers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = storage(folder)
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"].tolist()):
                with store.open_input_file(f"{base}/shards/{path}") as file:
                    for doc_ids, offsets, ids in read_shard(file):
                        wide = ids.astype("<u4").tobytes()
                        cuts = (4 * (offsets - offsets[0])).tolist()
                        yield pd.DataFrame(
                            {
                                "doc_id": doc_ids,
                                "start": start + offsets[:-1],
                                "ids": [wide[a:b] for a, b in zip(cuts, cuts[1:])],
                            }
                        )

    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, shards.count())).mapInPandas(
        read, "doc_id long, start long, ids binary"
    )
