"""Encoding texts chunk by chunk, with a bounded memory of chunks already encoded."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

# The characters that tokenizers treat as white space, as a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
WORD = re.compile(f"[^{WHITE_SPACE}]+")
CACHE_ENTRIES = 400_000  # chunks a worker remembers before it starts afresh
BATCH_CHARS = 3_000_000  # characters whose new chunks are encoded together


def in_batches[T: str | bytes | None](
    texts: Iterable[T], limit: int = BATCH_CHARS
) -> Iterator[list[T]]:
    """Consecutive texts or packed ids in lists of about ``limit`` characters or bytes."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text or "")
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class CachedEncoder:
    """Cuts texts into chunks that encode independently and joins the chunks' packed ids.

    Subclasses say how texts are cut (``chunk`` or ``cut``) and encode new chunks (``learn``).
    """

    chunk = SPACED_WORD
    remembered = CACHE_ENTRIES

    def __init__(self) -> None:
        self.cache: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        """The chunks of a text, in order."""
        return self.chunk.findall(text)

    def learn(self, chunks: set[str]) -> None:
        """Put the packed ids of each chunk into the cache."""
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        chunks = [self.cut(text) for text in texts]
        distinct = set().union(*chunks)
        new = distinct.difference(self.cache)
        if new and len(self.cache) + len(new) > self.remembered:
            self.cache.clear()
            new = distinct
        if new:
            self.learn(new)
        return [b"".join(map(self.cache.__getitem__, found)) for found in chunks]

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """The packed ids of any number of texts, encoded in batches of bounded size."""
        return [ids for batch in in_batches(texts) for ids in self.encode(batch)]
