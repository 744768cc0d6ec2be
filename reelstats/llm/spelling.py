"""Spelling variants: words one edit apart, grouped under their more frequent forms.

Two words that differ by one inserted, deleted or replaced letter agree on all but a few
letters in one place.  Words are therefore dealt out by what stands around each stretch of
STRETCH letters, and only the stretches are compared.  Those of a group form a sorted list.
For each word the list is scanned with a matrix of edits that is three cells wide: rows of
letters shared with the entry before are used again, and a range of entries is skipped as
soon as the letters that they share are more than one edit away.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.stored import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
STRETCH = 2  # letters left open in a group, which bounds how many words it can hold
FAR = 2  # any number of edits above one
HELD = 500_000  # distinct words that a task counts before it passes them on


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode().translate(LOWER).decode()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it occurs, of all runs of Latin letters with A-Z lower-cased."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": list(counts), "n": list(counts.values())})

        for frame in frames:
            for text in frame["text"]:
                counts.update(LETTERS.findall(lower_ascii(text)))
                if len(counts) >= HELD:
                    yield counted()
                    counts.clear()
        if counts:  # Arrow takes no string column without rows
            yield counted()

    found = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return found.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_away(entries: list[str], place: int) -> Iterator[int]:
    """Positions after ``place`` of the sorted, distinct entries one edit from the entry there."""
    word = entries[place]
    size = len(word)
    # After i letters of an entry: edits from the first i-1, i and i+1 letters of the word.
    rows = [(FAR, 0, 1 if size else FAR)]
    at, before = place + 1, ""
    while at < len(entries):
        entry = entries[at]
        shared = 0
        while shared < min(len(before), len(entry), len(rows) - 1) and before[shared] == entry[shared]:
            shared += 1
        del rows[shared + 1 :]
        before = entry
        for i in range(shared, len(entry)):
            letter = entry[i]
            less, same, more = rows[-1]
            low = min(less + (letter != word[i - 1]), same + 1) if 0 < i <= size else same + 1
            mid = min(same + (letter != word[i]), more + 1, low + 1) if i < size else FAR
            high = min(more + (letter != word[i + 1]), mid + 1) if i + 1 < size else FAR
            if low > 1 and mid > 1 and high > 1:
                at = bisect_left(entries, entry[: i + 1] + "\U0010ffff", at + 1)
                break
            rows.append((low, mid, high))
        else:
            if abs(size - len(entry)) <= 1 and rows[-1][size - len(entry) + 1] == 1:
                yield at
            at += 1


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` one edit apart, both ways round.

    A pair is found once: at the stretch that holds the first letter that differs.
    """
    stretches = F.expr(
        f"""flatten(transform(
                filter(array(length(word), length(word) - 1), m -> m >= {shortest}),
                m -> transform(sequence(0, (m - 1) div {STRETCH}), j -> struct(
                    m, j * {STRETCH} as start, m - least(m, (j + 1) * {STRETCH}) as after))))"""
    )
    groups = (
        words.select("word", "n", F.explode(stretches).alias("at"))
        .selectExpr(
            "at.m",
            "at.start",
            "substring(word, 1, at.start) as head",
            "substring(word, length(word) - at.after + 1) as tail",
            "substring(word, at.start + 1, length(word) - at.after - at.start) as open",
            "n",
        )
        .groupBy("m", "start", "head", "tail")
        .agg(F.sort_array(F.collect_list(F.struct("open", "n"))).alias("entries"))
        .where("size(entries) > 1")
        .selectExpr("m", "head", "tail", "entries.open", "entries.n")
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for m, head, tail, entries, n in frame.itertuples(index=False):
                entries = list(entries)
                width = m - len(head) - len(tail)
                for i, entry in enumerate(entries):
                    for j in one_edit_away(entries, i):
                        other = entries[j]
                        if len(entry) > width and len(other) > width:
                            continue  # both are longer: they meet in groups of their own length
                        if tail and len(entry) != len(other) and entry[:width] == other[:width]:
                            continue  # they first differ in the next stretch
                        a, b = f"{head}{entry}{tail}", f"{head}{other}{tail}"
                        found += [(a, b, n[j]), (b, a, n[i])]
            if found:
                yield pd.DataFrame(found, columns=["word", "near", "near_n"])

    return groups.mapInPandas(compare, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its forms, for each row of ``word`` and ``form``.

    Each round doubles the way that is followed.  Forms are at least twice as frequent as
    their words, so ways are short.
    """
    current = forms.select("word", F.col("form").alias("root"))
    while True:
        current = stored(current, "spelling-roots")
        further = current.toDF("root", "next")
        if current.join(further, "root", "left_semi").isEmpty():
            return current
        current = current.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")
        )


def spelling_variants(
    docs: DataFrame, text_col: str = "text", shortest: int = 5, fewest: int = 3, ratio: int = 2
) -> DataFrame:
    """The words of all texts with the more frequent form that each may be a variant of.

    Words are runs of Latin letters, A-Z lower-cased, of at least ``shortest`` letters that occur
    ``fewest`` times.  Returns ``word``; ``form``, the most frequent word one edit away (ties: the
    first in code point order) if it occurs ``ratio`` times as often, else null; ``root``, the last
    form that forms lead to, the word itself without any; its count ``n``; the number ``n_near`` of
    words one edit away; and ``form_n``, the count of the form.

    Null and empty texts have no words, repeated rows count each time, and columns other than
    ``text_col`` play no part.  No words give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in circles")
    counts = word_counts(docs, text_col).where(f"length(word) >= {shortest} and n >= {fewest}")
    words = stored(counts, "spelling-words")
    best = (
        near_words(words, shortest)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
        .selectExpr("word", "n_near", "best.near as form", "-best.col1 as form_n")
    )
    is_form = F.col("form_n") >= ratio * F.col("n")
    known = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("form")).alias("form"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    return known.join(roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
