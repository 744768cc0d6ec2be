"""How filters interact: what each removes, alone and after others, for every order of them.

Documents stream through as available-now micro-batches.  State keyed by text remembers the
smallest id that has it.  When a smaller one arrives, what was counted for the document before
is taken back, and it is counted again as a copy.  Counters hold, for each part of the corpus,
how many documents fail which set of filters; every order of the filters follows from them.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelstats.llm.stored import stored
from reelstats.session import run_dir

FILTERS = "ABCDE"  # short, repetitive, shouting, marked up, copied
COPIED = 1 << FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
NO_ID = (1 << 63) - 1  # documents without an id come after all others
BATCHES = 4  # micro-batches that the files are processed in
TEXTS = 1000  # about as many share one entry of the state store, which keeps calls few

COUNTED = "part string, failed int, good boolean, toxic boolean"
DOCUMENT = f"bucket long, text_key string, id long, {COUNTED}, copies long"


def failures(text: str) -> int:
    """The filters that a text fails by itself, as a set of bits."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * capitals > 10 * len(text)) << 2
        | (len(data.translate(None, MARKS)) < len(data)) << 3
    )


def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's failures in place of the text."""
    for frame in frames:
        frame["failed"] = [failures(text) for text in frame.pop("text")]
        yield frame


def gather_copies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each text in a batch of rows the first document, and its other ones as counted copies.

    So a text that very many documents share reaches its state as a few rows.
    """
    columns = ["part", "good", "toxic"]
    for frame in frames:
        frame = frame.sort_values(["text_key", "id", *columns], ignore_index=True)
        copy = frame.duplicated("text_key")
        yield frame[~copy].assign(copies=0)  # columns are matched by name
        if copy.any():
            keys = ["bucket", "text_key", *columns, "failed"]
            grouped = frame[copy].groupby(keys, as_index=False).agg(copies=("id", "size"))
            yield grouped.assign(id=NO_ID)


def keep_firsts(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Changes to the counters as documents arrive; the state has the first one of each text."""
    firsts = json.loads(state.get[0]) if state.exists else {}
    changes: Counter[tuple] = Counter()
    for frame in frames:
        for _, text, doc_id, part, failed, good, toxic, copies in frame.itertuples(index=False):
            document = [doc_id, part, good, toxic]
            first = firsts.get(text)
            if not copies and (first is None or document < first):
                if first is not None:
                    changes[(first[1], failed, *first[2:])] -= 1
                    changes[(first[1], failed | COPIED, *first[2:])] += 1
                firsts[text] = document
                changes[part, failed, good, toxic] += 1
            else:
                changes[part, failed | COPIED, good, toxic] += max(1, copies)
    state.update((json.dumps(firsts),))
    rows = [(*counted, n) for counted, n in changes.items() if n]
    yield pd.DataFrame(rows, columns=["part", "failed", "good", "toxic", "change"])


def count_failures(
    spark: SparkSession, documents: str, labels: DataFrame, batches: int = BATCHES
) -> DataFrame:
    """``n`` documents for each part, set of failed filters, and labels.

    ``documents`` is the path of a Parquet table.  Each micro-batch writes its changes to a folder
    of its own, which a repeated attempt replaces, so none counts twice.
    """
    folder = run_dir(spark, "filter-audit")
    table = spark.read.parquet(documents)
    known = stored(
        labels.where("doc_id is not null")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic")),
        "filter-audit-labels",
    )
    name = documents.rstrip("/")
    arriving = (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", max(1, ceil(len(table.inputFiles()) / batches)))
        .parquet(f"{name[:-1]}[{name[-1]}]")  # as a pattern, a path may name a single file
    )
    judged = arriving.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"),
    ).mapInPandas(judge, "id long, part string, text_key string, failed int")
    changes = (
        judged.join(known, "id", "left")
        .select(
            F.pmod(F.xxhash64("text_key"), F.lit(table.count() // TEXTS + 1)).alias("bucket"),
            "text_key",
            "id",
            "part",
            "failed",
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
        .mapInPandas(gather_copies, DOCUMENT)
        .groupBy("bucket")
        .applyInPandasWithState(
            keep_firsts,
            f"{COUNTED}, change long",
            "firsts string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    counted = ["part", "failed", "good", "toxic"]

    def add(batch: DataFrame, number: int) -> None:
        sums = batch.groupBy(*counted).agg(F.sum("change").alias("change"))
        sums.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    query = (
        changes.writeStream.outputMode("append")
        .foreachBatch(add)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = spark.read.schema(f"{COUNTED}, change long").parquet(f"{folder}/changes/*")
    return written.groupBy(*counted).agg(F.sum("change").alias("n")).where("n > 0")


ORDERS = [
    ("".join(order), step + 1, 1 << FILTERS.index(name), sum(1 << FILTERS.index(n) for n in order[:step]))
    for order in permutations(FILTERS)
    for step, name in enumerate(order)
]
STEPS = """part string, filter_order string, step int, kept long, removed long, redundant long,
    unique_fails long, good_lost long, toxic_lost long, shapley long"""


def every_order(counts: pd.DataFrame) -> pd.DataFrame:
    """What each filter does at each step of every order, from the counts of one part."""
    failed, n = counts["failed"].to_numpy(), counts["n"].to_numpy()
    good, toxic = n * counts["good"].to_numpy(), n * counts["toxic"].to_numpy()
    rows = []
    shapley: Counter[int] = Counter()
    for order, step, own, earlier in ORDERS:
        there, fails = failed & earlier == 0, failed & own != 0
        removed = there & fails
        shapley[own] += n[removed].sum()
        kept, redundant, alone = there & ~fails, ~there & fails, failed == own
        counted = [n[kept], n[removed], n[redundant], n[alone], good[removed], toxic[removed]]
        rows.append((counts["part"].iat[0], order, step, *(c.sum() for c in counted)))
    shares = [shapley[own] for _, _, own, _ in ORDERS]
    names = [column.split()[0] for column in STEPS.split(",")]
    return pd.DataFrame(rows, columns=names[:-1]).assign(shapley=shares)


def audit_filters(
    spark: SparkSession, documents: str, labels: DataFrame, batches: int = BATCHES
) -> DataFrame:
    """What five filters remove from each part of a corpus, for every order of them.

    A document fails filter A with fewer than 100 words, B if fewer than 80% of its words are
    distinct, C if more than 10% of its characters are capitals A-Z, D if it has one of the marks
    ``#$%&*|``, and E if a document with a smaller id has the same text.

    Returns a row for each ``part`` (a value of ``lang``; null: empty), ``filter_order`` and ``step``,
    with the documents ``kept`` after the step, ``removed`` in it, ``redundant`` (failing, but removed
    before), ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost`` (removed,
    and labelled so), and ``shapley``: all that the filter removes, summed over the orders.

    Null texts are empty.  Documents without an id come last; of rows that repeat an id and a text
    one counts as the first.  Columns other than ``doc_id``, ``lang`` and ``text`` play no part, a
    label that is restated counts if it is 1 once, and an empty table gives no rows.
    """
    # A part has at most a row for each set of filters and labels: 128.
    counts = count_failures(spark, documents, labels, batches)
    return counts.groupBy("part").applyInPandas(every_order, STEPS)
