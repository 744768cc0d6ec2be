"""A training corpus from raw documents: clean, deduplicate, redact, mix, encode.

    run(spark, tables_dir)

applies STAGES to the ``documents`` table in ``tables_dir``.  What a stage returns is written
as Parquet to a new folder that the cluster shares and read again by the next one, so each
stage works on all that the one before has kept.  Columns that the stages do not use stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import bpe, jobs, mixing, pii, simhash, toxicity
from reelstats.llm.stored import stored


def packed(docs: DataFrame) -> DataFrame:
    """Each document as one ``row``, so that no column of its own meets those that a stage adds.

    ``key`` tells rows apart by id and text, as ids may be null or reused; null ids come last.
    """
    digest = F.xxhash64("text").alias("digest")
    return docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", digest).alias("key"),
        "doc_id",
        "text",
        "source",
        digest,
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not called toxic by a model learnt from the labelled ones."""
    rows = packed(docs)
    scores = toxicity.toxicity(rows, jobs.table(spark, tables_dir, "labels"), keep=["digest"])
    toxic = scores.where("score >= 0.5").toDF("toxic_id", "held_out", "score", "toxic_digest")
    same = F.col("doc_id").eqNullSafe(F.col("toxic_id")) & (F.col("digest") == F.col("toxic_digest"))
    return rows.join(toxic.distinct(), same, "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Documents without an id, or with one that others have too, stay unless their texts are near.
    """
    rows = packed(docs)
    groups = simhash.near_duplicates(rows, words=3, distance=3, id_col="key")
    others = groups.where("not key <=> component_id").select(F.col("key").alias("other"))
    kept = rows.dropDuplicates(["key"])
    return kept.join(others, F.col("key").eqNullSafe(F.col("other")), "left_anti").select("row.*")


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    found = pii.find_personal_data(packed(docs), id_col="key", keep=["row", "text"])
    clean = found.select(
        "row", F.when(F.col("text").isNotNull(), pii.redacted(F.col("text"))).alias("clean")
    )
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("clean").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    rows = packed(docs)
    taken = mixing.mix(rows, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, id_col="key").where("taken > 0")
    copies = taken.select(
        F.col("key").alias("taken_key"), (F.col("taken") / F.col("size")).cast("int").alias("copies")
    ).distinct()
    return (
        rows.join(copies, F.col("key").eqNullSafe(F.col("taken_key")))
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and packed token ``ids`` of every document of the mix."""
    return bpe.encode_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the whole corpus after all stages."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
