"""One job per corpus operator: ``job(spark, tables_dir)`` reads the tables it needs from a
folder and returns the operator's result, with digests in place of long values.

Tokenizer files are read from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    ann,
    bit_index,
    bpe,
    filter_audit,
    mixing,
    passages,
    pii,
    repeats,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from reelstats.session import run_dir

END_OF_DOCUMENT = 2  # the token id that closes each document in token files
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]  # of sources in order, in turn
MIX_SHARE = 1.5  # words of the mix for each word of the documents
URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), words=3, distance=3)
    print_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.withColumn("fingerprint", print_hex)


def exact_top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-scoring vectors for every 50th vector, exactly."""
    vectors = table(spark, tables_dir, "embeddings")
    return bit_index.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every 20th vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return ann.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    scored = toxicity.toxicity(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    return repeats.remove_repeats(table(spark, tables_dir, "documents"), length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def later_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages seen earlier, and a digest of the others."""
    return passages.remove_later_passages(table(spark, tables_dir, "documents"), length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each language, for every order of them."""
    labels = table(spark, tables_dir, "labels")
    return filter_audit.audit_filters(spark, f"{tables_dir}/documents.parquet", labels)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, and how many of each kind there are."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(pii.listing(pii.KINDS), 256).alias("base_sha256"),
        pii.listing((*pii.KINDS, pii.TERM)).alias("spans"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    documents = table(spark, tables_dir, "documents")
    return mixing.mix(documents, SOURCE_WEIGHTS, MIX_SHARE).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page is allowed, by the longest rule or by links between hosts."""
    return url_filter.judge(table(spark, tables_dir, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode it, and digest both."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_documents(table(spark, tables_dir, "documents"), path)
    return bpe.decode_documents(encoded, path).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files and report what the files hold."""
    folder = run_dir(spark, "tokens")
    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_tokens(table(spark, tables_dir, "documents"), path, folder, END_OF_DOCUMENT)
    return token_files.read_tokens(spark, folder).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
