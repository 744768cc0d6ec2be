"""Stages of the corpus pipeline on documents with null and reused ids."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_documents_with_null_and_reused_ids_stay(spark):
    texts = [" ".join(f"{letter}{i}{letter}" for i in range(40)) for letter in "abcdef"]
    rows = [*zip([None, None, 7, 7, 8, None], texts), (9, texts[4]), (8, texts[4]), (None, texts[2])]
    docs = spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = sorted(zip(texts, [None, None, 7, 7, 8, None]), key=lambda row: row[0])
    assert sorted(((r.text, r.doc_id) for r in kept.collect()), key=lambda row: row[0]) == expected
    mixed = corpus_pipeline.mix_sources(spark, kept, "").collect()
    assert len(mixed) == 9 and {r.text for r in mixed} == set(texts)


SCHEMA = """doc_id long, text string, source string, n_chars long, lang string, key string, digest string,
    copy int, email string, term int, row string, taken double"""
OWN = ("en", "k", "d", 3, "e", None, "r", 0.5)  # columns named like those of the operators
STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels alone: every sixth document is toxic."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i % 6 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def made_up(i):
    """Words of a made-up language, with a made-up insult and address in some texts."""
    words = [f"w{chr(97 + (i * k) % 26)}{chr(97 + (i + k * k) % 26)}la" for k in range(1, 40)]
    return " ".join(words + ["grobnik"] * (3 * (i % 6 == 0)) + [f"at a{i}@mail.example"] * (i % 5 == 1))


def test_stages_decide_and_leave_other_columns_alone(spark, tables):
    texts = {i: made_up(i) for i in range(300)} | {300: None, 301: "", 302: made_up(1)}
    rows = [(i, text, f"s{i % 2}", len(text or ""), *OWN) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    toxic, near, redacted, mixed = STAGES
    clean = toxic(spark, docs, tables)
    assert {r.doc_id for r in clean.collect()} == {i for i in texts if i % 6 or i >= 300}
    single = near(spark, clean, tables)
    kept = {r.doc_id for r in single.collect()}
    assert 302 not in kept and 1 in kept
    private = redacted(spark, single, tables).collect()
    assert {r.doc_id for r in private} == kept
    assert all("@" not in (r.text or "") for r in private)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in private)
    assert any("[EMAIL]" in (r.text or "") for r in private)
    taken = mixed(spark, spark.createDataFrame(private, docs.schema), tables)
    assert {r.doc_id for r in taken.collect()} <= kept
    for table in (clean, single, taken):
        assert table.schema.names == docs.schema.names
        assert {tuple(r)[4:] for r in table.collect()} == {OWN}


def test_stages_of_no_documents_give_none(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for stage in STAGES:
        result = stage(spark, docs, tables)
        assert result.schema.names == docs.schema.names and result.count() == 0
