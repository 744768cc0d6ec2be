"""Operators on texts against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstats.llm import bpe, chunks, mixing, pii, repeats, simhash, token_files, toxicity
from reelstats.llm.elias_fano import EliasFano

SCHEMA = "doc_id long, text string, source string, id string, ids string, n int"
WORDS = "the river ran past grey stones while seven old boats waited under rain".split()


def rows(texts):
    """Documents with sources and with columns named like those operators use inside."""
    return [(i, text, f"s{i % 3}" if i % 7 else None, "x", "y", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(5)
    made = [" ".join(random.choice(WORDS, size)) for size in (0, 1, 2, 3, 40, 300, 3000)]
    odd = [None, "", " \n\t", "É<|endoftext|> 'll  漢字\x1c!", "a" * 2000, "ab " * 400]
    return [*made, *odd, made[5], made[5] + " end", made[4].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows(texts), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_agrees_with_the_tokenizers_library_and_decodes_back(docs, no_docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    back = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert len(back) == len(texts)
    for row in back:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.text == (texts[row.doc_id] or "")
    assert bpe.encode_documents(no_docs, path).count() == 0


def test_bpe_holds_the_ids_of_few_long_texts_at_once():
    path = tokenizer_file("byte_bpe_50k.json")
    long = "stone " * (chunks.BATCH_CHARS // 6)
    rows = pa.RecordBatch.from_pydict({"id": range(5), "text": [long, "", long, "boat", long]})
    parts = list(bpe.encode_rows(iter([rows]), path))
    assert [part["id"].to_pylist() for part in parts] == [[0], [1, 2], [3, 4]]
    ids = [row["ids"] for part in parts for row in part.to_pylist()]
    assert ids[0] == ids[2] == ids[4]
    assert [bpe.decoder(path).decode(i) for i in ids[:4]] == [long, "", long, "boat"]


def test_packed_ids_are_cut_into_batches_with_nulls_among_them():
    assert list(chunks.in_batches([b"ab", None, b"cd", b"e"], 2)) == [[b"ab"], [None, b"cd"], [b"e"]]


def test_token_files_give_back_ids_in_document_order(spark, docs, no_docs, texts, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    token_files.write_tokens(docs, path, str(tmp_path / "some"), end_id=2)
    start = 0
    for row in token_files.read_tokens(spark, str(tmp_path / "some")).orderBy("doc_id").collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, expected)
        start += len(expected)
    token_files.write_tokens(no_docs, path, str(tmp_path / "none"), end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_words_of_odd_texts_encode_as_in_the_library():
    random = np.random.default_rng(6)
    parts = ["a", "B", "é", "É", "ß", "'s", "'T", " ", "\t", "\x1c", "\xa0", "1", "²", "½", "|", "_", ".", "İ"]
    parts += ["İ.", "e\u0301", "ª", "×", "漢", "<|endoftext|>", "<|", "the", "\x00", "ſ"]
    odd = ["".join(random.choice(parts[:few], 8)) for few in (17, 17, len(parts)) for _ in range(2000)]
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    words = token_files.WordTokenizer(path)
    for text, ids in zip(odd, words.encode_all(odd), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, words.dtype).tolist() == expected, text


@pytest.mark.parametrize("numbers", [[], [0], [0, 0, 5, 5, 2**40], list(range(0, 9000, 3))])
def test_elias_fano_gives_back_each_number(numbers):
    coded = EliasFano.from_bytes(EliasFano.of(numbers).to_bytes())
    assert coded.to_numpy().tolist() == numbers
    assert [coded[i] for i in range(len(coded))] == numbers


def test_near_duplicates_are_the_components_of_all_near_pairs(docs, no_docs, texts, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 2)  # so that even small groups are split
    found = simhash.near_duplicates(docs, words=3, distance=3).collect()
    assert len(found) == len(texts)
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found}
    smallest = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    smallest[a] = min(smallest[a], smallest[b])
    assert {r.doc_id: r.component_id for r in found} == smallest
    assert prints[7] == prints[8] == 0
    assert simhash.near_duplicates(no_docs).count() == 0


def test_bit_planes_link_what_pairwise_distances_link():
    random = np.random.default_rng(1)
    base = random.integers(0, 2**63, 20, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(1 << int(b)) for b in random.integers(0, 60, 9)]))
    linked = simhash.spanning_links(prints, 3)
    assert all(int(prints[a] ^ prints[b]).bit_count() <= 3 for a, b in linked)
    assert len(prints) - len(linked) == 20


def test_repeated_strings_go_and_all_else_stays(spark, no_docs, texts):
    random = np.random.default_rng(2)
    letters = ["".join(random.choice(list("abcdé "), 900)) for _ in range(3)]
    made = [*texts, letters[0], letters[1][:300] + letters[0][100:350] + letters[2], letters[1][50:249]]
    found = repeats.remove_repeats(spark.createDataFrame(rows(made), SCHEMA), length=200).collect()
    data = [(text or "").encode() for text in made]
    starts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    assert len(found) == len(made)
    for row in found:
        text = data[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, out in zip(text, gone) if not out)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), spans)
        assert bytes(row.kept) == kept
    assert repeats.remove_repeats(no_docs).count() == 0


def test_hot_repeats_are_found_suffix_by_suffix(docs, monkeypatch):
    plain = sorted(map(tuple, repeats.remove_repeats(docs).drop("kept").collect()))
    monkeypatch.setattr(repeats, "MANY", 0)
    assert sorted(map(tuple, repeats.remove_repeats(docs).drop("kept").collect())) == plain


def test_personal_data_and_the_terms_that_reveal_it(spark, no_docs):
    # All names, addresses and numbers are made up for this test.
    secret = [f"{w} {w[::-1]}x Zorblatt writes from zed@mail.example to {w}" for w in WORDS[:9]]
    plain = [f"nothing to see {w} here" for w in WORDS] * 40
    first = "é +1 (555) 123-4567, 4111 1111 1111 1111, 4111 1111 1111 1112, 10.0.0.255 10.0.0.256"
    made = [first, None, "", *secret, "only ZORBLATT here", *plain]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(made)], "doc_id long, text string")
    found = pii.find_personal_data(table)
    listed = dict(found.select("doc_id", pii.listing((*pii.KINDS, pii.TERM))).collect())
    assert listed[0] == "ip:63:73,card:21:40,phone:2:19"
    assert listed[1] == listed[2] == "" and len(listed) == len(made)
    assert listed[12] == "term:5:13"
    clean = dict(found.select("doc_id", pii.redacted(F.col("text"))).collect())
    assert clean[12] == "only [TERM] here" and clean[13] == made[13]
    assert clean[3] == f"{WORDS[0]} {WORDS[0][::-1]}x [TERM] [TERM] [TERM] [EMAIL] to {WORDS[0]}"
    assert pii.find_personal_data(no_docs.select("doc_id", "text")).count() == 0


def test_names_at_the_ends_of_a_text_are_terms_too(spark):
    # All names and addresses are made up for this test.
    made = [f"Zorblatt: zed@mail.example {w} Quibbin" for w in WORDS[:9]] + ["so zorblatt and quibbin"]
    made += [f"nothing to see {w} here" for w in WORDS] * 40
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    listed = dict(pii.find_personal_data(table).select("doc_id", pii.listing((pii.TERM,))).collect())
    assert listed[9] == "term:3:11,term:16:23"


def test_terms_are_counted_over_whole_documents(spark):
    # All names and numbers are made up: a name and a user name far from the number they go with.
    far = " and so on" * 40
    made = [f"Li zork77{far} {w} call +1 555 123 4567 {w[::-1]}{far}" for w in WORDS[:9]]
    made += [made[0].replace("Li", "copied") + str(i) for i in range(5)]  # near copies prove nothing
    made += ["li or zork77 or copied"] + [f"nothing to see {w} here and so on" for w in WORDS] * 40
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    listed = dict(pii.find_personal_data(table).select("doc_id", pii.listing((pii.TERM,))).collect())
    assert listed[14] == "term:0:2,term:6:12"


def test_few_words_are_shuffled_to_find_terms(spark):
    made = [(i, f"Zorblatt {w} {i}th here") for i, w in enumerate(WORDS)]  # a made-up name
    table = spark.createDataFrame(made, "id long, text string")
    terms = spark.createDataFrame([("zorblatt",), ("boats",)], "term string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many terms
    try:
        likely = pii.likely_terms(table, terms, "id")
        assert "SortMergeJoin" not in likely._jdf.queryExecution().executedPlan().toString()
        found = {tuple(r) for r in likely.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {(i, "zorblatt") for i in range(len(WORDS))} | {(WORDS.index("boats"), "boats")}


def test_mix_goes_on_past_a_document_that_is_too_long(spark):
    made = [(i, "word " * (5000 if i == 0 else 10)) for i in range(1001)]
    table = spark.createDataFrame(made, "doc_id long, text string").withColumn("source", F.lit("a"))
    for seed in range(3):
        found = mixing.mix(table, [1.0], 0.3, seed=seed).collect()
        assert sum(r.taken for r in found) == 4500


def test_mix_meets_targets_with_whole_copies(docs, no_docs, texts):
    found = mixing.mix(docs, [5.0, 2.0, 1.0], 1.5).collect()
    assert len(found) == len(texts)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    assert {r.doc_id: r.size for r in found} == {i: len((t or "").split()) for i, t in enumerate(texts)} | {
        10: len("É<|endoftext|> 'll  漢字\x1c!".encode().split())
    }
    assert sorted(found) == sorted(mixing.mix(docs, [5.0, 2.0, 1.0], 1.5).collect())
    assert mixing.mix(no_docs, [1.0], 1.5).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10), (None, 100), ("b", 100)], "source string, size long")
    found = mixing.source_targets(sources, [5.0, 2.0, 1.0], 1.5, 2)
    targets = {row.source: row.target for row in found.collect()}
    assert targets == {"a": 20, "b": pytest.approx(590 / 3), None: pytest.approx(295 / 3)}


def test_overlapping_sources_are_routed_past_each_other():
    members = {"ab": ["a", "b"], "a": ["a"], "b": ["b"]}
    given = Counter()
    flow = mixing.route({"ab": 10, "a": 10, "b": 2}, members, {"a": 15, "b": 8}, repeats=2)
    for (pattern, _), amount in flow.items():
        given[pattern] += amount
    assert sum(given.values()) == 22 + 1 and given["a"] >= 10 and given["ab"] >= 10


@pytest.mark.parametrize("at_once", [50_000, 45])
def test_combinations_dealt_to_several_tasks_fill_the_quotas(spark, monkeypatch, at_once):
    # Each of 427 combinations has a source of seven and one of 61.
    made = [(f"{s}-{t}", 1000, f"{kind}{n}", room) for s in range(7) for t in range(61)
            for kind, n, room in (("s", s, 20_000), ("t", t, 3000))]
    links = spark.createDataFrame(made, "pattern string, words long, source string, room long")
    monkeypatch.setattr(mixing, "PATTERNS_AT_ONCE", at_once)
    given = [row.given for row in mixing.routed(links, repeats=2).collect()]
    wanted = 7 * 20_000 + 61 * 3000
    assert max(given) <= 2000 and 0.998 * wanted <= sum(given) <= wanted


def test_documents_with_many_sources_each_are_mixed(spark):
    made = [(i, "word " * 20, [f"s{i % 7}", f"t{i % 61}"] if i else None) for i in range(3000)]
    table = spark.createDataFrame(made, "doc_id long, text string, sources array<string>")
    found = mixing.mix(table, [5.0, 2.0, 1.0], 0.4, sources="sources").collect()
    assert len(found) == 3000 and all(r.taken in (0, 20, 40) for r in found)
    assert [r.taken for r in found if r.doc_id == 0] == [0]  # it has no source


def test_toxicity_is_learnt_from_labels_that_are_not_held_out(spark, no_docs):
    random = np.random.default_rng(3)
    made, labels = [], []
    for i in range(600):
        words = list(random.choice(WORDS, 30))
        if i % 6 == 0:  # a made-up insult stands for toxic language
            words[3:6] = ["grobnik"] * 3
        made.append((i, " ".join(words)))
        labels.append((i, int(i % 6 == 0)))
    made += [(600, None), (601, "")]
    table = spark.createDataFrame(made, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.toxicity(table, known).collect()}
    assert len(scores) == 602 and scores[600].score == scores[601].score == 0
    assert all((scores[i].score >= 0.5) == bool(toxic) for i, toxic in labels)
    assert 80 < sum(r.held_out for r in scores.values()) < 160
    unlabelled = toxicity.toxicity(table, known.limit(0)).collect()
    assert all(r.score == 0 for r in unlabelled)
    assert toxicity.toxicity(no_docs, known).count() == 0


def test_letters_of_other_words_do_not_hide_a_toxic_word(spark):
    # Made-up words: "grobnik" stands for an insult, and in a table of 2,048 x 128 hashed
    # contexts the letters of the others would share its counts.
    others = "gable ewdwpr wyfgro bwxrob jtrobn plebni cmrnik oqlik".split()
    made = [(i, " ".join([*WORDS, *(others * 5 if i % 6 else ["grobnik"])]), int(i % 6 == 0)) for i in range(300)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(table.drop("toxic"), table.drop("text")).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in made)
