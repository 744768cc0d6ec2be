"""The filter audit, later passages and spelling variants against brute force on made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from reelstats.llm import filter_audit, passages, spelling

SCHEMA = "doc_id long, text string, lang string, id string, first int, failed int, word string"


def frame(spark, rows):
    """Documents with columns named like those that the operators use inside."""
    return spark.createDataFrame([(*row, "x", 7, None, "y") for row in rows], SCHEMA)


def audited(rows, labels):
    """What audit_filters returns, from the definition of each column."""
    smallest = {}
    for doc_id, text, _ in rows:
        smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    failing = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": smallest[text] < doc_id,
        }
        failing.append((lang or "", {f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    found, shapley = {}, Counter()
    for part in {f[0] for f in failing}:
        for order in permutations("ABCDE"):
            left = [f for f in failing if f[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                found[part, "".join(order), step] = (
                    len(left),
                    len(removed),
                    sum(name in f[1] for f in gone),
                    sum(f[1] == {name} for f in [*left, *removed, *gone]),
                    sum(f[2] == 1 for f in removed),
                    sum(f[3] == 1 for f in removed),
                )
                gone += removed
                shapley[part, name] += len(removed)
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


@pytest.mark.parametrize("batches", [1, 5])
def test_filter_audit_takes_back_documents_when_smaller_ids_arrive(spark, tmp_path, batches):
    random = np.random.default_rng(2)
    texts = [None, "", "Aa B#", "WORD " * 120, " ".join(map(str, range(150))), "a b $ " * 60]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (99, 100, 130)]
    ids = random.permutation(60).tolist()
    rows = [(i, texts[random.integers(len(texts))], [None, "en", "de"][i % 3]) for i in ids]
    path = str(tmp_path / "documents.parquet")
    for start in range(0, 60, 12):  # a file at a time, so that small ids arrive in any order
        frame(spark, rows[start : start + 12]).coalesce(1).write.mode("append").parquet(path)
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 60, 2)}
    known = spark.createDataFrame(
        [(i, *label) for i, label in labels.items()], "doc_id long, quality int, toxic int"
    )
    result = filter_audit.audit_filters(spark, path, known, batches).collect()
    assert len(result) == 3 * 600
    assert {tuple(row) for row in result} == audited(rows, labels)


def test_filter_audit_with_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    known = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = str(tmp_path / "odd.parquet")
    frame(spark, [(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (None, "b", None)]).write.parquet(path)
    rows = filter_audit.audit_filters(spark, path, known).where("filter_order = 'EABCD' and step = 1")
    assert {(r.part, r.kept, r.removed) for r in rows.collect()} == {("en", 1, 2), ("", 1, 0)}
    path = str(tmp_path / "none.parquet")
    frame(spark, []).write.parquet(path)
    assert filter_audit.audit_filters(spark, path, known).count() == 0


def without_later(rows, length):
    """Each document's words without those of passages that start earlier, window by window."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        words = text.split()
        gone = set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            if window in seen:
                gone.update(range(start, start + length))
            seen.add(window)
        kept[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return kept


@pytest.mark.parametrize("at_once", [1 << 20, 50])
def test_passages_that_stand_earlier_are_cut_out(spark, monkeypatch, at_once):
    monkeypatch.setattr(passages, "AT_ONCE", at_once)
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(["a", "b"], random.integers(0, 150))) for _ in range(40)]
    texts += ["x " * 400, "x y " * 200, "x y z\n" * 90, "", " \t", "é ü " * 15, "A a " * 15, "a A " * 15]
    shared = " ".join(f"s{i}" for i in range(60))
    texts += [f"{i} {shared} {i}" for i in range(30)] + [shared, shared]
    rows = list(zip(random.permutation(len(texts)).tolist(), texts))
    docs = frame(spark, [(*row, "en") for row in rows] + [(999, None, "en"), (None, shared, "en")])
    result = passages.remove_later_passages(docs.repartition(3), length=20).collect()
    expected = without_later([*rows, (999, "")], 20)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in result} == expected
    assert len(result) == len(expected)


def test_later_passages_of_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = frame(spark, [(1, text, "en"), (1, text, "en"), (2, text, "en")])
    result = passages.remove_later_passages(rows, length=20).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in result) == [(1, 0, 0), (1, 0, 0), (2, 30, 1)]
    assert passages.remove_later_passages(rows.where("doc_id = 5")).count() == 0


def edits(a, b):
    """The edit distance of two words, from the whole matrix."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_spelling_variants_agree_with_all_pairs(spark):
    random = np.random.default_rng(4)
    made = ["".join(random.choice(list("abé"), random.integers(4, 9))) for _ in range(250)]
    words = [w for w in made for _ in range(int(random.geometric(0.1)))]
    words += ["xyzzyx"] * 12 + ["xyzzzx"] * 6 + ["xzzzzx"] * 3  # each is a form of the next
    random.shuffle(words)
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "42 -- !", "GRÜßer, GRÜßer; grÜßer"]
    found = spelling.spelling_variants(frame(spark, [(i, t, "en") for i, t in enumerate(texts)])).collect()

    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3} | {"grÜßer": 3}
    near = {w: [v for v in counts if edits(w, v) == 1] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert root("xzzzzx") == "xyzzyx"


def test_spelling_variants_of_no_words(spark):
    assert spelling.spelling_variants(frame(spark, [])).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(frame(spark, []), ratio=1)
