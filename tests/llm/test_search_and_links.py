"""Vector searches and link-based filtering against brute force on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from reelstats.llm import ann, bit_index, url_filter, vectors
from reelstats.llm.graph import connected_components


@pytest.fixture(scope="module")
def made():
    random = np.random.default_rng(4)
    points = random.standard_normal((900, 24)) + 2 * random.standard_normal((6, 24))[np.arange(900) % 6]
    points[5] = points[4]  # a tie
    return points.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, made):
    odd = [(9001, None), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [float("inf")] * 24)]
    rows = [(i, point.tolist()) for i, point in enumerate(made)] + odd
    return spark.createDataFrame(
        [(i, v, "x", 0.5) for i, v in rows], "vec_id long, embedding array<float>, id string, score double"
    )


def expected(points, scores, query, k):
    order = np.lexsort((np.arange(len(points)), -scores))
    return [int(i) for i in order if i != query][:k]


def test_exact_search_finds_the_highest_scores(table, made, monkeypatch):
    monkeypatch.setattr(vectors, "ROWS", 200)
    monkeypatch.setattr(vectors, "QUERIES", 7)
    found = bit_index.exact_top_k(table, table.where("vec_id % 50 = 0"), k=5).collect()
    whole = np.floor(256 * made.astype(float)).astype(np.int64)
    assert len(found) == 18 * 5
    for row in found:
        scores = whole @ whole[row.query_id]
        assert row.vec_id == expected(made, scores, row.query_id, 5)[row.rank - 1]
        assert row.score == scores[row.vec_id]


def test_approximate_search_finds_nine_in_ten(table, made, monkeypatch):
    monkeypatch.setattr(ann, "SAMPLE", 300)
    found = ann.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20).collect()
    wide = made.astype(float)
    nearest = {q: set(expected(made, wide @ wide[q], q, 20)) for q in range(0, 900, 20)}
    assert len(found) == 45 * 20
    assert sum(r.vec_id in nearest[r.query_id] for r in found) >= 0.9 * len(found)
    assert all(abs(r.score - wide[r.vec_id] @ wide[r.query_id]) < 1e-9 for r in found)


@pytest.mark.parametrize("search", [bit_index.exact_top_k, ann.nearest_neighbours])
def test_small_tables_give_all_candidates(table, search):
    few = table.where("vec_id < 3 or vec_id > 9000")
    assert search(few, few, k=5).count() == 6
    assert search(few.limit(0), few.limit(0), k=5).count() == 0


def test_components_take_their_smallest_member(spark):
    edges = [(i + 1, i) for i in range(100, 140)] + [(7, 3), (3, 9), (5, 5), (None, 1), (9, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert found == {i: 100 for i in range(100, 141)} | {3: 3, 7: 3, 9: 3}


def test_rules_decide_and_links_judge_the_rest(spark):
    def link(host):
        return f'<a href="https://{host}/page">x</a>'

    pages = [
        (1, "https://Good.org/a?q#x", link("friend.net")),
        (2, "http://sub.bad.com/x/1", None),
        (3, "http://bad.com/y", ""),
        (4, "https://friend.net/", link("other.net")),
        (5, "https://fan.net/z", link("sub.bad.com")),
        (6, "https://other.net", None),
        (7, None, None),
        (8, "no url", "text"),
        (9, "https://notbad.com/x/", None),
    ]
    table = spark.createDataFrame(
        [(*page, "h") for page in pages], "page_id long, url string, html string, host string"
    )
    rules = [
        url_filter.Rule("good.org", "/", "allow"),
        url_filter.Rule("bad.com", "/", "allow"),
        url_filter.Rule("bad.com", "/x/", "block"),
    ]
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge(table, rules).collect()}
    assert found == {
        1: ("good.org", "/a", "good.org/", "allow"),
        2: ("sub.bad.com", "/x/1", "bad.com/x/", "block"),
        3: ("bad.com", "/y", "bad.com/", "allow"),
        4: ("friend.net", "/", None, "allow"),
        5: ("fan.net", "/z", None, "block"),
        6: ("other.net", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("notbad.com", "/x/", None, "allow"),
    }
    assert url_filter.judge(table.limit(0), rules).count() == 0


def test_distrust_reaches_the_far_end_of_a_chain(spark):
    pages = [(i, f"http://h{i}.org/", f'<a href="http://h{i + 1}.org/">x</a>') for i in range(40)]
    table = spark.createDataFrame(pages + [(40, "http://h40.org/", "")], "page_id long, url string, html string")
    found = url_filter.judge(table, [url_filter.Rule("h40.org", "/", "block")])
    assert {r.verdict for r in found.collect()} == {"block"}
