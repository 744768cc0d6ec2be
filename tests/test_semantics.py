"""Analyses on small hand-built tables, one per semantic rule, plus plan and property checks."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats import jobs
from reelstats.functions.text import format_average
from reelstats.functions.time import rating_year
from reelstats.plans import analyses
from reelstats.plans.sql import available
from reelstats.sources.tables import MOVIES_SCHEMA, OCCUPATIONS_SCHEMA, RATINGS_SCHEMA, USERS_SCHEMA

LOADED = datetime(2024, 1, 1, tzinfo=timezone.utc)


def ratings_df(spark, rows):
    """Ratings from (user, movie, rating, ts) tuples."""
    full = [(u, m, r, ts, "f1", LOADED) for u, m, r, ts in rows]
    return spark.createDataFrame(full, RATINGS_SCHEMA)


def test_threshold_limits_only_the_top_movie(spark):
    ratings = ratings_df(spark, [(1, 1, 5.0, "0")] * 4 + [(1, 2, 3.0, "0")] * 5)
    movies = spark.createDataFrame([(1, "A", "x"), (2, "B", "x")], MOVIES_SCHEMA)
    assert analyses.movie_rating_stats(ratings, movies).count() == 2
    assert analyses.top_rated_movie(ratings, movies).first()["movie_id"] == 2
    assert analyses.top_rated_movie(ratings, movies, min_ratings=6).count() == 0


def test_top_movie_ties_go_to_the_smallest_id(spark):
    ratings = ratings_df(spark, [(1, 10, 4.0, "0")] * 5 + [(1, 9, 4.0, "0")] * 5)
    movies = spark.createDataFrame([(10, "Ten", "x"), (9, "Nine", "x")], MOVIES_SCHEMA)
    assert analyses.top_rated_movie(ratings, movies).first()["movie_id"] == 9


def test_nan_average_is_never_the_top_movie(spark):
    ratings = ratings_df(spark, [(1, 1, float("nan"), "0")] + [(1, 1, 5.0, "0")] * 5 + [(1, 2, 1.0, "0")] * 5)
    movies = spark.createDataFrame([(1, "A", "x"), (2, "B", "x")], MOVIES_SCHEMA)
    assert analyses.top_rated_movie(ratings, movies).first()["movie_id"] == 2


def test_genre_average_is_weighted_by_ratings(spark):
    ratings = ratings_df(spark, [(1, 1, 5.0, "0"), (1, 2, 3.0, "0"), (2, 2, 3.0, "0"), (3, 2, 3.0, "0")])
    movies = spark.createDataFrame([(1, "A", "Drama"), (2, "B", "Drama|Drama|")], MOVIES_SCHEMA)
    got = {r["genre"]: (r["avg_rating"], r["n_ratings"]) for r in analyses.genre_rating_stats(ratings, movies).collect()}
    # Movie 2 lists Drama twice and an empty genre: each of its ratings counts twice for Drama.
    assert got == {"Drama": ((5.0 + 6 * 3.0) / 7, 7), "": (3.0, 3)}


def test_restated_user_counts_twice_by_gender_but_once_by_occupation(spark):
    ratings = ratings_df(spark, [(1, 1, 4.0, "0")])
    movies = spark.createDataFrame([(1, "A", "x")], MOVIES_SCHEMA)
    users = spark.createDataFrame(
        [(1, "M", 30, 1, "z", 1), (1, "F", 30, 2, "z", 2)], USERS_SCHEMA
    )
    occupations = spark.createDataFrame([(1, "clerk", 1), (2, "nurse", 2)], OCCUPATIONS_SCHEMA)
    by_gender = analyses.movie_gender_stats(ratings, users, movies).collect()
    assert sorted((r["gender"], r["n_ratings"]) for r in by_gender) == [("F", 1), ("M", 1)]
    by_occupation = analyses.occupation_rating_stats(ratings, users, occupations).collect()
    assert [(r["occupation"], r["n_ratings"]) for r in by_occupation] == [("nurse", 1)]


def test_occupation_fallbacks(spark):
    ratings = ratings_df(spark, [(1, 1, 4.0, "0"), (2, 1, 2.0, "0"), (3, 1, 3.0, "0"), (None, 1, 1.0, "0")])
    users = spark.createDataFrame(
        [(1, "M", 30, 99, "z", 1), (2, "F", 30, None, "z", 2), (4, "F", 30, 1, "z", 3)], USERS_SCHEMA
    )
    occupations = spark.createDataFrame([(1, "clerk", 1)], OCCUPATIONS_SCHEMA)
    got = {r["occupation"]: r["n_ratings"] for r in analyses.occupation_rating_stats(ratings, users, occupations).collect()}
    assert got == {"99": 1, "unknown": 3}


def test_codes_sharing_a_name_merge(spark):
    ratings = ratings_df(spark, [(1, 1, 4.0, "0"), (2, 1, 2.0, "0")])
    users = spark.createDataFrame([(1, "M", 30, 1, "z", 1), (2, "F", 30, 2, "z", 2)], USERS_SCHEMA)
    occupations = spark.createDataFrame([(1, "clerk", 1), (2, "clerk", 2)], OCCUPATIONS_SCHEMA)
    got = analyses.occupation_rating_stats(ratings, users, occupations).collect()
    assert [(r["occupation"], r["avg_rating"], r["n_ratings"]) for r in got] == [("clerk", 3.0, 2)]


def test_age_bands_of_a_movie(spark):
    ratings = ratings_df(spark, [(u, 1, 4.0, "0") for u in range(1, 7)])
    users = spark.createDataFrame(
        [(u, "M", age, 1, "z", u) for u, age in zip(range(1, 7), [17, 35, 36, 50, 51, None])], USERS_SCHEMA
    )
    movies = spark.createDataFrame([(1, "A", "x")], MOVIES_SCHEMA)
    got = {r["age_group"]: r["n_ratings"] for r in analyses.movie_age_group_stats(ratings, users, movies).collect()}
    assert got == {"18-35": 2, "36-50": 2, "trên 50": 1, None: 1}


def test_cube_counts_add_up_per_grouping(spark, odd_dir):
    cube = jobs.demographic_rating_cube(spark, odd_dir).collect()
    totals = {}
    for r in cube:
        totals[r["grouping_id"]] = totals.get(r["grouping_id"], 0) + r["n_ratings"]
    assert len(set(totals.values())) == 1 and set(totals) == set(range(8))


def test_pivot_matches_gender_genre_breakdown(spark, odd_dir):
    pivot = {r["genre"]: r for r in jobs.genre_gender_pivot(spark, odd_dir).collect()}
    per_gender = jobs.gender_genre_stats(spark, odd_dir).collect()
    for r in per_gender:
        if r["gender"] == "M":
            assert pivot[r["genre"]]["n_m"] == r["n_ratings"]
    assert all(row["n_m"] + row["n_f"] + row["n_other"] > 0 for row in pivot.values())


@pytest.mark.parametrize("name", [n for n in available() if not n.startswith("streaming_")])
def test_no_python_evaluation_in_plans(spark, tiny_dir, name):
    df = getattr(jobs, name)(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")
    allowed = {"movie_similarity_top_k": "FlatMapGroupsInPandas"}
    for node in python_nodes:
        assert node not in plan, (name, node)
    if name not in allowed:
        assert "FlatMapGroupsInPandas" not in plan, name


def _python_year(ts):
    """Year text of ts read as Python would: strip, optional sign, digits, UTC, years 1-9999."""
    if ts is None:
        return "unknown"
    text = ts.strip(" \t\n\r\f\v")
    body = text[1:] if text[:1] in "+-" else text
    if not body or not body.isascii() or not body.isdigit():
        return "unknown"
    secs = int(text)
    if not -62135596800 <= secs <= 253402300799:
        return "unknown"
    return str((datetime(1970, 1, 1) + timedelta(days=secs // 86400)).year)


ts_text = st.one_of(
    st.none(),
    st.integers(min_value=-10**13, max_value=10**13).map(str),
    st.integers(min_value=-70_000_000_000, max_value=260_000_000_000).map(
        lambda v: f"{' ' * (v % 3)}{'+' if v % 7 == 0 and v >= 0 else ''}{v}{' ' * (v % 2)}"
    ),
    st.text(alphabet="0123456789.e-+ nax", max_size=14),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(ts_text, min_size=1, max_size=60))
def test_rating_year_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ts STRING")
    got = [r[0] for r in df.select(rating_year("ts")).collect()]
    assert got == [_python_year(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
            st.fractions(min_value=-20, max_value=20, max_denominator=400).map(float),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_average_text_matches_python_format(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x DOUBLE")
    got = [r[0] for r in df.select(format_average("x")).collect()]
    assert got == [f"{v:.2f}" for v in values]


def test_breakdown_states_roll_up(spark, odd_dir):
    per_movie_year = jobs.movie_year_stats(spark, odd_dir).collect()
    per_year = {r["rating_year"]: r["n_ratings"] for r in jobs.yearly_rating_stats(spark, odd_dir).collect()}
    rolled = {}
    for r in per_movie_year:
        rolled[r["rating_year"]] = rolled.get(r["rating_year"], 0) + r["n_ratings"]
    null_movie = {
        r["rating_year"]: r["n"]
        for r in spark.read.parquet(f"{odd_dir}/ratings.parquet")
        .where("movie_id IS NULL AND rating IS NOT NULL")
        .select(rating_year("ts").alias("rating_year"))
        .groupBy("rating_year").count().withColumnRenamed("count", "n").collect()
    }
    for year, n in per_year.items():
        assert rolled.get(year, 0) + null_movie.get(year, 0) == n


def test_gender_and_age_breakdowns_roll_up_with_clean_keys(spark):
    # Made-up tables with one line per user and movie, so every rating has exactly one rater row.
    users = spark.createDataFrame(
        [(u, "MFX"[u % 3], 15 + (u * 7) % 60, u % 5, "z", u) for u in range(1, 41)], USERS_SCHEMA
    )
    movies = spark.createDataFrame([(m, f"Movie {m} (20{m:02d})", "A|B") for m in range(1, 9)], MOVIES_SCHEMA)
    ratings = ratings_df(
        spark,
        [(u, 1 + (u * m) % 8, 0.5 * (1 + (u + m) % 10), str(1_500_000_000 + u * m)) for u in range(1, 41) for m in range(1, 6)],
    )
    per_movie = {r["movie_id"]: (r["avg_rating"], r["n_ratings"]) for r in analyses.movie_rating_stats(ratings, movies).collect()}
    for breakdown in (analyses.movie_gender_stats, analyses.movie_age_group_stats):
        sums = {}
        for r in breakdown(ratings, users, movies).collect():
            s, n = sums.get(r["movie_id"], (0.0, 0))
            sums[r["movie_id"]] = (s + r["avg_rating"] * r["n_ratings"], n + r["n_ratings"])
        assert set(sums) == set(per_movie)
        for movie, (s, n) in sums.items():
            assert n == per_movie[movie][1]
            assert abs(s / n - per_movie[movie][0]) < 1e-12


def _python_parse(line):
    """Plain-Python reading of one landed line: None if skipped, else (reason, user, movie, rating, ts)."""
    body = line[:-1] if line.endswith("\r") else line
    if body.strip(" \t\n\r\f\v") == "" or body == "UserID,MovieID,Rating,Timestamp":
        return None
    fields = body.split(",")
    if len(fields) < 3:
        return ("too_few_fields", None, None, None, None)

    def integer(text):
        text = text.strip(" ")
        digits = text[1:] if text[:1] in "+-" else text
        if not digits or not (digits.isascii() and digits.isdigit()):
            return None
        value = int(text)
        return value if -(2**63) <= value < 2**63 else None

    def number(text):
        text = text.strip(" ")
        low = text.lower()
        unsigned = low[1:] if low[:1] in "+-" else low
        if unsigned == "nan":
            return float("nan")
        if unsigned in ("inf", "infinity"):
            return float("-inf") if low.startswith("-") else float("inf")
        mantissa, has_exponent, exponent = unsigned.partition("e")
        whole, _, fraction = mantissa.partition(".")
        digits = whole + fraction
        if not (digits.isascii() and digits.isdigit()):
            return None
        if has_exponent:
            exponent_digits = exponent[1:] if exponent[:1] in "+-" else exponent
            if not (exponent_digits.isascii() and exponent_digits.isdigit()):
                return None
        return float(text)

    user, movie, rating = integer(fields[0]), integer(fields[1]), number(fields[2])
    ts = fields[3] if len(fields) >= 4 else None
    reason = (
        "bad_user_id" if user is None
        else "bad_movie_id" if movie is None
        else "bad_rating" if rating is None
        else None
    )
    return (reason, user, movie, rating, ts)


id_text = st.one_of(
    st.integers(min_value=-(2**63), max_value=2**63 - 1).map(str),
    st.sampled_from(["", " 7", "7 ", "+7", "-0", "x", "1.0", "99999999999999999999", " ", "0x1"]),
)
rating_text = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.sampled_from(["", "four", "nan", "NaN", " 4", "4.", ".5", "1e1", "1E-1", "inf", "-Infinity", "3.5d", "+2", "e5", "."]),
)
field_rows = st.tuples(id_text, id_text, rating_text, st.sampled_from(["", "1577836800", " n/a", None]), st.booleans(), st.booleans())


def _compose(parts):
    user, movie, rating, ts, extra, crlf = parts
    fields = [user, movie, rating] + ([ts] if ts is not None else [])
    if extra and ts is not None:
        fields.append("web")
    return ",".join(fields) + ("\r" if crlf else "")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(field_rows.map(_compose), st.sampled_from(["", "  ", "\r", "1,2", "UserID,MovieID,Rating,Timestamp\r"])), min_size=1, max_size=80))
def test_line_parser_matches_plain_python(spark, lines):
    from reelstats.sources.landing import parse_rating_lines

    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name STRING, line_no BIGINT, line STRING")
    got = {r["line_no"]: (r["reason"], r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in parse_rating_lines(df).collect()}
    expected = {i: _python_parse(line) for i, line in enumerate(lines)}
    expected = {i: v for i, v in expected.items() if v is not None}
    assert set(got) == set(expected)
    for i, want in expected.items():
        have = got[i]
        assert have[0] == want[0], (lines[i], have, want)
        if want[0] is None:
            assert have[1:3] == want[1:3] and have[4] == want[4], (lines[i], have, want)
            assert (have[3] == want[3]) or (have[3] != have[3] and want[3] != want[3]), (lines[i], have, want)


PRUNED_READS = {
    "movie_rating_stats": {"movie_id", "rating"},
    "genre_rating_stats": {"movie_id", "rating"},
    "yearly_rating_stats": {"rating", "ts"},
    "occupation_rating_stats": {"user_id", "rating"},
    "movie_gender_stats": {"user_id", "movie_id", "rating"},
}


@pytest.mark.parametrize("name", sorted(PRUNED_READS))
def test_ratings_scan_is_pruned_and_filtered(spark, tiny_dir, name):
    import re

    plan = getattr(jobs, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ratings.parquet" in line and "FileScan" in line]
    assert scans, plan
    for scan in scans:
        read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        columns = {field.split(":")[0] for field in read.split(",")}
        assert columns == PRUNED_READS[name], (name, columns)
        assert "IsNotNull(rating)" in scan, scan
