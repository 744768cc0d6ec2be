"""Column functions and text scans on small hand-built rows, odd values included."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelstats.functions.labels import age_group, gender_label, release_year, split_genres
from reelstats.functions.text import fixed_width_line, format_average, pad_cell, truncate_title
from reelstats.functions.time import event_date, rating_month, rating_year
from reelstats.sources import text
from reelstats.sources.landing import parse_rating_lines


def _one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_age_bands_have_inclusive_upper_edges(spark):
    df = _one_column(spark, [17, 35, 36, 50, 51, 0, None], "age INT")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == ["18-35", "18-35", "36-50", "36-50", "trên 50", "18-35", None]


def test_gender_label_reads_only_exact_m_as_male(spark):
    df = _one_column(spark, ["M", "F", "X", "m", "M ", "", None], "g STRING")
    got = [r[0] for r in df.select(gender_label("g")).collect()]
    assert got == ["nam", "nữ", "nữ", "nữ", "nữ", "nữ", "nữ"]


@pytest.mark.parametrize(
    "ts, year",
    [
        ("1577836800", "2020"),
        (" 1577836800 ", "2020"),
        ("+1577836800", "2020"),
        ("1577836799", "2019"),
        ("-1", "1969"),
        ("abc", "unknown"),
        ("", "unknown"),
        ("n/a", "unknown"),
        ("1.5", "unknown"),
        ("1577836800.0", "unknown"),
        ("1577836800000", "unknown"),
        ("99999999999999999", "unknown"),
        ("99999999999999999999", "unknown"),
        ("-62135596800", "1"),
        ("-62135596801", "unknown"),
        ("253402300799", "9999"),
        ("253402300800", "unknown"),
        (None, "unknown"),
    ],
)
def test_rating_year(spark, ts, year):
    df = _one_column(spark, [ts], "ts STRING")
    assert df.select(rating_year("ts")).first()[0] == year


def test_year_and_month_ignore_session_time_zone(spark):
    df = _one_column(spark, ["1577836800", "1580515199"], "ts STRING")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(rating_year("ts"), rating_month("ts"), event_date("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r)[:2] for r in rows] == [("2020", "2020-01"), ("2020", "2020-01")]
    assert [str(r[2]) for r in rows] == ["2020-01-01", "2020-01-31"]


def test_genre_split_keeps_empty_and_repeated_elements(spark):
    df = _one_column(spark, ["Drama|Drama", "", "a||b|", None, " Comedy|comedy"], "g STRING")
    got = [r[0] for r in df.select(split_genres("g")).collect()]
    assert got == [["Drama", "Drama"], [""], ["a", "", "b", ""], None, [" Comedy", "comedy"]]


def test_release_year(spark):
    titles = ["Heat (1995)", "  Heat (1995)  ", "Heat", "Heat (95)", "(2001) Odyssey", None, "A (1999) (2003)"]
    df = _one_column(spark, titles, "t STRING")
    got = [r[0] for r in df.select(release_year("t")).collect()]
    assert got == ["1995", "1995", "unknown", "unknown", "unknown", "unknown", "2003"]


def test_average_text_rounds_the_binary_value(spark):
    values = [3.625, 4.015, 2.675, 0.125, 1234567.891, -1.005, float("nan"), None]
    df = _one_column(spark, values, "x DOUBLE")
    got = [r[0] for r in df.select(format_average("x")).collect()]
    expected = [f"{v:.2f}" if v is not None and v == v else ("NaN" if v is not None else None) for v in values]
    assert got == expected


def test_cells_pad_but_never_cut(spark):
    df = spark.createDataFrame([("ab", "x" * 40, None)], "a STRING, t STRING, n STRING")
    line = df.select(
        fixed_width_line([(F.col("a"), 5), (truncate_title("t"), 30), (F.col("n"), 3), (F.lit(7), None)])
    ).first()[0]
    assert line == "ab    | " + "x" * 30 + " |     | 7"
    assert df.select(pad_cell(F.lit("abcdefg"), 3)).first()[0] == "abcdefg"


def test_line_parser_reasons(spark):
    # Landed lines made up for the test, one per parsing rule.
    lines = [
        ("f", 1, "1,2,3.5,100"),
        ("f", 2, "1,2,4\r"),
        ("f", 3, "   "),
        ("f", 4, "UserID,MovieID,Rating,Timestamp"),
        ("f", 5, "1,2"),
        ("f", 6, ",2,3,100"),
        ("f", 7, "1,x,3,100"),
        ("f", 8, "1,2,four,100"),
        ("f", 9, "1,2, 4.5,100,web"),
        ("f", 10, "1,2,NaN,"),
        ("f", 11, "1,2,-infinity"),
        ("f", 12, "1,2,1e1,5"),
        ("f", 13, "99999999999999999999,2,3,4"),
        ("f", 14, "1,2,3.5d,1"),
        ("f", 15, "\r"),
        ("f", 1, "1,2,3.5,100"),
    ]
    df = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, line STRING")
    got = {r["line_no"]: r for r in parse_rating_lines(df).collect()}
    assert set(got) == {1, 2, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14}
    assert got[1]["reason"] is None and got[1]["rating"] == 3.5 and got[1]["ts"] == "100"
    assert got[2]["reason"] is None and got[2]["rating"] == 4.0 and got[2]["ts"] is None
    assert got[5]["reason"] == "too_few_fields"
    assert got[6]["reason"] == "bad_user_id"
    assert got[7]["reason"] == "bad_movie_id"
    assert got[8]["reason"] == "bad_rating"
    assert got[9]["reason"] is None and got[9]["rating"] == 4.5 and got[9]["ts"] == "100"
    assert got[10]["reason"] is None and got[10]["rating"] != got[10]["rating"] and got[10]["ts"] == ""
    assert got[11]["reason"] is None and got[11]["rating"] == float("-inf")
    assert got[12]["rating"] == 10.0
    assert got[13]["reason"] == "bad_user_id"
    assert got[14]["reason"] == "bad_rating"


def test_delimited_scan_by_position(spark):
    # Delivered text made up for the test: a quoted comma, a blank line, an extra field,
    # a missing field and padded values.
    folder = tempfile.mkdtemp(prefix="text-")
    path = os.path.join(folder, "movies.txt")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('1,"River, The (1999)",Drama\r\n\r\n2,Up (2009),Animation|Comedy,extra\r\n3,No genres\r\n 4 ,  Spaced  ,x')
    df = text.scan_delimited(spark, path, text.MOVIE_FIELDS)
    rows = [tuple(r) for r in df.collect()]
    assert rows == [
        ("1", "River, The (1999)", "Drama"),
        ("2", "Up (2009)", "Animation|Comedy"),
        ("3", "No genres", ""),
        (" 4 ", "  Spaced  ", "x"),
    ]


def test_strict_cast_fails_on_bad_numbers(spark):
    good = spark.createDataFrame([("1", "3.5"), ("2", "NaN")], "id STRING, r STRING")
    assert text.cast_numeric(good, {"id": "bigint", "r": "double"}).count() == 2
    bad = spark.createDataFrame([("1", "abc")], "id STRING, r STRING")
    with pytest.raises(Exception, match="not a double"):
        text.cast_numeric(bad, {"r": "double"}).collect()
    empty = spark.createDataFrame([("", "1")], "id STRING, r STRING")
    with pytest.raises(Exception, match="not a bigint"):
        text.cast_numeric(empty, {"id": "bigint"}).collect()


def test_multi_file_scan_keeps_repeated_lines(spark):
    folder = tempfile.mkdtemp(prefix="multi-")
    for name in ("a.txt", "b.txt"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write("7,1020,4.5,1577836800\n")
    df = text.scan_multi_file(
        spark, [os.path.join(folder, "a.txt"), os.path.join(folder, "b.txt")], text.RATING_FIELDS
    )
    assert df.count() == 2


def test_text_scan_position_lets_the_later_line_win(spark):
    from reelstats.operators.dimensions import latest_by

    # A made-up user file in which user 1 is restated on a later line.
    folder = tempfile.mkdtemp(prefix="users-")
    path = os.path.join(folder, "users.txt")
    lines = [f"{u},M,30,{u % 5},12345" for u in range(2, 3000)]
    lines.insert(5, "1,M,30,1,12345")
    lines.append("1,F,41,2,54321")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = text.scan_delimited(spark, path, text.USER_FIELDS, with_position=True)
        assert df.rdd.getNumPartitions() > 1
        latest = latest_by(df, "user_id", order=text.POSITION, columns=["gender", "occupation_id"])
        row = latest.where("user_id = '1'").first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (row["gender"], row["occupation_id"]) == ("F", "2")
