"""Analyses of delivered text, and tables that each landing brings up to date."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, duck_rows, spark_rows
from reelstats import jobs
from reelstats.__main__ import main
from reelstats.functions.time import event_second
from reelstats.plans import landed, movie_stats
from reelstats.plans.sql import reference_sql
from reelstats.sources import versions
from reelstats.sources.landing import good_lines, parse_rating_lines
from reelstats.sources.tables import load_tables
from reelstats.sources.text import cast_numeric, text_dimensions
from reelstats.streaming import running


def new_folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="landed-"), name)


def landed_tables(tables_dir):
    """The tables, with the good landed lines in place of the ratings."""
    con = duck(tables_dir)
    con.execute(f"CREATE TABLE landed AS {reference_sql('rating_lines_ingest')}")
    con.execute("DROP VIEW ratings")
    con.execute("ALTER TABLE landed RENAME TO ratings")
    return con


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{name}.txt"), "w", encoding="utf-8") as file:
        file.write("".join(f"{line}\n" for line in lines))


def test_dimensions_may_be_delimited_text(spark):
    folder = new_folder("text")  # made-up lines
    write_lines(folder, "movies", ['1,"Up, Up",Drama|War', "2,Low,"])
    write_lines(folder, "users", ["1,F,30,1,10000", "1,F,30,2,10000", "2,M,,,"])
    write_lines(folder, "occupations", ["1,baker", "2,clerk"])
    named = text_dimensions(spark, folder)
    assert named["users"].schema["age"].dataType.simpleString() == "int"
    lines = spark.createDataFrame(
        [("f", 1, "1,1,4.0,0"), ("f", 2, "2,1,2,0\r"), ("f", 2, "2,1,2,0\r"), ("f", 3, "1,2,5,0")],
        "file_name string, line_no long, line string",
    )
    result = landed.landed_rating_analyses(lines, min_ratings=2, folder=new_folder("run"), **named)
    rows = {tuple(row)[:4]: tuple(row)[4:] for row in result.collect()}
    assert rows["top_rated_movie", 1, "Up, Up", None] == (3.0, 2)
    assert rows["occupation_rating_stats", None, None, "clerk"] == (4.5, 2)
    assert rows["genre_rating_stats", None, None, "War"] == (3.0, 2)


def test_the_command_line_sets_the_minimum(tiny_dir, spark):
    for minimum, expected in ((1, 1), (10**9, 0)):
        out = new_folder("top")
        main(["top_rated_movie", tiny_dir, out, "--min-ratings", str(minimum)])
        assert spark.read.parquet(out).count() == expected
    with pytest.raises(SystemExit):
        main(["genre_rating_stats", tiny_dir, new_folder("none"), "--min-ratings", "3"])


def test_landings_update_a_lasting_table_and_count_no_line_twice(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    folder = new_folder("table")
    half = t.rating_lines.where("line_no % 2 = 0")
    movie_stats.start_movie_stats(t.ratings, folder)
    movie_stats.land_rating_lines(half, folder)
    movie_stats.land_rating_lines(half, folder)
    assert len(versions.committed_runs(spark, folder)) == 2  # the second landing held nothing new
    # A run that stopped before its commit leaves files that nobody reads.
    good_lines(parse_rating_lines(t.rating_lines)).write.partitionBy("file_name").parquet(
        f"{folder}/lines/run=stopped"
    )
    movie_stats.land_rating_lines(t.rating_lines, folder)
    expected = duck_rows(duck(odd_dir), reference_sql("movie_stats_refresh"))
    assert_same_rows(spark_rows(movie_stats.movie_stats(spark, folder)), expected)
    again = jobs.movie_stats_refresh(spark, odd_dir, table=folder)
    assert_same_rows(spark_rows(again), expected)
    with pytest.raises(ValueError):
        movie_stats.start_movie_stats(t.ratings, folder)


def test_days_are_final_by_what_has_loaded_whatever_events_say(spark, odd_dir):
    ratings = load_tables(spark, odd_dir).ratings
    root = new_folder("final")
    day = 86400
    latest = ratings.agg(F.max(F.unix_seconds("loaded_at"))).first()[0]
    # A made-up event far ahead of its load must not close any day.
    ahead = ratings.limit(1).withColumn("ts", F.lit(str(latest + 900 * day))).withColumn("rating", F.lit(1.0))
    loads = [latest - 400 * day, latest - 30 * day, latest]
    before = 0
    for upto in loads:
        seconds = F.unix_seconds("loaded_at")
        part = ratings.where((seconds > before) & (seconds <= upto)).unionByName(ahead)
        part.coalesce(1).write.mode("append").parquet(f"{root}/land")
        stream = running.rating_stream(spark, f"{root}/land")
        running.start_final_daily(stream, f"{root}/days", f"{root}/ckpt", available_now=True).awaitTermination()
        before = upto
    written = spark_rows(spark.read.schema(running.FINAL_DAYS).parquet(f"{root}/days"))
    sql = f"""SELECT * FROM ({reference_sql("streaming_daily_rating_counts")})
              WHERE epoch(CAST(rating_day AS TIMESTAMP)) + 8 * 86400 - 1
                    < (SELECT epoch(max(loaded_at)) FROM ratings)"""
    assert written
    assert_same_rows(written, duck_rows(duck(odd_dir), sql))


@pytest.mark.parametrize("value", ["3.0d", "4f", "0x1", "1_000", "\x013", "", "3 4"])
def test_only_decimal_numbers_pass_the_strict_cast(spark, value):
    rows = spark.createDataFrame([(value,)], "rating string")
    with pytest.raises(Exception, match="not a double"):
        cast_numeric(rows, {"rating": "double"}).collect()


def test_strict_cast_reads_numbers_in_every_usual_form(spark):
    rows = spark.createDataFrame([(v,) for v in (" 3.5", "+1e1", ".5", "-2.\t", "NaN", "-inf")], "rating string")
    values = [row.rating for row in cast_numeric(rows, {"rating": "double"}).collect()]
    assert values[:4] == [3.5, 10.0, 0.5, -2.0] and values[4] != values[4] and values[5] == float("-inf")


def test_event_times_are_white_space_and_decimal_digits_only(spark):
    values = ["7", " +7\t", "\v-7\r", "\x017", "7\x00", "7\x1c", "7.0", "7d", "", " ", None, "+", "7 7"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, ts string")
    read = {row.i: row.second for row in rows.select("i", event_second("ts").alias("second")).collect()}
    assert [read[i] for i in range(len(values))] == [7, 7, -7] + [None] * 10
