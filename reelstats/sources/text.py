"""Headerless comma-separated text: field-position scans and strict numeric casts.

Delivered movie, user, occupation and rating files are headerless lines of
comma-separated fields.  They are read with a declared all-text schema (no
inference), so fields are taken by position; a quoted field may hold commas;
blank lines are skipped; white space around fields is kept; a missing text
field reads as ``''``.  Numbers are then cast strictly: a value that is not a
number of the wanted type fails the job rather than silently becoming null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.time import WHITE_SPACE
from reelstats.sources.landing import integer_of, number_of

# Field names, in file order, of each delivered text file.
MOVIE_FIELDS = ["movie_id", "title", "genres"]
RATING_FIELDS = ["user_id", "movie_id", "rating", "ts"]
USER_FIELDS = ["user_id", "gender", "age", "occupation_id", "zip_code"]
OCCUPATION_FIELDS = ["occupation_id", "occupation"]

# Optional column ordering the lines of each scanned file.
POSITION = "line_position"

# How a null is written, so that it is not read back as empty text.
NULL_TEXT = r"\N"

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _text_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"{name} STRING" for name in fields)


def scan_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    fields: Sequence[str],
    with_position: bool = False,
) -> DataFrame:
    """Text fields of headerless comma-separated files, by position, missing fields as ``''``.

    With ``with_position`` a ``line_position`` column orders the lines of each
    file: (file path, start of the file split, row id within the split).  A
    later line of a file compares greater, so "the last line of a key wins"
    becomes ``max_by(..., line_position)`` even when a file is read in several
    splits.
    """
    reader = spark.read.options(**CSV_OPTIONS).schema(_text_schema(fields))
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if with_position:
        df = df.withColumn(
            POSITION,
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ),
        )
    return df.na.fill("", subset=list(fields))


def scan_multi_file(
    spark: SparkSession, paths: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Several delivered files read as one table; a line present in two files counts twice."""
    return scan_delimited(spark, list(paths), fields)


def strict_cast(text: Column | str, data_type: str, name: str) -> Column:
    """``text`` cast to ``data_type``; a value that does not convert fails the job.

    The null marker becomes null.
    """
    value = F.col(text) if isinstance(text, str) else text
    return F.when(value != NULL_TEXT, _converted(value, data_type, name))


def _converted(value: Column, data_type: str, name: str) -> Column:
    text = F.btrim(value, F.lit(WHITE_SPACE))
    number = number_of(text) if data_type.lower() in ("double", "float") else integer_of(text)
    return F.coalesce(
        number.try_cast(data_type),
        F.raise_error(F.concat(F.lit(f"{name}: not a {data_type}: '"), F.coalesce(value, F.lit("")), F.lit("'"))),
    )


def cast_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named text columns strictly, keeping the others as text."""
    return df.select(
        *[
            strict_cast(c, types[c], c).alias(c) if c in types else F.col(c)
            for c in df.columns
        ]
    )


def text_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """``movies``, ``users`` and ``occupations`` from ``movies.txt``, ``users.txt`` and ``occupations.txt``.

    The files (or folders of files) are headerless.  A later line of a user or
    occupation restates an earlier one, so ``line_no`` is the line's position.
    Empty ages and occupation codes are null; other fields that should be
    numbers and are not fail the job.
    """

    def read(name: str, fields: Sequence[str], types: Mapping[str, str]) -> DataFrame:
        lines = scan_delimited(spark, f"{folder.rstrip('/')}/{name}.txt", fields, with_position=True)
        optional = [c for c in ("age", "occupation_id") if name == "users" and c in fields]
        marked = lines.replace("", NULL_TEXT, subset=optional) if optional else lines
        return cast_numeric(marked.withColumnRenamed(POSITION, "line_no"), types)

    return {
        "movies": read("movies", MOVIE_FIELDS, {"movie_id": "bigint"}).drop("line_no"),
        "users": read(
            "users", USER_FIELDS, {"user_id": "bigint", "age": "int", "occupation_id": "bigint"}
        ),
        "occupations": read("occupations", OCCUPATION_FIELDS, {"occupation_id": "bigint"}),
    }


def write_delimited(df: DataFrame, path: str, mark_nulls: bool = False) -> None:
    """Write ``df`` as headerless comma-separated text that :func:`scan_delimited` reads back.

    With ``mark_nulls`` a null is written as the null marker instead of as empty text.
    """
    if mark_nulls:
        df = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)).alias(c) for c in df.columns])
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
