"""Parsing of landed rating text lines ``UserID,MovieID,Rating,Timestamp``.

Lines come as a table of ``file_name, line_no, line`` with every field still
text.  Parsing is a projection of built-in string expressions:

* one trailing carriage return is dropped;
* blank and all-white-space lines and the header line are skipped;
* the line is split on ``,`` with no quoting; fields 1-3 are user id, movie id
  and rating, field 4 (if present) is the raw timestamp, further fields are
  ignored;
* ids must be optionally signed decimal integers within 64 bits and the
  rating a decimal number (exponent allowed) or NaN/Infinity in any case,
  each after trimming spaces.

A line that is not skipped is either good or carries the first rule it breaks.
A re-delivered copy of a line (same file and line number) appears once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "UserID,MovieID,Rating,Timestamp"

# Reasons a landed line is quarantined, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_USER_ID = "bad_user_id"
BAD_MOVIE_ID = "bad_movie_id"
BAD_RATING = "bad_rating"

# Whole-text patterns (\z, unlike $, does not match before a final line break).
_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN = r"^(?i)[+-]?nan\z"
_POS_INF = r"^(?i)\+?inf(inity)?\z"
_NEG_INF = r"^(?i)-inf(inity)?\z"


def integer_of(text: Column) -> Column:
    """64-bit integer of trimmed text, null unless it is an optionally signed digit run in range."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("bigint"))


def number_of(text: Column) -> Column:
    """Double of trimmed text, null unless it is a decimal number or NaN/Infinity."""
    trimmed = F.trim(text)
    return (
        F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))
        .when(trimmed.rlike(_NAN), F.lit(float("nan")))
        .when(trimmed.rlike(_POS_INF), F.lit(float("inf")))
        .when(trimmed.rlike(_NEG_INF), F.lit(float("-inf")))
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with its typed fields and ``reason`` (null when good).

    Columns: ``file_name, line_no, line, user_id, movie_id, rating, ts, reason``.
    """
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(body, ",", -1)
    n_fields = F.size(fields)
    user_id = integer_of(F.try_element_at(fields, F.lit(1)))
    movie_id = integer_of(F.try_element_at(fields, F.lit(2)))
    rating = number_of(F.try_element_at(fields, F.lit(3)))
    reason = (
        F.when(n_fields < 3, F.lit(TOO_FEW_FIELDS))
        .when(user_id.isNull(), F.lit(BAD_USER_ID))
        .when(movie_id.isNull(), F.lit(BAD_MOVIE_ID))
        .when(rating.isNull(), F.lit(BAD_RATING))
    )
    skipped = body.rlike(r"^\s*\z") | (body == HEADER)
    return (
        lines.where(~skipped)
        .select(
            "file_name",
            "line_no",
            "line",
            F.when(n_fields >= 3, user_id).alias("user_id"),
            F.when(n_fields >= 3, movie_id).alias("movie_id"),
            F.when(n_fields >= 3, rating).alias("rating"),
            F.try_element_at(fields, F.lit(4)).alias("ts"),
            reason.alias("reason"),
        )
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed rating rows of good lines, one per (file_name, line_no).

    Lines delivered twice carry the same text under the same file and line
    number, so whole-row ``distinct`` keeps one per key; it plans as a hash
    aggregate whose map-side part collapses copies before the shuffle.
    """
    return (
        parsed.where(F.col("reason").isNull())
        .select("file_name", "line_no", "user_id", "movie_id", "rating", "ts")
        .distinct()
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Original text and first failed rule of bad lines, one per (file_name, line_no)."""
    return (
        parsed.where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
        .distinct()
    )
