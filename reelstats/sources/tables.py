"""Declared schemas of the rating tables and readers for them.

The tables are read with their declared schemas rather than inferred ones, so a
changed file fails loudly instead of silently changing types, and only the
columns an analysis selects are read from the columnar files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts STRING, "
    "file_name STRING, loaded_at TIMESTAMP"
)
RATING_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
USERS_SCHEMA = (
    "user_id BIGINT, gender STRING, age INT, occupation_id BIGINT, "
    "zip_code STRING, line_no BIGINT"
)
OCCUPATIONS_SCHEMA = "occupation_id BIGINT, occupation STRING, line_no BIGINT"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "users": USERS_SCHEMA,
    "occupations": OCCUPATIONS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one parquet dataset per table)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class RatingTables:
    """The fact table and the three dimensions, read lazily from one folder."""

    spark: SparkSession
    tables_dir: str

    @property
    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "ratings")

    @property
    def rating_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "rating_lines")

    @property
    def movies(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "movies")

    @property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "users")

    @property
    def occupations(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "occupations")


def load_tables(spark: SparkSession, tables_dir: str) -> RatingTables:
    """The rating tables under ``tables_dir``; each property returns a lazy read of its table."""
    return RatingTables(spark, tables_dir)
