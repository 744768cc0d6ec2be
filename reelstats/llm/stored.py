"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstats.session import run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, written to a new shared folder and read back.

    Unlike a checkpoint it has a known size, so joins with it are planned by that size.
    """
    folder = run_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
