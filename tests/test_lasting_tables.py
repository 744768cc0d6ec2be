"""Tables that jobs keep: later loads are merged in, and the same load again changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reelstats import jobs
from reelstats.plans.sql import reference_sql
from reelstats.sources import versions

# The table that each job reads, and a condition for the part of it that comes first.
KEPT = {
    "users_current": ("users", "line_no <= 300"),
    "latest_user_movie_ratings": ("ratings", "loaded_at < '2021-01-01'"),
    "rating_lines_ingest": ("rating_lines", "line_no % 2 = 0"),
}


def test_a_run_that_fails_leaves_the_table_as_it_was(spark, tmp_path):
    folder = str(tmp_path / "table")
    one = spark.createDataFrame([(1,)], "v BIGINT")
    versions.upsert(spark, folder, "v BIGINT", lambda current: current.unionByName(one))
    broken = F.raise_error(F.lit("stopped on purpose")).cast("bigint")
    with pytest.raises(Exception, match="stopped on purpose"):
        versions.upsert(spark, folder, "v BIGINT", lambda current: current.select(broken.alias("v")))
    again = versions.upsert(spark, folder, "v BIGINT", lambda current: current.unionByName(one))
    assert [row.v for row in again.collect()] == [1, 1]
    assert len(versions.committed_runs(spark, folder)) == 2
