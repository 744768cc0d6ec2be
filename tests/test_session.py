"""Shared work folders and the command-line runner."""

from __future__ import annotations

import os
import tempfile

from reelstats import __main__ as cli
from reelstats.session import run_dir, shared_dir


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/")) and second.startswith(root.rstrip("/"))


def test_command_line_lists_and_runs_jobs(spark, tiny_dir, capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "genre_rating_stats" in listed and "streaming_movie_rating_stats" in listed
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "years")
    assert cli.main(["yearly_rating_stats", tiny_dir, out, "--master", "local[2]"]) == 0
    written = spark.read.parquet(out)
    assert [f.name for f in written.schema.fields] == ["rating_year", "avg_rating", "n_ratings"]
    assert written.count() > 0


def test_running_session_keeps_its_settings(spark):
    from reelstats.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session() is spark
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
