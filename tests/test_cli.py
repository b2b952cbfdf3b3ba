"""The command-line runner lists its jobs and stores a job's result."""

from __future__ import annotations

import os

from reelrank import cli
from reelrank.session import run_dir


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "popular_items" in names and names == sorted(names)


def test_runs_a_job(spark, data_root):
    out = run_dir(spark, "cli") + "/popular"
    assert cli.main(["popular_items", os.path.join(data_root, "sf0.001"), out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["rank", "movie_id", "idx", "views"]
    assert stored.count() == 25
