"""The command-line entry finds every job and runs one."""

import os

from tavola.__main__ import jobs, main
from tests.conftest import data_dir


def test_lists_jobs():
    names = set(jobs())
    assert {"delivery_report", "loyalty_points", "clean_runner_orders", "hourly_orders_stream"} <= names
    assert len(names) >= 77


def test_runs_a_job_to_a_new_folder(spark, scratch):
    out = os.path.join(scratch, "scorecard")
    assert main(["runner_scorecard", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
