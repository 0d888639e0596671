"""The shared work folder and the command-line runner."""

import os

from lakeworks.__main__ import jobs, main
from lakeworks.session import run_jobs, shared_root, work_dir


def test_work_folders_live_under_the_configured_shared_root(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job/")


def test_run_jobs_returns_results_in_order(spark):
    assert run_jobs([lambda i=i: spark.range(i).count() for i in range(5)]) == [0, 1, 2, 3, 4]


def test_cli_lists_and_runs_a_job(spark, sf001, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_reading_stats" in listed and len(listed) == len(jobs())
    out = str(tmp_path / "extremes")
    assert main(["run", "site_extremes", sf001, out]) == 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.parquet(out).columns == ["latitude", "longitude", "min_temp", "max_temp"]
