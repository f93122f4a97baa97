"""The command-line runner lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os

from funnel_kpi.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "operations_kpi" in names and "stream_monthly_funnel" in names
    assert "Run" not in names


def test_runs_a_job_into_parquet(spark, data_root, scratch):
    out = f"{scratch}/kpi"
    assert main(["monthly_funnel", os.path.join(data_root, "sf0.001"), "--as-of", "2027-01-04", "--output", out]) == 0
    assert spark.read.parquet(out).columns == [
        "source", "week_date", "jobs", "wins", "total_invoiced", "avg_total_invoiced",
    ]
