"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from funnel_kpi.plans import jobs
from funnel_kpi.plans import models as M
from tests.compare import compare_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def run(spark, data_root):
    return jobs.Run(spark, os.path.join(data_root, "sf0.001"))


def _reports(run):
    report = run.report()
    return {
        "clean": run.clean(),
        "report": report,
        "leads": run.leads(),
        "phases": M.phase_durations(report),
        "kpi": M.operations_kpi(report),
        "detail": M.job_detail(report),
        "funnel": run.funnel(),
        "forecast": run.forecast(),
        "enriched": M.attach_cohort_stats(run.base()),
    }


def test_core_reports_run_without_python(run):
    for name, df in _reports(run).items():
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_newest_export_filter_reaches_the_scan(run):
    text = plan_text(run.clean())
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date," in text
    assert "ReadSchema: struct<job_number:string" in text


def test_funnel_scans_the_export_once(run):
    scans = re.findall(r"^\(\d+\) Scan parquet", plan_text(run.funnel()), flags=re.M)
    assert len(scans) == 1


def test_cohort_columns_do_not_shuffle_job_rows(run):
    text = plan_text(M.attach_cohort_stats(run.base()))
    assert "SortMergeJoin" not in text
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, flags=re.M)) == 2


def test_operations_kpi_computes_no_window(run):
    assert "Window" not in plan_text(M.operations_kpi(run.report()))


def test_results_do_not_depend_on_partition_count(spark, run):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = M.operations_kpi(run.report())
            results.append((df.columns, df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert not compare_rows(results[0][0], results[0][1], results[1][0], results[1][1])
