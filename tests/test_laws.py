"""Laws the reports obey on the given tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from funnel_kpi.plans import jobs
from funnel_kpi.plans import models as M


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_wins_never_exceed_leads(spark, data_dir):
    kpi = jobs.operations_kpi(spark, data_dir)
    assert kpi.where(F.col("wins") > F.col("leads")).count() == 0
    funnel = jobs.monthly_funnel(spark, data_dir)
    assert funnel.where(F.col("wins") > F.col("jobs")).count() == 0


def test_five_phase_rows_per_report_row(spark, data_dir):
    report = jobs.job_report(spark, data_dir)
    phases = M.phase_durations(report)
    assert phases.count() == 5 * report.count()
    per_phase = {r.phase: r["count"] for r in phases.groupBy("phase").count().collect()}
    assert set(per_phase.values()) == {report.count()}


def test_latest_only_funnel_is_bounded_by_full_funnel(spark, data_dir):
    full = {r.week_date: (r.jobs, r.wins) for r in jobs.monthly_funnel(spark, data_dir).collect()}
    for r in jobs.monthly_funnel_latest_only(spark, data_dir).collect():
        jobs_all, wins_all = full.get(r.week_date, (0, 0))
        assert r.jobs <= jobs_all and r.wins <= wins_all


def test_older_export_changes_funnel_not_clean_table(spark, data_dir):
    run = jobs.Run(spark, data_dir)
    first = run.export.agg(F.min("snapshot_date")).first()[0]
    without_first = run.export.where(F.col("snapshot_date") != F.lit(first))
    clean_all = sorted(map(repr, M.clean_jobs(run.export).collect()))
    clean_less = sorted(map(repr, M.clean_jobs(without_first).collect()))
    assert clean_all == clean_less
    funnel_all = sorted(map(repr, M.monthly_funnel(run.export, run.as_of).collect()))
    funnel_less = sorted(map(repr, M.monthly_funnel(without_first, run.as_of).collect()))
    assert funnel_all != funnel_less


def test_export_profiles_are_consistent(spark, data_dir):
    inventory = jobs.snapshot_inventory(spark, data_dir)
    assert inventory.where((F.col("distinct_rows") > F.col("rows")) | (F.col("jobs") > F.col("distinct_rows"))).count() == 0
    profile = jobs.export_null_profile(spark, data_dir)
    assert profile.where(F.col("null_rows") + F.col("null_text_rows") > F.col("rows")).count() == 0
    assert profile.count() == 50 * inventory.count()
    variants = jobs.label_variants(spark, data_dir)
    assert variants.where((F.col("variants") < 2) | (F.col("rows") < F.col("variants"))).count() == 0


def test_lead_list_has_no_equal_rows(spark, data_dir):
    leads = jobs.lead_list(spark, data_dir)
    assert leads.count() == leads.distinct().count()


def test_latest_snapshot_is_one_export(spark, data_dir):
    latest = jobs.latest_snapshot_rows(spark, data_dir)
    export = jobs.export_table(spark, data_dir)
    newest = export.agg(F.max("snapshot_date")).first()[0]
    assert [r[0] for r in latest.select("snapshot_date").distinct().collect()] == [newest]
    assert latest.count() == export.where(F.col("snapshot_date") == newest).count()


def test_ingest_keeps_rows_per_export(spark, data_dir):
    stored = jobs.ingest_job_export(spark, data_dir)
    export = jobs.export_table(spark, data_dir)
    count = lambda df: sorted(tuple(r) for r in df.groupBy("snapshot_date").count().collect())
    assert count(stored) == count(export)


def test_rerunning_the_monthly_upsert_changes_nothing(spark, data_dir, scratch):
    first = sorted(map(repr, jobs.forecast_by_month(spark, data_dir, warehouse=scratch).collect()))
    again = sorted(map(repr, jobs.forecast_by_month(spark, data_dir, warehouse=scratch).collect()))
    assert first == again


def test_forecast_rows_only_for_the_newest_month(spark, data_dir):
    run = jobs.Run(spark, data_dir)
    forecast = jobs.run_rate_forecast(spark, data_dir)
    newest = jobs.trailing_twelve_months(spark, data_dir).agg(F.max("week_date")).first()[0]
    assert {r.week_date for r in forecast.collect()} == {newest}
    assert forecast.count() == 3
    assert run.as_of == dt.date(2027, 1, 4)
