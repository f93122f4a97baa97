"""Report values worked out by hand on one small export. All job data is made up for the test."""

import datetime as dt

import pytest

from funnel_kpi.plans import jobs
from tests.builders import export_rows

FIRST, LAST = dt.date(2024, 5, 1), dt.date(2024, 6, 10)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Jobs A (won, invoiced twice), B (open), C (lead only); D was in the first export only."""
    a = {
        "job_number": "A", "division": "water", "estimator_name": "Kim", "referred_by_contact": "Lee",
        "date_received": "2024-04-02 08:00:00", "date_contacted": "2024-04-02 10:00:00",
        "date_started": "2024-04-10", "date_closed": "2024-05-20", "date_invoiced": "2024-05-20",
    }
    b = {
        "job_number": "B", "division": "water", "estimator_name": "Kim", "referred_by_contact": "Lee",
        "date_received": "2024-05-03 08:00:00", "date_contacted": "2024-05-03 12:00:00",
        "date_started": "2024-05-06", "total_invoiced": "$50.00", "invoice_number": "B1",
        "date_invoiced": "2024-04-01", "total_collected": "$20.00",
    }
    c = {"job_number": "C", "division": "mold", "date_received": "2024-04-15"}
    d = {"job_number": "D", "division": "mold", "date_received": "2024-04-20"}
    a1 = a | {"invoice_number": "A1", "total_invoiced": "$100.00", "total_collected": "$100.00"}
    a2 = a | {"invoice_number": "A2", "total_invoiced": "$300.00"}
    old = [{**r, "snapshot_date": FIRST} for r in (a1 | {"date_closed": "null"}, d)]
    new = [{**r, "snapshot_date": LAST} for r in (a1, a2, a2, b, c)]
    path = str(tmp_path_factory.mktemp("export"))
    export_rows(spark, old + new).coalesce(1).write.parquet(f"{path}/job_export.parquet")
    log = "dataset string, table string, last_build timestamp, rows long, diff_last_run long"
    spark.createDataFrame([], log).write.parquet(f"{path}/build_log.parquet")
    return path


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_receivables_count_equal_lines_once(spark, folder):
    got = _rows(
        jobs.receivables_aging(spark, folder),
        "division", "age_from", "invoice_rows", "invoiced", "collected", "outstanding",
    )
    assert got == [("water", 0, 2, 400.0, 100.0, 300.0), ("water", 60, 1, 50.0, 20.0, 30.0)]


def test_jobs_missing_and_repeated(spark, folder):
    missing = jobs.jobs_missing_from_latest(spark, folder).collect()
    assert [r.job_number for r in missing] == ["D"]
    repeated = jobs.export_grain_duplicates(spark, folder).collect()
    assert [(r.job_number, r.invoice_number, r.distinct_rows) for r in repeated] == [("A", "A2", 1)]
    # B was received after the first export; C before it, yet it appears only in the second.
    assert [r.job_number for r in jobs.late_arriving_jobs(spark, folder).collect()] == ["C"]


def test_snapshot_inventory(spark, folder):
    got = _rows(
        jobs.snapshot_inventory(spark, folder),
        "snapshot_date", "rows", "jobs", "distinct_rows", "invoices",
    )
    assert got == [(FIRST, 2, 2, 2, 1), (LAST, 5, 3, 4, 3)]


def test_activity_months(spark, folder):
    rows = jobs.activity_month(spark, folder).where("snapshot_date = '2024-06-10'").distinct()
    months = dict(_rows(rows, "job_number", "activity_month"))
    assert months == {"A": dt.datetime(2024, 5, 1), "B": dt.datetime(2024, 5, 1), "C": None}


def test_run_month_forecast_ignores_mistyped_years(spark, folder, scratch):
    later = {"job_number": "Z", "date_started": "2024-05-01", "date_closed": "2092-05-20"}
    export = spark.read.parquet(f"{folder}/job_export.parquet")
    wrong = export_rows(spark, [later], LAST).select(*export.columns)
    export.unionByName(wrong).coalesce(1).write.parquet(f"{scratch}/job_export.parquet")
    spark.read.parquet(f"{folder}/build_log.parquet").write.parquet(f"{scratch}/build_log.parquet")
    plain = jobs.run_month_forecast(spark, folder).collect()
    assert jobs.run_month_forecast(spark, scratch).collect() == plain
    assert {r.forecast_mode for r in plain} == {"Last Month", "Best Month", "Trailing 3 Months"}
    assert {(r.week_date, r.jobs, r.last_month) for r in plain} == {(dt.datetime(2024, 6, 1), 0, 0)}


def test_totals_per_estimator_and_referral(spark, folder):
    assert _rows(jobs.estimator_scorecard(spark, folder), "*") == [
        ("Kim", 2, 2, 750.0, 2.5), (None, 1, 0, None, None),
    ]
    # The two equal lines of invoice A2 are one lead record.
    assert _rows(jobs.referral_contact_funnel(spark, folder), "*") == [
        ("Lee", 2, 2, 450.0), ("null", 1, 0, None),
    ]
    april, may = dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1)
    assert _rows(jobs.referral_channel_mix(spark, folder), "*") == [
        (april, "null", "null", 2, 1, 700.0), (may, "null", "null", 1, 1, 50.0),
    ]


def test_backlog_holds_started_jobs_that_are_not_closed(spark, folder):
    got = _rows(jobs.in_progress_backlog(spark, folder), "*")
    assert got == [("water", 1, 50.0, dt.datetime(2024, 5, 6))]


def test_conversion_funnel_counts_each_job_once(spark, folder):
    got = _rows(
        jobs.lead_conversion_funnel(spark, folder),
        "month_date", "division", "received", "contacted", "inspected", "started", "closed",
    )
    april, may = dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1)
    assert got == [
        (april, "mold", 1, 0, 0, 0, 0), (april, "water", 1, 1, 0, 1, 1), (may, "water", 1, 1, 0, 1, 0),
    ]
