"""Reports over an export where one job holds a third of all rows, with odd rows mixed in.

The export is built here; all job data is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from funnel_kpi.plans import jobs
from funnel_kpi.plans.sql import oracle_queries
from funnel_kpi.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS
from tests.compare import compare_rows, duckdb_result

SNAPSHOTS = [dt.date(2026, 10, 5), dt.date(2026, 11, 2), dt.date(2026, 12, 7)]
CHAIN = [
    "date_received",
    "date_contacted",
    "date_inspected",
    "date_estimate_sent",
    "date_of_work_authorization",
    "date_started",
    "date_of_majority_completion",
    "referral_fee_date_paid",
    "date_invoiced",
    "date_closed",
]
DIVISIONS = ["reconstruction", "water", "Reconstruction", "water ", "mold", "null", None]
LOSS_TYPES = ["storm", "bad lead", "Bad lead", "bad-lead", "null", None]


def _text_time(rng, t: dt.datetime) -> str:
    form = rng.choice(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S.123"])
    return t.strftime(form)


def _job_rows(rng, job, snapshot, invoices):
    received = dt.datetime(2022, 1, 1) + dt.timedelta(minutes=rng.randint(0, 2_000_000))
    t, dates = received, {}
    for name in CHAIN:
        t = t + dt.timedelta(minutes=rng.randint(-600, 30_000))
        if rng.random() < 0.3 or t.date() > snapshot:
            dates[name] = rng.choice(["null", None]) if rng.random() < 0.2 else "null"
        else:
            dates[name] = _text_time(rng, t)
    if rng.random() < 0.05:
        dates["date_closed"] = "2071-03-04 10:00:00"
    division = rng.choice(DIVISIONS)
    rows = []
    for i in range(invoices):
        amount = rng.choice(["$1,234.50", "-$20.00", "$0.00", "null", f"${rng.randint(1, 90000)}.{rng.randint(10, 99)}"])
        row = {c: "null" for c in RAW_TEXT_COLUMNS}
        row.update(dates)
        row.update(
            job_number=job,
            division=division,
            invoice_number=f"INV-{job}-{i}",
            total_invoiced=amount,
            total_job_cost=rng.choice(["$500.00", "null", "$12,000.00"]),
            secondary_loss_type=rng.choice(LOSS_TYPES),
            job_completion_percentage=rng.choice(["55", "100", "0.0", "null"]),
            estimator_name=rng.choice(["Ana", "Ana ", "ANA", "null", None]),
            referred_by_contact=rng.choice(["Lee", "null", None]),
        )
        rows.append(tuple(row[c] for c in RAW_TEXT_COLUMNS) + (snapshot,))
    return rows


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory):
    rng = random.Random(5)
    rows = []
    for snapshot in SNAPSHOTS:
        part = []
        for j in range(40):
            part += _job_rows(rng, f"J{j:03d}", snapshot, rng.randint(1, 3))
        part += _job_rows(rng, None, snapshot, 2)
        part += part[:3]
        # One program job holds a third of the export's rows.
        part += _job_rows(rng, "HOT-000042", snapshot, len(part) // 2)
        rows += part
    folder = str(tmp_path_factory.mktemp("skewed"))
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(2).write.parquet(f"{folder}/job_export.parquet")
    small = os.path.join(data_root, "sf0.001")
    for name in ("build_log", "forecast_month_store", "forecast_day_store"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


REPORTS = [
    "clean_jobs",
    "job_report",
    "lead_list",
    "operations_kpi",
    "job_detail",
    "phase_durations",
    "monthly_funnel",
    "run_rate_forecast",
    "forecast_history",
    "cohort_ticket_stats",
    "phase_duration_summary",
    "snapshot_inventory",
    "export_grain_duplicates",
    "snapshot_milestone_changes",
    "late_arriving_jobs",
    "label_variants",
    "estimator_scorecard",
    "quality_report",
]


@pytest.mark.parametrize("name", [n for n in REPORTS if n in oracle_queries()])
def test_report_on_skewed_export(spark, skewed_dir, name):
    fn = getattr(jobs, name)
    df = fn(spark, skewed_dir)
    cols, expected = duckdb_result(skewed_dir, oracle_queries()[name])
    problems = compare_rows(df.columns, [tuple(r) for r in df.collect()], cols, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", [n for n in REPORTS if n not in oracle_queries()])
def test_skewed_report_is_the_same_in_any_partitioning(spark, skewed_dir, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = getattr(jobs, name)(spark, skewed_dir)
            results.append((df.columns, [tuple(r) for r in df.collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0][1]
    problems = compare_rows(*results[0], *results[1])
    assert not problems, "\n".join(problems)
