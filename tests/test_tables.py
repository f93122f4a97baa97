"""Multi-run behaviour of the sinks: upserts, the audit log, ingestion and data tests.

All job data in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from funnel_kpi.operators import quality as Q
from funnel_kpi.plans import jobs
from funnel_kpi.plans import models as M
from funnel_kpi.plans.report_jobs import forecast_accuracy
from funnel_kpi.schema import (
    FORECAST_DAY_KEYS,
    FORECAST_DAY_SCHEMA,
    FORECAST_MONTH_KEYS,
    FORECAST_MONTH_SCHEMA,
)
from funnel_kpi.sources import tables as S
from funnel_kpi.sources.export import ingest_export, partition_dates, read_export
from tests.builders import export_rows, funnel_rows

JUNE = [
    ("S", "2024-04-01", 10, 4, 0.0, 1000.0),
    ("S", "2024-05-01", 10, 5, 0.0, 3000.0),
    ("S", "2024-06-01", 5, 1, 0.0, 500.0),
]
JULY = JUNE + [("S", "2024-07-01", 4, 2, 0.0, 800.0)]


def test_forecast_tables_over_runs(spark, scratch):
    month_path, day_path = f"{scratch}/by_month", f"{scratch}/history"
    runs = [
        (dt.date(2024, 6, 10), JUNE),
        (dt.date(2024, 6, 10), JUNE),
        (dt.date(2024, 6, 11), JUNE),
        (dt.date(2024, 7, 1), JULY),
    ]
    month_counts, day_counts = [], []
    for as_of, rows in runs:
        forecast = M.run_rate_forecast(funnel_rows(spark, rows), as_of)
        S.upsert_table(spark, forecast, month_path, FORECAST_MONTH_SCHEMA, FORECAST_MONTH_KEYS, "week_date")
        S.upsert_table(
            spark, M.forecast_log_rows(forecast, as_of), day_path, FORECAST_DAY_SCHEMA, FORECAST_DAY_KEYS, "day_forecast"
        )
        month_counts.append(S.read_table(spark, month_path, FORECAST_MONTH_SCHEMA).count())
        day_counts.append(S.read_table(spark, day_path, FORECAST_DAY_SCHEMA).count())
    assert month_counts == [3, 3, 3, 6]
    assert day_counts == [3, 3, 6, 9]
    june = S.read_table(spark, month_path, FORECAST_MONTH_SCHEMA).where(
        F.col("week_date") == dt.datetime(2024, 6, 1)
    )
    assert {r.days_to_date for r in june.collect()} == {11}


def test_upsert_keeps_dirty_rows_and_repeated_keys(spark):
    target = spark.createDataFrame(
        [("a", "k", 1), ("a", "k", 2), (None, "k", 3), ("b", "k", 4)], "s string, m string, v int"
    )
    new = spark.createDataFrame([("a", "k", 9), (None, "k", 8), ("c", "k", 7)], "s string, m string, v int")
    got = sorted(S.upsert_rows(target, new, ["s", "m"]).collect(), key=lambda r: (str(r.s), r.v))
    assert [tuple(r) for r in got] == [
        (None, "k", 3),
        (None, "k", 8),
        ("a", "k", 9),
        ("a", "k", 9),
        ("b", "k", 4),
        ("c", "k", 7),
    ]


def test_audit_log_over_builds(spark, scratch):
    path = f"{scratch}/log"
    now = dt.datetime(2024, 6, 10, 6, 0, tzinfo=dt.timezone.utc)
    diffs = []
    for n in (10, 14, 9):
        S.record_build(spark, path, "prod_dashboard", "t", n, now)
        row = S.read_table(spark, path, S.BUILD_LOG_SCHEMA).first()
        diffs.append((row.rows, row.diff_last_run))
    assert diffs == [(10, 0), (14, -4), (9, 5)]


def test_audit_updates_every_exact_match_only(spark):
    log = spark.createDataFrame(
        [
            ("prod_dashboard", "published_leads", None, 100, 0),
            ("prod_dashboard", "published_leads", None, 90, 0),
            ("prod_dashboard", "Published_Leads", None, 80, 0),
            ("prod_dashboard", "job_detail", None, None, None),
        ],
        S.BUILD_LOG_SCHEMA,
    )
    now = dt.datetime(2024, 6, 10, 6, 0, tzinfo=dt.timezone.utc)
    out = S.audit_build(log, "prod_dashboard", "published_leads", 95, now).collect()
    got = sorted((r.table, r.rows, r.diff_last_run, r.last_build is not None) for r in out)
    assert got == [
        ("Published_Leads", 80, 0, False),
        ("job_detail", None, None, False),
        ("published_leads", 95, -5, True),
        ("published_leads", 95, 5, True),
    ]
    inserted = S.audit_build(log, "prod_dashboard", "new_table", 7, now).where(F.col("table") == "new_table")
    assert [(r.rows, r.diff_last_run) for r in inserted.collect()] == [(7, 0)]


def test_ingest_rerun_gives_same_rows(spark, scratch):
    rows = [
        {"job_number": "J1", "snapshot_date": dt.date(2024, 5, 1), "division": " water"},
        {"job_number": "J1", "snapshot_date": dt.date(2024, 5, 1), "division": " water"},
        {"job_number": "J2", "snapshot_date": dt.date(2024, 6, 1), "job_name": None},
    ]
    export = export_rows(spark, rows)
    target = f"{scratch}/export"
    ingest_export(export.where(F.col("snapshot_date") == dt.date(2024, 5, 1)), target)
    ingest_export(export, target)
    ingest_export(export, target)
    stored = sorted(tuple(r) for r in read_export(spark, target).collect())
    assert stored == sorted(tuple(r) for r in export.collect())


def test_data_tests_on_seeded_violations(spark):
    df = spark.createDataFrame(
        [("a", "1", "Other"), ("a", "1", None), (None, "1", "Best Month"), (None, "1", "Last Month"),
         ("a-b", "c", "Last Month"), ("a", "b-c", "Last Month")],
        "source string, forecast_mode string, mode string",
    )
    res = {
        (r.test, r.column_name): r.failures
        for r in Q.data_tests(
            df,
            "m",
            not_null=["source"],
            accepted={"mode": ("Last Month", "Best Month", "Trailing 3 Months")},
            unique=["source", "forecast_mode"],
        ).collect()
    }
    assert res == {
        ("not_null", "source"): 2,
        ("accepted_values", "mode"): 1,
        ("unique", "source,forecast_mode"): 2,
    }


def test_stored_forecast_checks(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    modes = {(r.table_name, r.forecast_mode) for r in jobs.check_accepted_values(spark, data_dir).collect()}
    assert all(m not in ("Last Month", "Best Month", "Trailing 3 Months") for _, m in modes)
    nulls = jobs.check_not_null(spark, data_dir)
    assert nulls.count() == 20 + 6 + 5


def test_newest_export_from_partition_folders(spark, scratch):
    rows = [
        {"job_number": "J1", "snapshot_date": dt.date(2024, 5, 1)},
        {"job_number": "J2", "snapshot_date": dt.date(2024, 6, 1)},
    ]
    target = f"{scratch}/job_export.parquet"
    ingest_export(export_rows(spark, rows), target)
    assert partition_dates(spark, target) == [dt.date(2024, 5, 1), dt.date(2024, 6, 1)]
    assert jobs.Run(spark, scratch).newest == dt.date(2024, 6, 1)
    assert partition_dates(spark, f"{scratch}/missing") == []


def test_forecast_accuracy_against_actual_months(spark, scratch):
    snap = dt.date(2024, 6, 10)
    export = export_rows(
        spark,
        [
            {"job_number": "J1", "date_started": "2024-04-02", "date_closed": "2024-04-15", "total_invoiced": "$100.00"},
            {"job_number": "J2", "date_started": "2024-05-03", "total_invoiced": "$50.00"},
            {"job_number": "J3", "date_received": "2024-05-20"},
        ],
        snapshot=snap,
    )
    export.write.parquet(f"{scratch}/job_export.parquet")

    def stored(source, month, mode, wins, revenue):
        row = dict.fromkeys(FORECAST_MONTH_SCHEMA.fieldNames())
        row.update(source=source, week_date=dt.datetime.fromisoformat(month), forecast_mode=mode,
                   wins_in_month=wins, total_invoiced_in_month=revenue)
        return tuple(row[c] for c in FORECAST_MONTH_SCHEMA.fieldNames())

    spark.createDataFrame(
        [
            stored("Northside", "2024-04-01", "Last Month", 2.0, 150.0),
            stored("Northside", "2024-05-01", "Best Month", 1.0, 40.0),
            stored("Northside", "2024-03-01", "Trailing 3 Months", 3.0, 10.0),
            stored("Northside", "2024-06-01", "Last Month", 9.0, 9.0),
            stored("Lakeshore", "2024-04-01", "Last Month", 5.0, 5.0),
        ],
        FORECAST_MONTH_SCHEMA,
    ).write.parquet(f"{scratch}/forecast_month_store.parquet")
    got = {
        (r.forecast_mode, r.week_date.month): (r.actual_wins, r.wins_error, r.actual_revenue, r.revenue_error)
        for r in forecast_accuracy(spark, scratch, as_of=snap).collect()
    }
    assert got == {
        ("Last Month", 4): (1, 1.0, 100.0, 50.0),
        ("Best Month", 5): (1, 0.0, 50.0, -10.0),
        ("Trailing 3 Months", 3): (0, 3.0, 0.0, 10.0),
    }


def test_counts_collected_while_writing(spark, scratch):
    rows = [("a", "Best Month"), (None, "Other"), ("b", "Other"), ("b", None)]
    df = spark.createDataFrame(rows, "source string, mode string").repartition(3)
    tests = dict(not_null=["source", "mode"], accepted={"mode": ("Best Month",), "source": ("a", "b")})
    stored, counted = S.write_counted(df, f"{scratch}/t", Q.failing_rows(**tests))
    assert counted == {
        "rows": 4,
        "not_null source": 1,
        "not_null mode": 1,
        "accepted_values mode": 2,
        "accepted_values source": 0,
    }
    assert stored.count() == 4
    plain = Q.data_tests(stored, "t", **tests, unique=["source"])
    saved = Q.data_tests(stored, "t", **tests, unique=["source"], counted=counted)
    assert saved.schema.simpleString() == plain.schema.simpleString()
    assert sorted(saved.collect()) == sorted(plain.collect())


def test_settled_tests_do_not_read_the_table(spark, scratch):
    df = spark.createDataFrame([("a",), (None,)], "source string")
    stored, counted = S.write_counted(df, f"{scratch}/t", Q.failing_rows(not_null=["source"]))
    saved = Q.data_tests(stored, "t", not_null=["source"], counted=counted)
    assert not saved.inputFiles()
    assert [r.failures for r in saved.collect()] == [1]


def test_counts_of_empty_tables(spark, scratch):
    df = spark.createDataFrame([("a",)], "source string")
    for name, empty in {"known": df.limit(0), "found": df.where("source > 'a'")}.items():
        stored, counted = S.write_counted(empty, f"{scratch}/{name}", Q.failing_rows(not_null=["source"]))
        assert counted == {"rows": 0, "not_null source": 0}
        assert stored.count() == 0
