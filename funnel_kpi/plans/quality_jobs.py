"""Declared data tests of the published tables, and the whole reporting refresh."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from funnel_kpi.operators import quality as Q
from funnel_kpi.operators.snapshots import trailing_months
from funnel_kpi.plans import models as M
from funnel_kpi.schema import (
    DEFAULT_BRANCH,
    FORECAST_DAY_KEYS,
    FORECAST_DAY_SCHEMA,
    FORECAST_MODES,
    FORECAST_MONTH_KEYS,
    FORECAST_MONTH_SCHEMA,
)
from funnel_kpi.sources import tables as S
from funnel_kpi.plans.forecast_jobs import seed_store
from funnel_kpi.plans.run import Run, build_log_table, forecast_day_store, forecast_month_store


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column of the stored forecast tables and the audit log."""
    return (
        Q.null_counts(forecast_month_store(spark, data_dir), "forecast_month_store")
        .unionByName(Q.null_counts(forecast_day_store(spark, data_dir), "forecast_day_store"))
        .unionByName(Q.null_counts(build_log_table(spark, data_dir), "build_log"))
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast modes outside the three accepted names, with row counts, in both stored tables."""
    return Q.accepted_values_violations(
        forecast_month_store(spark, data_dir), "forecast_month_store"
    ).unionByName(Q.accepted_values_violations(forecast_day_store(spark, data_dir), "forecast_day_store"))


def check_composite_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated dash-joined composite keys in both stored forecast tables."""
    return Q.composite_key_duplicates(
        forecast_month_store(spark, data_dir), "forecast_month_store", FORECAST_MONTH_KEYS
    ).unionByName(
        Q.composite_key_duplicates(forecast_day_store(spark, data_dir), "forecast_day_store", FORECAST_DAY_KEYS)
    )


MODES = {"forecast_mode": FORECAST_MODES}


# The eighteen declared tests of the published tables.
DECLARED_TESTS = {
    "phase_durations": dict(not_null=["job_number"]),
    "forecast_by_month": dict(
        not_null=["source", "forecast_mode"], accepted=MODES, unique=FORECAST_MONTH_KEYS
    ),
    "forecast_history": dict(not_null=["source", "forecast_mode"], accepted=MODES, unique=FORECAST_DAY_KEYS),
    "operations_kpi": dict(
        not_null=["month_date", "division", "bad_lead"], unique=["month_date", "division", "bad_lead"]
    ),
    "job_detail": dict(not_null=["division", "job_number"], unique=["division", "job_number"]),
    "published_leads": dict(not_null=["job_number", "branch"]),
}


def quality_tests(
    tables: dict[str, DataFrame], counted: dict[str, dict[str, int]] | None = None
) -> DataFrame:
    """The declared tests over the published tables, one failure count each.

    ``counted`` holds, per table, what was counted while it was written.
    """
    counted = counted or {}
    parts = [
        Q.data_tests(tables[model], model, **tests, counted=counted.get(model))
        for model, tests in DECLARED_TESTS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_report(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Run the declared data tests on freshly built published tables; report, never block."""
    run = Run(spark, data_dir, as_of, branch)
    base = S.stored(spark, run.base())
    report = S.stored(spark, M.job_report(base))
    forecast = S.stored(spark, run.forecast())
    tables = {
        "phase_durations": M.phase_durations(report),
        "operations_kpi": M.operations_kpi(report),
        "job_detail": M.job_detail(report),
        "published_leads": M.lead_list(base),
        "forecast_by_month": S.upsert_rows(
            forecast_month_store(spark, data_dir),
            trailing_months(forecast, run.as_of).select(*FORECAST_MONTH_SCHEMA.fieldNames()),
            FORECAST_MONTH_KEYS,
        ),
        "forecast_history": S.upsert_rows(
            forecast_day_store(spark, data_dir), M.forecast_log_rows(forecast, run.as_of), FORECAST_DAY_KEYS
        ),
    }
    return quality_tests(tables)


def refresh_reporting_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    warehouse: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The whole reporting refresh; returns the data-test results of the published tables.

    The clean table is written once, the enriched one is built from it, and every
    report reads that back, so the newest export is parsed once. Each published table is replaced in full and
    logged; both forecasts are upserted and logged; then the tests run on the
    stored tables, which are read again only for what was not counted while they were written.
    """
    run = Run(spark, data_dir, as_of, branch, warehouse, now)
    clean = S.write_table(run.clean(), run.path("clean_jobs"))
    enriched = S.write_table(M.enriched_jobs(clean, run.as_of, branch), run.path("enriched_jobs"))
    report = S.stored(spark, M.job_report(enriched))
    reports = {
        "phase_durations": M.phase_durations(report),
        "operations_kpi": M.operations_kpi(report),
        "job_detail": M.job_detail(report),
        "published_leads": M.lead_list(enriched),
    }
    stored = {
        name: run.publish(name, rows, Q.failing_rows(**DECLARED_TESTS[name])) for name, rows in reports.items()
    }
    forecast = run.publish("forecast_run_rate", run.forecast())
    month_path = seed_store(run, "forecast_by_month", forecast_month_store(spark, data_dir), "week_date")
    S.upsert_table(
        spark,
        trailing_months(forecast, run.as_of),
        month_path,
        FORECAST_MONTH_SCHEMA,
        FORECAST_MONTH_KEYS,
        "week_date",
    )
    day_path = seed_store(run, "forecast_history", forecast_day_store(spark, data_dir), "day_forecast")
    S.upsert_table(
        spark, M.forecast_log_rows(forecast, run.as_of), day_path, FORECAST_DAY_SCHEMA, FORECAST_DAY_KEYS, "day_forecast"
    )
    stored["forecast_by_month"] = S.read_table(spark, month_path, FORECAST_MONTH_SCHEMA)
    stored["forecast_history"] = S.read_table(spark, day_path, FORECAST_DAY_SCHEMA)
    run.record("forecast_by_month", stored["forecast_by_month"].count())
    run.record("forecast_history", stored["forecast_history"].count())
    return quality_tests(stored, run.counted)
