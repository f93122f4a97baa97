"""Reports over all branches and the outlook of open leads, by hand. All job data is made up."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from funnel_kpi.plans.branch_jobs import forecast_all_branches, lead_cohort_maturity
from funnel_kpi.plans.forecast_jobs import forecast_by_month
from funnel_kpi.plans.report_jobs import open_lead_outlook
from funnel_kpi.schema import FORECAST_DAY_SCHEMA, FORECAST_MONTH_SCHEMA
from funnel_kpi.sources import tables as S
from tests.builders import export_rows

DAY = dt.date(2024, 6, 10)


def _land(spark, root, rows, name="job_export"):
    export_rows(spark, rows, DAY).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def _job(number, received, started="null", **more):
    return {"job_number": number, "date_received": received, "date_started": started, **more}


def test_cohorts_fill_months_without_wins(spark, scratch):
    rows = [
        _job("1", "2024-03-02", "2024-05-01"), _job("1", "2024-03-01", "2024-05-20"), _job("2", "2024-03-09"),
        _job("3", "2024-03-30", "2024-02-01"), _job("4", "2024-03-30", "2024-07-01"), _job("5", "2024-07-01"),
        _job("6", "null", "2024-04-01"),
    ]
    _land(spark, scratch, rows)
    _land(spark, scratch, [_job("1", "2024-06-01", date_of_work_authorization="2024-06-02")], "lakeshore_export")
    got = sorted((r[0], r[1].month, r[2].month, *r[3:]) for r in lead_cohort_maturity(spark, scratch).collect())
    assert got == [
        ("Lakeshore", 6, 6, 1, 1, 1.0),
        ("Northside", 3, 3, 4, 1, 0.25), ("Northside", 3, 4, 4, 1, 0.25),
        ("Northside", 3, 5, 4, 2, 0.5), ("Northside", 3, 6, 4, 2, 0.5),
    ]


def test_outlook_of_leads_that_skipped_stages(spark, scratch):
    sent = {"date_estimate_sent": "2024-04-03"}
    rows = [
        _job("open1", "2024-04-01", division="water", **sent),  # never contacted or inspected
        _job("open2", "2024-04-01", division="water"),
        _job("won", "2024-04-01", "2024-04-09", division="water", total_invoiced="$90.00", **sent),
        _job("won", "2024-04-01", "2024-04-09", division="water", total_invoiced="-$10.00"),
        _job("lost", "2024-04-01", division="water", date_closed="2024-05-01", total_invoiced="$7.00"),
        _job("other", "2024-04-01", division=None),
    ]
    _land(spark, scratch, rows)
    got = sorted((tuple(r) for r in open_lead_outlook(spark, scratch).collect()), key=str)
    assert got == [
        ("water", "estimate_sent", 1, 1, 1, 1.0, 90.0, 1.0, 90.0),
        ("water", "received", 1, 2, 1, 0.5, 90.0, 0.5, 45.0),
        (None, "received", 1, 0, 0, None, None, None, None),
    ]


def _tables(spark, warehouse):
    names = {
        "forecast_by_month": FORECAST_MONTH_SCHEMA,
        "forecast_history": FORECAST_DAY_SCHEMA,
        "build_log": S.BUILD_LOG_SCHEMA,
    }
    return {n: sorted(map(str, S.read_table(spark, f"{warehouse}/{n}", s).collect())) for n, s in names.items()}


def test_all_branches_change_the_stored_forecasts_together(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    stored = forecast_all_branches(spark, source, warehouse=f"{scratch}/w", now=dt.datetime(2027, 1, 5))
    alone = forecast_by_month(spark, source)
    north = [sorted(str(r) for r in t.where("source = 'Northside'").collect()) for t in (stored, alone)]
    assert north[0] == north[1]
    before = _tables(spark, f"{scratch}/w")
    assert sum("forecast_" in row for row in before["build_log"]) >= 3
    forecast_all_branches(spark, source, warehouse=f"{scratch}/w", now=dt.datetime(2027, 1, 5))
    again = _tables(spark, f"{scratch}/w")
    assert {n: rows for n, rows in again.items() if n != "build_log"} == {
        n: rows for n, rows in before.items() if n != "build_log"
    }

    for name in ("job_export", "forecast_day_store", "forecast_month_store", "build_log"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    _land(spark, scratch, [_job("1", "soon")], "lakeshore_export")
    with pytest.raises((PySparkException, Py4JJavaError)):
        forecast_all_branches(spark, scratch, warehouse=f"{scratch}/w")
    assert _tables(spark, f"{scratch}/w") == again
