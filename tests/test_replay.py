"""Replaying export dates: the one-pass computation equals recomputing each date from scratch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from funnel_kpi.operators.snapshots import exports_up_to
from funnel_kpi.plans import jobs
from funnel_kpi.plans import models as M
from funnel_kpi.plans.forecast_jobs import seed_store
from funnel_kpi.plans.run import Run, forecast_day_store
from funnel_kpi.schema import FORECAST_DAY_KEYS, FORECAST_DAY_SCHEMA
from funnel_kpi.sources import tables as S
from tests.compare import compare_rows


def _same(a, b):
    return not compare_rows(a.columns, a.collect(), b.columns, b.collect())


def test_funnel_and_forecast_by_run_date_equal_per_date_runs(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        if not os.path.isdir(data_dir):
            data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
        export = jobs.export_table(spark, data_dir)
        funnels = M.monthly_funnel_by_run_date(export)
        forecasts = M.run_rate_forecast_by_run_date(funnels)
        for (d,) in export.select("snapshot_date").distinct().collect():
            visible = exports_up_to(export, d)
            funnel = M.monthly_funnel(visible, d)
            assert _same(funnel, funnels.where(F.col("as_of") == d).drop("as_of")), (folder, d)
            forecast = M.run_rate_forecast(funnel, d)
            assert _same(forecast, forecasts.where(F.col("as_of") == d).drop("as_of")), (folder, d)


def test_replay_history_equals_step_by_step_and_resumes(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    replayed = jobs.replay_forecast_history(spark, data_dir, warehouse=f"{scratch}/a")
    # Step by step: one forecast_history run per export date, each on the exports up to that date.
    run = jobs.Run(spark, data_dir, warehouse=f"{scratch}/b")
    path = f"{scratch}/b/log"
    S.write_table(jobs.forecast_day_store(spark, data_dir), path, "day_forecast")
    for d in sorted(r[0] for r in run.export.select("snapshot_date").distinct().collect()):
        forecast = M.run_rate_forecast(M.monthly_funnel(exports_up_to(run.export, d), d), d)
        S.upsert_table(
            spark, M.forecast_log_rows(forecast, d), path, FORECAST_DAY_SCHEMA, FORECAST_DAY_KEYS, "day_forecast"
        )
    assert _same(replayed, S.read_table(spark, path, FORECAST_DAY_SCHEMA))
    again = jobs.replay_forecast_history(spark, data_dir, warehouse=f"{scratch}/a")
    assert _same(again, replayed)


def test_replay_resumes_after_a_stop(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    full = jobs.replay_forecast_history(spark, data_dir, warehouse=f"{scratch}/full").collect()
    # A run stopped after its first three export dates: their upserts and markers are stored.
    run = Run(spark, data_dir, warehouse=f"{scratch}/stopped")
    path = seed_store(run, "forecast_history", forecast_day_store(spark, data_dir), "day_forecast")
    progress = run.path("forecast_history_replayed")
    dates = sorted(r[0] for r in run.export.select("snapshot_date").distinct().collect())
    for d in dates[:3]:
        forecast = M.run_rate_forecast(M.monthly_funnel(exports_up_to(run.export, d), d), d)
        S.upsert_table(
            spark, M.forecast_log_rows(forecast, d), path, FORECAST_DAY_SCHEMA, FORECAST_DAY_KEYS, "day_forecast"
        )
        spark.createDataFrame([(d,)], "finished date").write.mode("append").parquet(progress)
    resumed = jobs.replay_forecast_history(spark, data_dir, warehouse=f"{scratch}/stopped")
    assert not compare_rows(resumed.columns, resumed.collect(), resumed.columns, full)
