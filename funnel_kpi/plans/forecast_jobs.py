"""The monthly funnel, the run-rate forecast and the stored forecast tables, with replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.operators.forecast import rank_months, scenario_rates
from funnel_kpi.operators.reshape import month_filler
from funnel_kpi.operators.snapshots import trailing_months
from funnel_kpi.plans import models as M
from funnel_kpi.schema import (
    DEFAULT_BRANCH,
    FORECAST_DAY_KEYS,
    FORECAST_DAY_SCHEMA,
    FORECAST_MONTH_KEYS,
    FORECAST_MONTH_SCHEMA,
    SNAPSHOT_COL,
)
from funnel_kpi.sources import tables as S
from funnel_kpi.plans.run import Run, forecast_day_store, forecast_month_store


def monthly_funnel(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Jobs, wins and won revenue per activity month over every export, with the run-month filler."""
    return Run(spark, data_dir, as_of, branch).funnel()


def monthly_funnel_latest_only(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """The monthly funnel over the newest export only, so revenue is not counted once per export."""
    run = Run(spark, data_dir, as_of, branch)
    return run.funnel(run.latest())


def current_month_filler(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    guard: str = "sum",
) -> DataFrame:
    """The zero row standing in for the run month when the funnel has none yet."""
    run = Run(spark, data_dir, as_of, branch)
    return month_filler(M.monthly_funnel_counts(run.export, branch), run.as_of, guard)


def trailing_twelve_months(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Monthly funnel rows from 12 calendar months before the run date on."""
    run = Run(spark, data_dir, as_of, branch)
    return trailing_months(run.funnel(), run.as_of)


def month_rankings(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Each source's recent months ranked by win rate and by recency."""
    run = Run(spark, data_dir, as_of, branch)
    return rank_months(trailing_months(run.funnel(), run.as_of)).select(
        "source", "week_date", "jobs", "wins", "win_pct", "best_month", "last_month"
    )


def scenario_rates_by_source(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Per source and scenario: months picked, their mean win rate and mean ticket."""
    run = Run(spark, data_dir, as_of, branch)
    return scenario_rates(rank_months(trailing_months(run.funnel(), run.as_of)))


def run_rate_forecast(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Each source's newest month projected under the three scenarios."""
    return Run(spark, data_dir, as_of, branch).forecast()


def run_month_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the run month's forecast, which mistyped future closing dates can't displace."""
    run = Run(spark, data_dir, as_of, branch, warehouse)
    funnel = M.monthly_funnel_counts(run.export, branch)
    return run.publish("run_month_forecast", M.run_month_forecast(funnel, run.as_of, branch))


def seed_store(run: Run, name: str, store: DataFrame, partition_by: str) -> str:
    """Copy a stored forecast table into this run's warehouse as the upsert target."""
    path = run.path(name)
    if not S.table_exists(run.spark, path):
        S.write_table(store, path, partition_by)
    return path


def forecast_by_month(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    warehouse: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert the run-rate forecast into the monthly forecast table, keyed by source, mode and month.

    Without ``target``, the stored table of the input folder is copied into the
    warehouse first and upserted there. Only months receiving new rows are rewritten.
    """
    run = Run(spark, data_dir, as_of, branch, warehouse)
    path = target or seed_store(run, "forecast_by_month", forecast_month_store(spark, data_dir), "week_date")
    new = trailing_months(run.forecast(), run.as_of)
    S.upsert_table(spark, new, path, FORECAST_MONTH_SCHEMA, FORECAST_MONTH_KEYS, "week_date")
    return S.read_table(spark, path, FORECAST_MONTH_SCHEMA)


def forecast_history(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    warehouse: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert today's forecast per source and mode into the daily forecast log."""
    run = Run(spark, data_dir, as_of, branch, warehouse)
    path = target or seed_store(run, "forecast_history", forecast_day_store(spark, data_dir), "day_forecast")
    new = M.forecast_log_rows(run.forecast(), run.as_of)
    S.upsert_table(spark, new, path, FORECAST_DAY_SCHEMA, FORECAST_DAY_KEYS, "day_forecast")
    return S.read_table(spark, path, FORECAST_DAY_SCHEMA)


def full_refresh_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the monthly forecast table from this run alone, discarding stored history."""
    run = Run(spark, data_dir, as_of, branch, warehouse)
    path = run.path("forecast_by_month")
    S.write_table(run.forecast().select(*FORECAST_MONTH_SCHEMA.fieldNames()), path, "week_date")
    return S.read_table(spark, path, FORECAST_MONTH_SCHEMA)


def _replay(
    run: Run,
    path: str,
    progress: str,
    schema,
    keys: list[str],
    partition_by: str,
    new_rows,
) -> None:
    """Upsert each export date's forecast in date order, resuming after the last finished date.

    The forecasts of all unfinished dates, each seeing only the exports taken on or before its
    date, are computed in one distributed pass of this run and stored; the loop then applies
    one small upsert per date. A finished date is recorded in ``progress`` after its upsert; an
    interrupted step is simply redone, which the idempotent upsert allows. Exports that arrive
    between two runs are replayed by the later one.
    """
    spark = run.spark
    done: set[dt.date] = set()
    if S.table_exists(spark, progress):
        done = {r[0] for r in spark.read.schema("finished date").parquet(progress).collect()}
    dates = {r[0] for r in run.export.select(SNAPSHOT_COL).distinct().collect()}
    todo = sorted(dates - done)
    if not todo:
        return
    funnels = M.monthly_funnel_by_run_date(run.export, run.branch)
    due = F.col("as_of").isin(todo)
    forecasts = S.stored(spark, M.run_rate_forecast_by_run_date(funnels).where(due))
    for d in todo:
        forecast = forecasts.where(F.col("as_of") == F.lit(d)).drop("as_of")
        S.upsert_table(spark, new_rows(forecast, d), path, schema, keys, partition_by)
        spark.createDataFrame([(d,)], "finished date").write.mode("append").parquet(progress)


def replay_forecast_history(
    spark: SparkSession,
    data_dir: str,
    branch: str = DEFAULT_BRANCH,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the daily forecast log by replaying every export date in order."""
    run = Run(spark, data_dir, branch=branch, warehouse=warehouse)
    path = seed_store(run, "forecast_history", forecast_day_store(spark, data_dir), "day_forecast")
    _replay(
        run,
        path,
        run.path("forecast_history_replayed"),
        FORECAST_DAY_SCHEMA,
        FORECAST_DAY_KEYS,
        "day_forecast",
        lambda f, d: M.forecast_log_rows(f, d),
    )
    return S.read_table(spark, path, FORECAST_DAY_SCHEMA)


def replay_forecast_by_month(
    spark: SparkSession,
    data_dir: str,
    branch: str = DEFAULT_BRANCH,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the monthly forecast table by replaying every export date in order."""
    run = Run(spark, data_dir, branch=branch, warehouse=warehouse)
    path = seed_store(run, "forecast_by_month", forecast_month_store(spark, data_dir), "week_date")
    _replay(
        run,
        path,
        run.path("forecast_by_month_replayed"),
        FORECAST_MONTH_SCHEMA,
        FORECAST_MONTH_KEYS,
        "week_date",
        lambda f, d: trailing_months(f, d),
    )
    return S.read_table(spark, path, FORECAST_MONTH_SCHEMA)
