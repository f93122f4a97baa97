"""Reports and forecasts over all branches, each read from its own export.

Branches number their jobs themselves, so equal job numbers of two branches are different jobs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnel_kpi.functions import dates as D
from funnel_kpi.operators.repeated_leads import repeated_leads
from funnel_kpi.operators.snapshots import trailing_months
from funnel_kpi.plans import models as M
from funnel_kpi.plans.forecast_jobs import seed_store
from funnel_kpi.plans.run import Run, build_log_table, forecast_day_store, forecast_month_store
from funnel_kpi.schema import (
    FORECAST_DAY_KEYS,
    FORECAST_DAY_SCHEMA,
    FORECAST_MONTH_KEYS,
    FORECAST_MONTH_SCHEMA,
    PROD_DATASET,
)
from funnel_kpi.sources import tables as S
from funnel_kpi.sources.commits import Change


def forecast_all_branches(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    warehouse: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Forecast every branch and bring both stored forecast tables up to date in one step.

    The run date is the newest export date of all branches unless given. The forecasts of all
    branches are finished before any table changes; then the run-rate table, the monthly and the
    daily forecasts and the audit log become current together, or none of them does. Returns the
    monthly table.
    """
    runs = Run.of_branches(spark, data_dir, as_of, warehouse)
    as_of = as_of or max(run.newest for run in runs if run.newest)
    funnels = [M.monthly_funnel(run.export, as_of, run.branch) for run in runs]
    forecasts = [M.run_rate_forecast(funnel, as_of) for funnel in funnels]
    forecast = S.stored(spark, reduce(DataFrame.unionByName, forecasts))

    first = runs[0]
    months = seed_store(first, "forecast_by_month", forecast_month_store(spark, data_dir), "week_date")
    days = seed_store(first, "forecast_history", forecast_day_store(spark, data_dir), "day_forecast")
    change = Change(spark)
    change.replace_table(forecast, first.path("forecast_run_rate"))
    S.prepare_upsert(
        change, trailing_months(forecast, as_of), months, FORECAST_MONTH_SCHEMA, FORECAST_MONTH_KEYS, "week_date"
    )
    S.prepare_upsert(
        change, M.forecast_log_rows(forecast, as_of), days, FORECAST_DAY_SCHEMA, FORECAST_DAY_KEYS, "day_forecast"
    )
    log = S.stored_log(spark, first.log_path(), build_log_table(spark, data_dir))
    for table, rows in (
        ("forecast_run_rate", forecast),
        ("forecast_by_month", S.read_prepared(change, months, FORECAST_MONTH_SCHEMA)),
        ("forecast_history", S.read_prepared(change, days, FORECAST_DAY_SCHEMA)),
    ):
        log = S.audit_build(log, PROD_DATASET, table, rows.count(), now or first.now)
    change.replace_table(log.coalesce(1), first.log_path())
    change.commit()
    return S.read_table(spark, months, FORECAST_MONTH_SCHEMA)


def cohort_maturity(clean: DataFrame, source: str, newest: dt.date | None) -> DataFrame:
    """How many of each received month's jobs were won by the end of every month since.

    A job counts in the month of its earliest received date and is won from the month of its
    earliest authorization or start on, but not before it counts. Months run to that of
    ``newest``; those without new wins have a row as well.
    """
    won = F.least("date_of_work_authorization", "date_started")
    last = D.month_start(F.lit(newest).cast("date"))
    jobs = (
        clean.where(F.col("job_number").isNotNull())
        .groupBy("job_number")
        .agg(D.month_start(F.min("date_received")).alias("cohort_month"), D.month_start(F.min(won)).alias("won"))
        .where(F.col("cohort_month") <= last)
    )
    cohorts = jobs.groupBy("cohort_month", F.greatest("cohort_month", "won").alias("month")).agg(
        F.count("*").alias("jobs"), F.count("won").alias("wins")
    )
    # One map per cohort, from month to the jobs won in it, keeps the triangle free of joins.
    per_cohort = cohorts.groupBy("cohort_month").agg(
        F.sum("jobs").alias("leads"),
        F.map_from_entries(F.collect_list(F.struct("month", "wins"))).alias("wins"),
    )
    months = F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    return (
        per_cohort.select("cohort_month", "leads", "wins", months)
        .withColumn("wins", F.sum(F.coalesce(F.try_element_at("wins", F.col("month")), F.lit(0))).over(so_far))
        .select(
            F.lit(source).alias("source"),
            "cohort_month",
            "month",
            "leads",
            "wins",
            (F.col("wins") / F.col("leads")).alias("win_pct"),
        )
    )


def lead_cohort_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, how each month's leads turned into wins as the months passed.

    Every branch is read at its own newest export, up to that export's month.
    """
    runs = Run.of_branches(spark, data_dir)
    parts = [cohort_maturity(run.clean(), run.branch, run.newest) for run in runs]
    return reduce(DataFrame.unionByName, parts)


def branch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of every branch at its own newest export, with the branch as ``source``."""
    runs = Run.of_branches(spark, data_dir)
    return reduce(DataFrame.unionByName, [run.clean().withColumn("source", F.lit(run.branch)) for run in runs])


def duplicate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads entered more than once, in one branch or in several, with the first entry of each."""
    return repeated_leads(spark, branch_rows(spark, data_dir))
