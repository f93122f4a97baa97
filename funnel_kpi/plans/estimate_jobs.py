"""Bounded-error estimates for cheap monitoring at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.operators import approx as A
from funnel_kpi.plans import models as M
from funnel_kpi.schema import DEFAULT_BRANCH
from funnel_kpi.plans.run import Run, export_table


def approx_monthly_distinct_jobs(
    spark: SparkSession, data_dir: str, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Estimated distinct jobs and winning jobs per activity month (within a few percent)."""
    rows = M.funnel_rows(export_table(spark, data_dir))
    return A.approx_distinct_jobs(rows, ["week_date"]).select(
        F.lit(branch).alias("source"), "week_date", "approx_jobs", "approx_wins"
    )


def approx_cohort_median_ticket(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Estimated median positive invoice per received-month cohort, with the exact value count."""
    base = Run(spark, data_dir, as_of).base()
    q = A.approx_quantiles(base, ["month_date_received"], "total_invoiced_norm", [0.5])
    return q.select(
        F.col("month_date_received").alias("month_start"),
        F.col("_count").alias("values"),
        F.col("_q")[0].alias("approx_median"),
    )


def approx_phase_hours_quantiles(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile hours of each phase."""
    phases = M.phase_durations(Run(spark, data_dir, as_of).report())
    q = A.approx_quantiles(phases, ["phase"], "days", [0.5, 0.9, 0.99])
    return q.select(
        "phase",
        F.col("_count").alias("measured"),
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
    )
