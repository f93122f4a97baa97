"""Row-level measures of the clean jobs: gaps, buckets, flags and positive amounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.functions import dates as D
from funnel_kpi.functions import flags as FL
from funnel_kpi.operators.snapshots import retain_years
from funnel_kpi.plans import models as M
from funnel_kpi.schema import SNAPSHOT_COL
from funnel_kpi.plans.run import Run, export_table


# Columns that identify a clean job row in row-level outputs.
ROW_IDS = ["job_number", "invoice_number"]


def milestone_phase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine milestone gaps and received-to-furthest, in day and hour boundaries crossed."""
    clean = Run(spark, data_dir).clean()
    return clean.select(*ROW_IDS, *[v.alias(k) for k, v in M.phase_gaps().items()])


def calendar_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday week, month and year of the received and started dates."""
    clean = Run(spark, data_dir).clean()
    return clean.select(
        *ROW_IDS,
        D.week_start("date_received").alias("week_date_received"),
        D.week_start("date_started").alias("week_date_started"),
        D.month_start("date_received").alias("month_date_received"),
        D.month_start("date_started").alias("month_date_started"),
        D.year_of("date_received").alias("year_date_received"),
        D.year_of("date_started").alias("year_date_started"),
    )


def activity_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month each export row counts in for the monthly funnel: closing month, else start month."""
    export = M.require_parseable(export_table(spark, data_dir), ["date_started"])
    return export.select(
        SNAPSHOT_COL,
        "job_number",
        "invoice_number",
        D.month_start(
            F.coalesce(M.parse_datetime("date_closed"), M.parse_datetime("date_started"))
        ).alias("activity_month"),
    )


def job_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win, loss, pending, in-progress and incomplete flags under the three rule sets."""
    clean = Run(spark, data_dir).clean()
    base, report, monthly = (FL.status_flags(r) for r in ("base", "report", "monthly"))
    return clean.select(
        *ROW_IDS,
        base["is_win"].alias("is_win"),
        base["is_loss"].alias("is_loss_base"),
        report["is_loss"].alias("is_loss_report"),
        monthly["is_loss"].alias("is_loss_monthly"),
        base["is_pending"].alias("is_pending"),
        base["is_inprogress"].alias("is_inprogress_base"),
        monthly["is_inprogress"].alias("is_inprogress_monthly"),
        base["is_incomplete"].alias("is_incomplete_base"),
        monthly["is_incomplete"].alias("is_incomplete_monthly"),
    )


def milestone_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion steps reached, the data-issue flag and five missing-milestone indicators."""
    clean = Run(spark, data_dir).clean()
    conv = FL.conversion_flags()
    return clean.select(
        *ROW_IDS,
        conv["lead_to_contact"].alias("lead_to_contact"),
        conv["lead_to_inspect"].alias("lead_to_inspect"),
        FL.data_issue_flag().alias("data_issue"),
        *[v.alias(k) for k, v in FL.empty_indicators().items()],
    )


def bad_lead_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that were never real jobs (completion code in reconstruction, ``bad`` loss type elsewhere)."""
    clean = Run(spark, data_dir).clean()
    return clean.select(
        *ROW_IDS,
        "division",
        "job_completion_percentage",
        "secondary_loss_type",
        FL.bad_lead_flag().alias("bad_lead"),
    )


def positive_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive invoice amounts, overall and for started jobs, for ticket statistics."""
    clean = Run(spark, data_dir).clean()
    return clean.select(
        *ROW_IDS,
        "total_invoiced",
        FL.positive_amount().alias("total_invoiced_norm"),
        FL.won_positive_amount().alias("win_total_invoiced_norm"),
    )


def retain_recent_years(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Clean rows received in the run year or the five before it."""
    run = Run(spark, data_dir, as_of)
    return retain_years(run.clean(), run.as_of).select("job_number", "invoice_number", "date_received")
