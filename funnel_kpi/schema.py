"""Column layout of the raw job export and the typed tables built from it.

The export is a text dump of the job-management system: 50 string columns,
one row per job and invoice, plus the ``snapshot_date`` of the export. The
schema is declared, never inferred, so a malformed export cannot silently
change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 text columns of the export, in export order.
RAW_TEXT_COLUMNS: tuple[str, ...] = (
    "job_number",
    "division",
    "date_received",
    "date_contacted",
    "date_inspected",
    "date_estimate_sent",
    "date_started",
    "date_closed",
    "total_invoiced",
    "total_job_cost",
    "working_gp",
    "estimator_name",
    "total_estimates",
    "loss_category",
    "date_estimate_approved",
    "date_invoiced",
    "date_of_cos",
    "date_of_loss",
    "date_of_majority_completion",
    "date_of_work_authorization",
    "foreman",
    "insurance_carrier",
    "job_name",
    "loss_address",
    "loss_city",
    "loss_state",
    "type_of_loss",
    "loss_zip",
    "marketing_person",
    "referred_by_marketing_campaign",
    "referred_by_contact",
    "referred_by",
    "referred_by_company",
    "referred_by_contact_category",
    "referred_by_contact_type",
    "total_work_order_budget",
    "subtrade_cost",
    "materials_cost",
    "other_cost",
    "referral_fee_cost",
    "total_collected",
    "lien_rights_expiration",
    "labor_cost",
    "class",
    "invoice_number",
    "updated_date",
    "job_status",
    "secondary_loss_type",
    "job_completion_percentage",
    "referral_fee_date_paid",
)

SNAPSHOT_COL = "snapshot_date"

RAW_COLUMNS: tuple[str, ...] = RAW_TEXT_COLUMNS + (SNAPSHOT_COL,)

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField(SNAPSHOT_COL, T.DateType(), True)]
)

# The ten job milestones in the order a job passes through them.
MILESTONES: tuple[str, ...] = (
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
)

# Name of each phase, ending at the milestone of the same position after received.
PHASES: tuple[str, ...] = (
    "contact",
    "inspect",
    "send_estimate",
    "authorize",
    "start",
    "majority_completion",
    "paid_fee",
    "invoice",
    "close",
)

# All 15 columns parsed as zoneless datetimes: the milestones and five other dates.
DATETIME_COLUMNS: tuple[str, ...] = MILESTONES + (
    "date_estimate_approved",
    "date_of_cos",
    "date_of_loss",
    "lien_rights_expiration",
    "updated_date",
)

# The 11 money columns, read after removing every "$" and ",".
AMOUNT_COLUMNS: tuple[str, ...] = (
    "total_invoiced",
    "total_job_cost",
    "working_gp",
    "total_estimates",
    "total_work_order_budget",
    "subtrade_cost",
    "materials_cost",
    "other_cost",
    "referral_fee_cost",
    "total_collected",
    "labor_cost",
)

# Read as a plain number, without stripping anything.
NUMBER_COLUMNS: tuple[str, ...] = ("job_completion_percentage",)

# Every column the typing step parses, in export order.
PARSED_COLUMNS: tuple[str, ...] = tuple(
    c for c in RAW_TEXT_COLUMNS if c in set(DATETIME_COLUMNS + AMOUNT_COLUMNS + NUMBER_COLUMNS)
)

# Renames applied by the typing step (export name -> clean name).
CLEAN_RENAMES: dict[str, str] = {
    "working_gp": "working_gp_pct",
    "estimator_name": "estimator",
    "loss_city": "city",
    "loss_state": "state_province",
    "loss_zip": "zip_postal_code",
}

# The three forecast scenarios.
FORECAST_MODES: tuple[str, ...] = ("Last Month", "Best Month", "Trailing 3 Months")

# Default labels of the reporting branch.
DEFAULT_BRANCH = "Northside"

# Every branch with the table that holds its exports.
BRANCH_EXPORTS: dict[str, str] = {"Northside": "job_export", "Lakeshore": "lakeshore_export"}

REPORT_SOURCE = "Report"
LEAD_SOURCE = "Base"

# Dataset names used in the build log.
PROD_DATASET = "prod_dashboard"

# The stored monthly run-rate forecast table, keyed by (source, forecast_mode, week_date).
FORECAST_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("week_date", T.TimestampNTZType(), True),
        T.StructField("jobs", T.LongType(), True),
        T.StructField("wins", T.LongType(), True),
        T.StructField("total_invoiced", T.DoubleType(), True),
        T.StructField("avg_total_invoiced", T.DoubleType(), True),
        T.StructField("win_pct", T.DoubleType(), True),
        T.StructField("best_month", T.LongType(), True),
        T.StructField("last_month", T.LongType(), True),
        T.StructField("new_month", T.TimestampNTZType(), True),
        T.StructField("days_in_month", T.LongType(), True),
        T.StructField("days_to_date", T.LongType(), True),
        T.StructField("leads_per_day", T.DoubleType(), True),
        T.StructField("forecast_mode", T.StringType(), True),
        T.StructField("previous_win_pct", T.DoubleType(), True),
        T.StructField("estimated_wins_per_day", T.DoubleType(), True),
        T.StructField("wins_in_month", T.DoubleType(), True),
        T.StructField("wins_to_date", T.DoubleType(), True),
        T.StructField("avg_total_invoiced_ytd", T.DoubleType(), True),
        T.StructField("total_invoiced_in_month", T.DoubleType(), True),
    ]
)
FORECAST_MONTH_KEYS = ["source", "forecast_mode", "week_date"]

# The stored daily forecast log, keyed by (source, forecast_mode, day_forecast).
FORECAST_DAY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("forecast_mode", T.StringType(), True),
        T.StructField("day_forecast", T.DateType(), True),
        T.StructField("leads", T.LongType(), True),
        T.StructField("starts", T.LongType(), True),
        T.StructField("estimated_wins", T.DoubleType(), True),
    ]
)
FORECAST_DAY_KEYS = ["source", "forecast_mode", "day_forecast"]
