"""Jobs over the raw export: ingesting, typing, validating, quarantining and monitoring it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnel_kpi.operators import profiling as P
from funnel_kpi.operators.snapshots import latest_snapshot
from funnel_kpi.plans import models as M
from funnel_kpi.schema import (
    AMOUNT_COLUMNS,
    DATETIME_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SNAPSHOT_COL,
)
from funnel_kpi.sources import tables as S
from funnel_kpi.sources.export import ingest_export, read_export
from funnel_kpi.plans.run import Run, export_table


def ingest_job_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the raw export, values untouched, as a table partitioned by ``snapshot_date``.

    Rerunning, also after a stop part way, rewrites the same export partitions
    with the same rows.
    """
    target = target or f"{S.new_run_dir(spark, 'ingest')}/job_export"
    ingest_export(export_table(spark, data_dir), target)
    return read_export(spark, target)


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest export only (the table-wide latest ``snapshot_date``)."""
    return latest_snapshot(export_table(spark, data_dir))


def clean_jobs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Type the newest export into the clean job table (replaced in full; a bad value fails the run)."""
    run = Run(spark, data_dir, warehouse=warehouse)
    return S.write_table(run.clean(), run.path("clean_jobs"))


def parse_export_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 datetime columns of the newest export as zoneless timestamps."""
    run = Run(spark, data_dir)
    return run.latest().select(
        SNAPSHOT_COL,
        "job_number",
        "invoice_number",
        *[M.typed_column(c) for c in RAW_COLUMNS if c in DATETIME_COLUMNS],
    )


def parse_export_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 money columns of every export as doubles (names as exported)."""
    export = export_table(spark, data_dir)
    return export.select(
        SNAPSHOT_COL,
        "job_number",
        "invoice_number",
        *[M.parse_amount(c).alias(c) for c in RAW_COLUMNS if c in AMOUNT_COLUMNS],
    )


def validate_export_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export and parsed column, the number of values the typing step would reject."""
    return P.validate_export_values(export_table(spark, data_dir))


def quarantine_bad_export_rows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write accepted export rows and quarantined rows (with ``bad_columns``) as two tables.

    One pass validates and writes both; returns the quarantined rows as stored.
    """
    run = Run(spark, data_dir, warehouse=warehouse)
    checked = S.write_table(P.with_row_status(run.export), run.path("export_checked"), P.ROW_STATUS)
    return checked.where(F.col(P.ROW_STATUS) == "quarantined").select(*RAW_COLUMNS, "bad_columns")


def accepted_export_rows(spark: SparkSession, table: str) -> DataFrame:
    """The accepted rows of a stored split of the export, with the 51 export columns."""
    status = T.StructField(P.ROW_STATUS, T.StringType())
    rows = S.read_table(spark, table, T.StructType([*RAW_SCHEMA.fields, status]))
    return rows.where(F.col(P.ROW_STATUS) == "accepted").drop(P.ROW_STATUS)


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: rows, distinct jobs, distinct rows and invoice numbers, to catch drops and repeats."""
    return P.snapshot_inventory(export_table(spark, data_dir))


def jobs_missing_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs held by an older export but missing from the newest one, with where they were last seen."""
    return P.jobs_missing_from_latest(export_table(spark, data_dir))


def late_arriving_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs first seen in an export although received before the previous export was taken."""
    return P.late_arriving_jobs(export_table(spark, data_dir))


def export_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (export, job, invoice) combinations, telling exact repeats from changed values."""
    return P.export_grain_duplicates(export_table(spark, data_dir))


def export_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export and text column: real NULLs and the text ``null``."""
    return P.export_null_profile(export_table(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the newest export that differ only in case, surrounding space or Unicode form."""
    return P.label_variants(Run(spark, data_dir).latest())


def future_dated_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export and milestone: rows dated after the export was taken, with the latest such date."""
    return P.future_dated_milestones(export_table(spark, data_dir))


def snapshot_milestone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export and milestone: jobs newly set, cleared or changed since the previous export."""
    return P.snapshot_milestone_changes(export_table(spark, data_dir))
