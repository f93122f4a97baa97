"""Streaming jobs over export files as they land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from funnel_kpi.schema import DEFAULT_BRANCH
from funnel_kpi.sources import tables as S
from funnel_kpi.streaming import export_stream as ST

# Export files taken into one micro-batch, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 64


def _landing(data_dir: str) -> tuple[str, str]:
    """Export files landing in ``data_dir``: every ``job_export*.parquet`` file or folder there."""
    base = data_dir.rstrip("/")
    return f"{base}/job_export*.parquet", base


def stream_ingest_job_export(
    spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Ingest export files as they land into the partitioned export table, exactly once.

    Rerunning with the same ``checkpoint`` picks up only files not yet ingested.
    """
    run_dir = S.new_run_dir(spark, "stream-ingest")
    target = target or f"{run_dir}/job_export"
    checkpoint = checkpoint or f"{run_dir}/checkpoint"
    source, base = _landing(data_dir)
    ST.ingest_stream(ST.export_stream(spark, source, base, FILES_PER_BATCH), target, checkpoint)
    return ST.read_ingested(spark, target)


def stream_quarantine_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate arriving export rows: accepted ones go on, the rest (with ``bad_columns``) to quarantine.

    Returns the quarantined rows; both kinds are in ``work_dir/checked``.
    """
    work_dir = work_dir or S.new_run_dir(spark, "stream-quarantine")
    source, base = _landing(data_dir)
    stream = ST.export_stream(spark, source, base, FILES_PER_BATCH)
    ST.quarantine_stream(stream, f"{work_dir}/checked", f"{work_dir}/checkpoint")
    return ST.read_checked(spark, f"{work_dir}/checked", "quarantined")


def stream_monthly_funnel(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    work_dir: str | None = None,
) -> DataFrame:
    """Keep the monthly funnel current from arriving export rows; the result equals the batch funnel."""
    work_dir = work_dir or S.new_run_dir(spark, "stream-funnel")
    source, base = _landing(data_dir)
    stream = ST.export_stream(spark, source, base, FILES_PER_BATCH)
    ST.funnel_parts_stream(stream, f"{work_dir}/parts", f"{work_dir}/checkpoint")
    return ST.funnel_from_parts(spark, f"{work_dir}/parts", as_of, branch)
