"""Streaming jobs end equal to the batch jobs, whatever the arrival order, batches and restarts."""

from __future__ import annotations

import random
import shutil

from pyspark.sql import functions as F

from funnel_kpi.plans import jobs
from funnel_kpi.schema import RAW_COLUMNS, SNAPSHOT_COL
from funnel_kpi.sources.export import newest_snapshot_date
from funnel_kpi.streaming.export_stream import read_checked
from tests.compare import compare_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land_exports(spark, data_dir, landing):
    """Split the export into one file per export date, named like landed export files."""
    export = jobs.export_table(spark, data_dir)
    dates = [r[0] for r in export.select(SNAPSHOT_COL).distinct().collect()]
    random.Random(3).shuffle(dates)
    paths = []
    for d in dates:
        path = f"{landing}/job_export-{d.isoformat()}.parquet"
        export.where(F.col(SNAPSHOT_COL) == d).coalesce(1).write.parquet(path)
        paths.append(path)
    return export, paths


def test_stream_ingest_survives_restarts_and_relisting(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    staging = f"{scratch}/staging"
    export, paths = _land_exports(spark, data_dir, staging)
    landing = f"{scratch}/landing"
    target, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"

    for i, path in enumerate(paths):
        shutil.copytree(path, f"{landing}/{path.rsplit('/', 1)[1]}")
        # Restart the stream after every landed export (and once more with nothing new).
        jobs.stream_ingest_job_export(spark, landing, target, checkpoint)
    out = jobs.stream_ingest_job_export(spark, landing, target, checkpoint)
    assert _rows(out) == _rows(export.select(*RAW_COLUMNS))


def test_stream_funnel_and_quarantine_equal_batch(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    landing = f"{scratch}/landing"
    export, _ = _land_exports(spark, data_dir, landing)
    as_of = newest_snapshot_date(export)
    funnel = jobs.stream_monthly_funnel(spark, landing, as_of, work_dir=f"{scratch}/funnel")
    batch = jobs.monthly_funnel(spark, data_dir, as_of)
    assert not compare_rows(funnel.columns, funnel.collect(), batch.columns, batch.collect())
    bad = jobs.stream_quarantine_export(spark, landing, work_dir=f"{scratch}/quarantine")
    assert _rows(bad) == _rows(jobs.quarantine_bad_export_rows(spark, data_dir))
    accepted = read_checked(spark, f"{scratch}/quarantine/checked", "accepted")
    assert accepted.count() + bad.count() == export.count()
