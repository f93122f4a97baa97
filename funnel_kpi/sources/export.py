"""Reading the raw job export and keeping it as a table partitioned by export date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.schema import RAW_COLUMNS, RAW_SCHEMA, SNAPSHOT_COL


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Every snapshot of the export, read with the declared all-text schema (no inference).

    ``path`` may be one Parquet file, a folder of files, or a table partitioned by
    ``snapshot_date``; filters on ``snapshot_date`` prune partitions or row groups.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def newest_snapshot_date(export: DataFrame) -> dt.date | None:
    """The table-wide newest ``snapshot_date``: one scalar, read from a one-column aggregate."""
    row = export.agg(F.max(SNAPSHOT_COL).alias("d")).first()
    return None if row is None else row["d"]


def partition_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """Export dates of a table partitioned by ``snapshot_date``, from its folder names alone.

    Empty for a plain file or a folder without ``snapshot_date=`` partitions.
    No data file is opened.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root) or not fs.getFileStatus(root).isDirectory():
        return []
    prefix = f"{SNAPSHOT_COL}="
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                out.append(dt.date.fromisoformat(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(out)


def snapshot_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """All export dates in order: from folder names if there are any, else from one column."""
    listed = partition_dates(spark, path)
    if not listed:
        dates = read_export(spark, path).select(SNAPSHOT_COL).distinct()
        listed = sorted(row[0] for row in dates.collect())  # one row per export
    return listed


def ingest_export(export: DataFrame, target: str) -> None:
    """Store export rows as a Parquet table partitioned by ``snapshot_date``.

    Dynamic partition overwrite replaces exactly the exports being written: a
    rerun, also after a stop part way, rewrites the same partitions with the same
    rows, so no export is doubled or lost, and exports already stored and not in
    this input stay as they are. There is no shuffle: each task writes its own
    split into the export folders it holds (Spark sorts a task's rows by
    partition before writing), so one very large export is still written by many
    tasks in parallel.
    """
    (
        export.select(*RAW_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COL)
        .parquet(target)
    )
