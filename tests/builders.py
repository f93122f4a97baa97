"""Small raw exports built by tests. All job data here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from funnel_kpi.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS


def export_rows(spark: SparkSession, rows: list[dict], snapshot: dt.date = dt.date(2024, 6, 10)) -> DataFrame:
    """Raw export rows: unspecified text columns read ``null``; ``snapshot_date`` may be given per row."""
    data = []
    for r in rows:
        rec = [r.get(c, "null") for c in RAW_TEXT_COLUMNS]
        rec.append(r.get("snapshot_date", snapshot))
        data.append(tuple(rec))
    return spark.createDataFrame(data, RAW_SCHEMA)


def funnel_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Monthly funnel rows (source, month start, jobs, wins, total, ticket)."""
    fixed = [
        (s, dt.datetime.fromisoformat(m) if isinstance(m, str) else m, j, w, t, a) for s, m, j, w, t, a in rows
    ]
    return spark.createDataFrame(
        fixed,
        "source string, week_date timestamp_ntz, jobs bigint, wins bigint, "
        "total_invoiced double, avg_total_invoiced double",
    )
