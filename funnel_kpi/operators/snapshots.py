"""Choosing rows by export and by time window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_kpi.functions.dates import months_back, ntz_literal
from funnel_kpi.schema import SNAPSHOT_COL
from funnel_kpi.sources.export import newest_snapshot_date


def latest_snapshot(
    export: DataFrame, snapshot: dt.date | None = None, col: str = SNAPSHOT_COL
) -> DataFrame:
    """Rows of the table-wide newest export, not each job's newest row.

    A job missing from the newest export disappears. The newest date is read
    first as one scalar so the filter is a literal: it prunes partitions of a
    partitioned table and row groups of a Parquet file. Pass ``snapshot`` to pin
    an export and skip that scan.
    """
    if snapshot is None:
        snapshot = newest_snapshot_date(export)
    if snapshot is None:
        return export.where(F.lit(False))
    return export.where(F.col(col) == F.lit(snapshot))


def exports_up_to(export: DataFrame, last: dt.date, col: str = SNAPSHOT_COL) -> DataFrame:
    """Exports taken on or before ``last``, as the table stood on that day."""
    return export.where(F.col(col) <= F.lit(last))


def retain_years(df: DataFrame, as_of: dt.date, years: int = 5, col: str = "date_received") -> DataFrame:
    """Rows whose year is at least year(as_of) - years: that many full years plus the current one.

    Written as a range on the column, so it pushes down; NULL dates are dropped
    and future years are kept.
    """
    start = dt.datetime(as_of.year - years, 1, 1)
    return df.where(F.col(col) >= ntz_literal(start))


def trailing_months(df: DataFrame, as_of: dt.date, months: int = 12, col: str = "week_date") -> DataFrame:
    """Rows on or after midnight of ``as_of`` minus ``months`` calendar months; no upper bound."""
    return df.where(F.col(col) >= ntz_literal(months_back(as_of, months)))
