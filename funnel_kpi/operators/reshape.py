"""Reshaping: phase unpivot, the current-month filler row and scenario stacking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Phase rows of the phase-duration table: label, report column holding its hours,
# and the milestone whose absence marks the phase as empty.
PHASE_ROWS: tuple[tuple[str, str, str], ...] = (
    ("contact", "days_to_contact", "date_contacted"),
    ("inspect", "days_to_inspect", "date_inspected"),
    ("estimate", "days_to_send_estimate", "date_estimate_sent"),
    ("start", "days_to_start", "date_started"),
    ("finish", "days_to_close", "date_closed"),
)

# Value that marks a missing duration in the phase table; real durations equal to it read as NULL too.
MISSING_DURATION = -99999


def unpivot_phases(df: DataFrame, ids: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Five rows per input row, one per phase, with ``phase`` and ``days``; NULL durations kept.

    ``extra`` columns are evaluated per input row before unpivoting and carried
    along. A duration of exactly ``MISSING_DURATION`` becomes NULL, as the phase
    table has always treated it.
    """
    extra = extra or {}
    wide = df.select(
        *ids,
        *[v.alias(k) for k, v in extra.items()],
        *[F.col(src).cast("long").alias(label) for label, src, _ in PHASE_ROWS],
    )
    long = wide.unpivot(
        ids + list(extra), [label for label, _, _ in PHASE_ROWS], "phase", "days"
    )
    return long.withColumn("days", F.nullif(F.col("days"), F.lit(MISSING_DURATION).cast("long")))


def phase_empty_indicator(phase: str = "phase") -> Column:
    """1 when the milestone ending the row's phase is missing, else 0 (needs the ``*_empty`` columns)."""
    expr = None
    names = {
        "contact": "date_contacted_empty",
        "inspect": "date_inspected_empty",
        "estimate": "date_estimated_empty",
        "start": "date_started_empty",
        "finish": "date_closed_empty",
    }
    for label, col in names.items():
        expr = (F.when if expr is None else expr.when)(F.col(phase) == label, F.col(col))
    return expr


FUNNEL_VALUES = (
    ("jobs", "long"),
    ("wins", "long"),
    ("total_invoiced", "double"),
    ("avg_total_invoiced", "double"),
)


def _filler_flag(
    funnel: DataFrame, as_of: dt.date, guard: str, source: str, month: str, by: tuple[str, ...]
) -> Column:
    """True on each row after which a zero row for the run month is due.

    Candidates are the rows of the latest non-NULL month (one per source).

    * ``guard="sum"``: every candidate qualifies only when no month is NULL and
      year + month of the run month, as a sum, differs from that sum for every
      month present (so 2023-07 hides 2024-06). This is how the published funnel
      has always behaved.
    * ``guard="calendar"``: a candidate qualifies when its own source has no row
      for the run month; NULL months do not matter.

    The flags are windows over the funnel (one row per source and month, so a
    small table), partitioned by ``by`` when several funnels are stacked.
    """
    wk = F.col(month)
    scope = Window.partitionBy(*by)
    latest = F.max(wk).over(scope)
    if guard == "sum":
        clash = wk.isNull() | (F.year(wk) + F.month(wk) == F.year(as_of_col(as_of)) + F.month(as_of_col(as_of)))
        return (wk == latest) & (F.sum(clash.cast("int")).over(scope) == 0)
    if guard == "calendar":
        run_month = F.trunc(as_of_col(as_of), "month").cast("timestamp_ntz")
        has_run_month = F.max(F.coalesce(wk == run_month, F.lit(False))).over(Window.partitionBy(*by, source))
        return (wk == latest) & ~has_run_month
    raise ValueError("guard must be 'sum' or 'calendar'")


def as_of_col(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of)


def _filler_row(as_of, source: str, month: str) -> list[Column]:
    return [
        F.col(source).alias(source),
        F.trunc(as_of_col(as_of), "month").cast("timestamp_ntz").alias(month),
        *[F.lit(0).cast(t).alias(c) for c, t in FUNNEL_VALUES],
    ]


def month_filler(
    funnel: DataFrame,
    as_of: dt.date,
    guard: str = "sum",
    source: str = "source",
    month: str = "week_date",
) -> DataFrame:
    """Zero rows standing in for ``as_of``'s month when the funnel has none yet (see :func:`with_filler`)."""
    flagged = funnel.withColumn("_due", _filler_flag(funnel, as_of, guard, source, month, ()))
    return flagged.where(F.col("_due")).select(*_filler_row(as_of, source, month))


def with_filler(
    funnel: DataFrame,
    as_of: dt.date | Column,
    guard: str = "sum",
    source: str = "source",
    month: str = "week_date",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The funnel plus its run-month zero rows, in one pass over the funnel.

    Each funnel row emits itself and, when due, the zero row after it, so the
    funnel is computed once. ``as_of`` may be a column (with ``by`` naming the
    columns that separate several stacked funnels, such as the run date).
    """
    cols = [c for c in funnel.columns]
    flagged = funnel.withColumn("_due", _filler_flag(funnel, as_of, guard, source, month, by))
    keep = F.struct(*[F.col(c) for c in cols])
    extra = {c: F.col(c) for c in by}
    zero = dict(zip([source, month] + [c for c, _ in FUNNEL_VALUES], _filler_row(as_of, source, month)))
    zero.update(extra)
    filler = F.when(F.col("_due"), F.struct(*[zero[c].alias(c) for c in cols]))
    return flagged.select(F.inline(F.array_compact(F.array(keep, filler)))).select(*cols)
