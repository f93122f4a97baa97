"""Run-rate forecast: rank months, pick the months each scenario uses, project the month.

All windows partition by source over the monthly funnel, which holds one row
per source and month, so each window task is small whatever the raw data size.
The scenario picks are one conditional aggregate per source instead of one
correlated subquery per figure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_kpi.functions.dates import days_in_month
from funnel_kpi.schema import FORECAST_MODES

LAST_MONTH, BEST_MONTH, TRAILING_3 = FORECAST_MODES


def win_rate(wins: str = "wins", jobs: str = "jobs") -> Column:
    """wins / jobs as a fraction; NULL when there are no jobs."""
    return F.try_divide(F.col(wins).cast("double"), F.col(jobs).cast("double"))


def _as_column(as_of: dt.date | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of)


def rank_months(df: DataFrame, keys: tuple[str, ...] = ("source",), month: str = "week_date") -> DataFrame:
    """Add ``win_pct``, ``best_month`` (rank by rate, NULL last, ties shared) and ``last_month``
    (0 for the newest month, future ones included, 1 for the one before, ...), per group of ``keys``."""
    by_source = Window.partitionBy(*keys)
    return (
        df.withColumn("win_pct", win_rate())
        .withColumn(
            "best_month",
            F.rank().over(by_source.orderBy(F.col("win_pct").desc_nulls_last())).cast("long"),
        )
        .withColumn(
            "last_month",
            (F.rank().over(by_source.orderBy(F.col(month).desc())) - 1).cast("long"),
        )
    )


def scenario_rates(ranked: DataFrame, keys: tuple[str, ...] = ("source",), month: str = "week_date") -> DataFrame:
    """Three rows per source: the picked months' count, mean win rate and mean ticket.

    ``Last Month`` picks last_month = 1; ``Best Month`` picks the latest month
    with best_month = 1 (ties go to the most recent); ``Trailing 3 Months`` picks
    last_month 1 to 3. Means are unweighted over months and skip NULLs.
    """
    last = F.col("last_month") == 1
    best = F.col("best_month") == 1
    trailing = F.col("last_month").between(1, 3)
    per_source = ranked.groupBy(*keys).agg(
        F.count_if(last).alias("last_n"),
        F.avg(F.when(last, F.col("win_pct"))).alias("last_rate"),
        F.avg(F.when(last, F.col("avg_total_invoiced"))).alias("last_ticket"),
        F.least(F.count_if(best), F.lit(1)).alias("best_n"),
        F.max_by(F.col("win_pct"), F.when(best, F.col(month))).alias("best_rate"),
        F.max_by(F.col("avg_total_invoiced"), F.when(best, F.col(month))).alias("best_ticket"),
        F.count_if(trailing).alias("trail_n"),
        F.avg(F.when(trailing, F.col("win_pct"))).alias("trail_rate"),
        F.avg(F.when(trailing, F.col("avg_total_invoiced"))).alias("trail_ticket"),
    )
    scenarios = F.array(
        *[
            F.struct(
                F.lit(mode).alias("forecast_mode"),
                F.col(f"{p}_n").cast("long").alias("months_picked"),
                F.col(f"{p}_rate").cast("double").alias("previous_win_pct"),
                F.col(f"{p}_ticket").cast("double").alias("avg_total_invoiced_ytd"),
            )
            for mode, p in ((LAST_MONTH, "last"), (BEST_MONTH, "best"), (TRAILING_3, "trail"))
        ]
    )
    return per_source.select(*keys, F.inline(scenarios))


def forecast_current_month(
    ranked: DataFrame,
    rates: DataFrame,
    as_of: dt.date | Column,
    keys: tuple[str, ...] = ("source",),
    month: str = "week_date",
) -> DataFrame:
    """Each source's newest month (last_month = 0) under the three scenarios, with projections.

    ``as_of`` is the run date, or a column holding it when several runs are computed together.
    """
    day = F.dayofmonth(_as_column(as_of)).cast("long")
    current = ranked.where(F.col("last_month") == 0).select(
        *[c for c in ranked.columns],
        F.col(month).alias("new_month"),
        days_in_month(month).alias("days_in_month"),
        day.alias("days_to_date"),
        (F.col("jobs") / day.cast("double")).alias("leads_per_day"),
    )
    joined = current.join(rates.drop("months_picked"), list(keys), "inner")
    per_day = F.col("leads_per_day") * F.col("previous_win_pct")
    in_month = per_day * F.col("days_in_month")
    return joined.select(
        *keys,
        month,
        "jobs",
        "wins",
        "total_invoiced",
        "avg_total_invoiced",
        "win_pct",
        "best_month",
        "last_month",
        "new_month",
        "days_in_month",
        "days_to_date",
        "leads_per_day",
        "forecast_mode",
        "previous_win_pct",
        per_day.alias("estimated_wins_per_day"),
        in_month.alias("wins_in_month"),
        (per_day * F.col("days_to_date")).alias("wins_to_date"),
        "avg_total_invoiced_ytd",
        (in_month * F.col("avg_total_invoiced_ytd")).alias("total_invoiced_in_month"),
    )
