"""Grouped measures over jobs: distinct job counts, job rollups and cohort statistics.

All of them pre-aggregate before the shuffle that matters. One job may hold a
large share of all rows (a program job repeated on every invoice and export);
grouping by job first collapses it map-side to one row per task, so no task
receives the hot job's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_kpi.functions.dates import month_start


def distinct_job_counts(
    df: DataFrame,
    keys: list[str],
    job: str = "job_number",
    count_name: str = "jobs",
    flags: dict[str, str] | None = None,
    sums: dict[str, Column] | None = None,
    lows: dict[str, Column] | None = None,
) -> DataFrame:
    """Per group: distinct non-NULL jobs, and for each flag the distinct jobs having a flagged row.

    Equivalent to ``count(distinct job)`` and ``count(distinct if(flag, job, null))``,
    computed as a per-job ``bool_or`` (partial-aggregated map-side) followed by
    a count per group, so the hot job never concentrates in one task.

    ``sums`` and ``lows`` add sums and minima over all rows of the group, rows without a job
    included; they travel with the per-job rows, so the input is read once.
    """
    flags, sums, lows = flags or {}, sums or {}, lows or {}
    measures = [
        *[F.bool_or(F.col(f)).alias(f"_{n}") for n, f in flags.items()],
        *[F.sum(c).alias(f"_{n}") for n, c in sums.items()],
        *[F.min(c).alias(f"_{n}") for n, c in lows.items()],
    ]
    if measures:
        per_job = df.groupBy(*keys, job).agg(*measures)
    else:
        per_job = df.select(*keys, job).distinct()
    job_set = F.col(job).isNotNull()
    return per_job.groupBy(*keys).agg(
        F.count(F.col(job)).alias(count_name),
        *[F.count_if(job_set & F.col(f"_{n}")).alias(n) for n in flags],
        *[F.sum(f"_{n}").alias(n) for n in sums],
        *[F.min(f"_{n}").alias(n) for n in lows],
    )


def rollup_jobs(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per division and job: latest dates, summed invoices, largest cost, any bad lead.

    Repeated rows add again to the invoice sum; NULL division is its own group.
    """
    keys = keys or ["division", "job_number"]
    aggs = [
        F.max("date_started").alias("date_started"),
        F.max("date_received").alias("date_received"),
        F.sum("total_invoiced").alias("total_invoiced"),
        F.max("total_job_cost").alias("total_job_cost"),
        F.max("date_inspected").alias("date_inspected"),
    ]
    if "bad_lead" in df.columns:
        aggs.append(F.bool_or("bad_lead").alias("bad_lead"))
    return df.groupBy(*keys).agg(*aggs)


def start_cohorts(jobs: DataFrame) -> DataFrame:
    """Won jobs per start month, division and bad-lead flag: starts, revenue and gross profit.

    ``jobs`` holds one row per division and job (see :func:`rollup_jobs`). Jobs
    without a start date are dropped; gross profit skips jobs with a NULL part.
    """
    return (
        jobs.where(F.col("date_started").isNotNull())
        .groupBy(
            month_start("date_started").alias("month_date"),
            F.col("division"),
            F.col("bad_lead"),
        )
        .agg(
            F.count("job_number").alias("starts_in_month"),
            F.sum("total_invoiced").alias("total_invoiced_in_month"),
            F.sum(F.col("total_invoiced") - F.col("total_job_cost")).alias("gp_in_month"),
        )
    )


# Values within about one percent of each other share a range.
RANGES_PER_DOUBLING = 64


def _value_range(value: Column) -> Column:
    """A whole number that never falls while ``value`` grows; 0 for zero and NULL."""
    doublings = F.least(F.log2(F.abs(value)), F.lit(2000.0)) + 2000  # positive for every double
    size = F.floor(doublings * RANGES_PER_DOUBLING)
    return F.when(value > 0, size).when(value < 0, -size).otherwise(0)


def group_statistics(
    df: DataFrame, keys: list[str], values: list[str], percentiles: dict[str, float] | None = None
) -> DataFrame:
    """Per group of ``keys``: exact interpolated percentiles, mean and count of each value column.

    Returns one row per group present in ``df`` with ``rows`` (all rows of the
    group) and, for each value column ``v``, ``avg_<v>``, ``n_<v>`` (non-NULL
    count) and one ``<name>_<v>`` per entry of ``percentiles`` (name -> fraction;
    the default is the median as ``med``). Percentiles interpolate between the
    two nearest ranks, like ``percentile_cont``; all are NULL when ``n_<v>`` is 0.

    Memory stays bounded under a hot group: values are first counted per
    (group, value), which combines repeats map-side. The counts are then summed
    per range of values, running totals over the ranges tell which of them hold
    the needed ranks, and only those are ranked, each by itself. Means come from
    the same sums.
    """
    percentiles = percentiles or {"med": 0.5}
    group = [*keys, "_measure"]
    value = F.col("_value")
    stacked = df.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(v).alias("_measure"), F.col(v).cast("double").alias("_value"))
                    for v in values
                ]
            )
        ),
    )
    counts = stacked.groupBy(*group, "_value").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", _value_range(value))
    present = F.when(value.isNotNull(), F.col("_n")).otherwise(0)
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        counts.groupBy(*group, "_range")
        .agg(
            F.sum("_n").alias("_rows"),
            F.sum(present).alias("_held"),
            F.sum(value * F.col("_n")).alias("_sum"),
        )
        .withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
        .withColumn("_total", F.sum("_held").over(whole))
    )
    # 1-based position q * (n - 1) + 1 lies between the ranks floor and ceil of it.
    positions = {n: F.lit(float(q)) * (F.col("_total") - 1) + 1 for n, q in percentiles.items()}
    needed = F.lit(False)
    for pos in positions.values():
        for rank in (F.floor(pos), F.ceil(pos)):
            needed = needed | ((rank > F.col("_before")) & (rank <= F.col("_before") + F.col("_held")))
    place = [*group, "_range"]
    side = ranges.where(needed).select(*[F.col(c).alias(f"_of{c}") for c in place], "_before", "_total")
    same = F.lit(True)
    for c in place:
        same = same & F.col(c).eqNullSafe(F.col(f"_of{c}"))
    running = (
        Window.partitionBy(*place)
        .orderBy(value.asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = counts.join(side, same).select(
        *group, "_value", "_total", (F.col("_before") + F.sum(present).over(running)).alias("_cum")
    )
    picks = []
    for name, pos in positions.items():
        picks += [
            F.min(F.when(F.col("_cum") >= F.floor(pos), value)).alias(f"_lo_{name}"),
            F.min(F.when(F.col("_cum") >= F.ceil(pos), value)).alias(f"_hi_{name}"),
            F.max(pos - F.floor(pos)).alias(f"_frac_{name}"),
        ]
    per_measure = (
        ranges.unionByName(ranked, allowMissingColumns=True)
        .groupBy(*group)
        .agg(
            F.sum("_rows").alias("_rows"),
            F.sum("_held").alias("_count"),
            F.try_divide(F.sum("_sum"), F.sum("_held").cast("double")).alias("_avg"),
            *picks,
        )
    )

    def pick(v: str, c):
        return F.max(F.when(F.col("_measure") == v, c))

    def interpolated(name: str):
        lo, hi, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_frac_{name}")
        return F.when(hi == lo, lo).otherwise(lo + (hi - lo) * frac)

    return per_measure.groupBy(*keys).agg(
        F.max("_rows").alias("rows"),
        *[
            agg
            for v in values
            for agg in (
                *[pick(v, interpolated(name)).alias(f"{name}_{v}") for name in percentiles],
                pick(v, F.col("_avg")).alias(f"avg_{v}"),
                pick(v, F.col("_count")).alias(f"n_{v}"),
            )
        ],
    )


def median_and_mean(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per group of ``keys``: ``med_<v>`` and ``avg_<v>`` for every value column."""
    stats = group_statistics(df, keys, values)
    return stats.select(*keys, *[c for v in values for c in (f"med_{v}", f"avg_{v}")])
