"""Jobs that keep what they know of older exports and read only new ones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnel_kpi.functions.parsing import parse_datetime
from funnel_kpi.operators.increments import refresh_history, refresh_summaries
from funnel_kpi.operators.reshape import with_filler
from funnel_kpi.plans import models as M
from funnel_kpi.plans.run import Run
from funnel_kpi.schema import DEFAULT_BRANCH, MILESTONES, SNAPSHOT_COL
from funnel_kpi.sources import tables as S
from funnel_kpi.sources.export import snapshot_dates

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("job_number", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        *[T.StructField(c, T.TimestampNTZType()) for c in MILESTONES],
    ]
)


def job_milestone_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Each job's milestones as known on any export date, from the repeated full exports.

    One row per job and unbroken run of exports that show it in the same state; a milestone's
    value in an export is the latest over the job's rows. With a ``warehouse`` of an earlier run,
    only exports that came since are read; ``rebuild`` starts over after one was ingested again.
    """
    run = Run(spark, data_dir, warehouse=warehouse)

    def states(after: dt.date | None) -> DataFrame:
        export = run.export if after is None else run.export.where(F.col(SNAPSHOT_COL) > F.lit(after))
        latest = [F.max(parse_datetime(c)).alias(c) for c in MILESTONES]
        # Rows without a job are parsed, so that a bad value fails the job, and dropped afterwards.
        per_job = export.groupBy("job_number", F.col(SNAPSHOT_COL).alias("seen"))
        return per_job.agg(F.count("job_number").alias("rows"), *latest).where("rows > 0").drop("rows")

    dates = snapshot_dates(spark, run.export_path)
    table, seen = run.path("job_milestone_history"), run.path("job_milestone_history_exports")
    return refresh_history(spark, states, dates, table, seen, HISTORY_SCHEMA, rebuild)


FUNNEL_SUMS_SCHEMA = T.StructType(
    [
        T.StructField(SNAPSHOT_COL, T.DateType()),
        T.StructField("week_date", T.TimestampNTZType()),
        T.StructField("job_number", T.StringType()),
        T.StructField("won", T.BooleanType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("tickets_total", T.DoubleType()),
        T.StructField("tickets", T.LongType()),
    ]
)


def incremental_monthly_funnel(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    warehouse: str | None = None,
    again: Iterable[dt.date] = (),
) -> DataFrame:
    """The monthly funnel over every export from stored sums per export, month and job.

    With a ``warehouse`` of an earlier run, only exports that came since are read, and those in
    ``again``, which were ingested anew. Jobs and wins stay exact: a job counts once per month.
    """
    run = Run(spark, data_dir, as_of, branch, warehouse)
    path = run.path("monthly_funnel_sums")
    refresh_summaries(
        spark,
        run.export,
        snapshot_dates(spark, run.export_path),
        path,
        lambda export: M.job_month_sums(M.funnel_rows(export, keep_snapshot=True), [SNAPSHOT_COL]),
        again,
    )
    per_job = S.read_table(spark, path, FUNNEL_SUMS_SCHEMA).groupBy("week_date", "job_number").agg(
        F.bool_or("won").alias("won"),
        *[F.sum(c).alias(c) for c in ("revenue", "tickets_total", "tickets")],
    )
    return with_filler(M.month_totals(per_job, branch), run.as_of, "sum")


# Sizes of the sketches: about 1.2 % standard error of distinct counts, 0.4 % of ranks.
DISTINCT_LOG_SIZE = 13
QUANTILE_SIZE = 800

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField(SNAPSHOT_COL, T.DateType()),
        T.StructField("week_date", T.TimestampNTZType()),
        T.StructField("jobs", T.BinaryType()),
        T.StructField("wins", T.BinaryType()),
        T.StructField("tickets", T.LongType()),
        T.StructField("amounts", T.BinaryType()),
    ]
)


def _activity_sketches(export: DataFrame) -> DataFrame:
    """Per export and activity month: sketches of jobs, won jobs and positive won amounts."""
    ticket = F.when(F.col("is_win") & (F.col("total_invoiced") > 0), F.col("total_invoiced"))
    winner = F.when(F.col("is_win"), F.col("job_number"))
    rows = M.funnel_rows(export, keep_snapshot=True).where(F.col("week_date").isNotNull())
    return rows.groupBy(SNAPSHOT_COL, "week_date").agg(
        F.hll_sketch_agg("job_number", DISTINCT_LOG_SIZE).alias("jobs"),
        F.hll_sketch_agg(winner, DISTINCT_LOG_SIZE).alias("wins"),
        F.count(ticket).alias("tickets"),
        F.kll_sketch_agg_double(ticket, QUANTILE_SIZE).alias("amounts"),
    )


def activity_rollups(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, again: Iterable[dt.date] = ()
) -> DataFrame:
    """Estimated jobs, wins and median ticket per branch and quarter, year and all time.

    Mergeable summaries are stored per branch, export and month. With a ``warehouse`` of an
    earlier run, only exports that came since are read, and those in ``again``, which were
    ingested anew.
    """
    again = set(again)
    branches = None
    for run in Run.of_branches(spark, data_dir, warehouse=warehouse):
        path = run.path(f"activity_summaries/{run.branch}")
        dates = snapshot_dates(spark, run.export_path)
        refresh_summaries(spark, run.export, dates, path, _activity_sketches, again)
        rows = S.read_table(spark, path, ACTIVITY_SCHEMA).withColumn("source", F.lit(run.branch))
        branches = rows if branches is None else branches.unionByName(rows)
    day = F.col("week_date").cast("date")
    periods = {
        "quarter": F.trunc(day, "quarter").cast("timestamp_ntz"),
        "year": F.trunc(day, "year").cast("timestamp_ntz"),
        "all": F.lit(None).cast("timestamp_ntz"),
    }
    each = [F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in periods.items()]
    merged = branches.select("*", F.inline(F.array(*each))).groupBy("source", "period", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("approx_jobs"),
        F.hll_sketch_estimate(F.hll_union_agg("wins")).alias("approx_wins"),
        F.sum("tickets").alias("tickets"),
        F.kll_merge_agg_double("amounts", QUANTILE_SIZE).alias("amounts"),
    )
    median = F.when(F.col("tickets") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.withColumn("approx_median_ticket", median).drop("amounts")
