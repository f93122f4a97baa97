"""Lists of jobs and leads that somebody should act on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnel_kpi.functions import dates as D
from funnel_kpi.operators.win_scores import lead_outcomes, score_leads
from funnel_kpi.plans.run import Run
from funnel_kpi.schema import MILESTONES
from funnel_kpi.sources.tables import stored


def milestone_waits(clean: DataFrame) -> DataFrame:
    """Every milestone a job has reached, with the calendar days until the next one it reached.

    Columns: division, job_number, closed, milestone, since, wait. A job's milestone is the latest
    date on any of its rows. Unset milestones are skipped; the last one has no wait.
    """
    jobs = (
        clean.where(F.col("job_number").isNotNull())
        .groupBy("division", "job_number")
        .agg(*[F.max(m).alias(m) for m in MILESTONES])
    )
    steps = F.array(*[F.struct(F.lit(m).alias("milestone"), F.col(m).alias("since")) for m in MILESTONES])
    reached = jobs.select(
        "division",
        "job_number",
        F.col("date_closed").isNotNull().alias("closed"),
        F.filter(steps, lambda step: step["since"].isNotNull()).alias("steps"),
    )
    wait = D.day_gap(F.col("step.since"), F.get("steps", F.col("at") + 1)["since"])
    return reached.select("*", F.posexplode("steps").alias("at", "step")).select(
        "division", "job_number", "closed", "step.*", wait.alias("wait")
    )


def usual_waits(waits: DataFrame) -> DataFrame:
    """Per division and milestone, the fewest days within which nine in ten known waits ended.

    Exact: waits are counted per length first, so a window holds one row per length, not per job.
    """
    group = Window.partitionBy("division", "milestone")
    return (
        waits.where(F.col("wait").isNotNull())
        .groupBy("division", "milestone", "wait")
        .agg(F.count("*").alias("n"))
        .select(
            "division",
            "milestone",
            "wait",
            F.sum("n").over(group.orderBy("wait")).alias("as_short"),
            F.sum("n").over(group).alias("all"),
        )
        .where("10 * as_short >= 9 * all")
        .groupBy("division", "milestone")
        .agg(F.min("wait").alias("usual_days"))
    )


def stalled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open jobs that wait at their last milestone longer than nine in ten comparable jobs did.

    Days count up to the newest export. Comparable are all jobs of the division that went on from
    the same milestone, closed ones included; where none did, nothing is listed.
    """
    run = Run(spark, data_dir)
    waits = stored(spark, milestone_waits(run.clean()))
    usual = usual_waits(waits).withColumnRenamed("division", "of").withColumnRenamed("milestone", "after")
    standing = waits.where(~F.col("closed") & F.col("wait").isNull())
    return (
        standing.withColumn("waited_days", D.day_gap("since", F.lit(run.newest)))
        .join(usual, F.col("division").eqNullSafe(F.col("of")) & (F.col("milestone") == F.col("after")))
        .where("waited_days > usual_days")
        .select("division", "job_number", "milestone", "since", "waited_days", "usual_days")
    )


def lead_win_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each lead is to be won, learned from the decided leads of the newest export."""
    return score_leads(spark, lead_outcomes(Run(spark, data_dir).clean()))
