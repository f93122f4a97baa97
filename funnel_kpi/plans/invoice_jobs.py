"""Money reports on invoice lines: job costs, expiring lien rights and restated months.

A line exported twice is one line, so rows equal in every column count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.functions import dates as D
from funnel_kpi.functions.parsing import parse_amount, parse_datetime
from funnel_kpi.operators.profiling import export_dates
from funnel_kpi.operators.rows import distinct_rows
from funnel_kpi.plans.run import Run
from funnel_kpi.schema import SNAPSHOT_COL

# Costs of a job by kind.
COST_KINDS = ["subtrade_cost", "materials_cost", "labor_cost", "other_cost", "referral_fee_cost"]


def _cents(value):
    return F.round(value, 2)


def job_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each won job's invoices against its budget and its costs by kind.

    Reads the started or authorized rows of the newest export. ``total_job_cost`` is repeated on
    every row of a job, so its largest value counts; all other amounts belong to one invoice and are
    summed. ``unbooked_cost`` is the part of the job's cost that no kind explains. A difference
    with a missing part is NULL; a missing kind of cost is 0.
    """
    won = Run(spark, data_dir).clean().where(
        (F.col("date_started").isNotNull() | F.col("date_of_work_authorization").isNotNull())
        & F.col("job_number").isNotNull()
    )
    job = ["division", "job_number"]
    sums = {"invoiced": "total_invoiced", "budget": "total_work_order_budget"} | {c: c for c in COST_KINDS}
    booked = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in COST_KINDS), F.lit(0.0))
    return (
        distinct_rows(won, [*job, "total_job_cost", *sums.values()])
        .groupBy(*job)
        .agg(F.max("total_job_cost").alias("total_job_cost"), *[F.sum(c).alias(name) for name, c in sums.items()])
        .select(
            *job,
            *[_cents(c).alias(c) for c in ("invoiced", "budget", "total_job_cost", *COST_KINDS)],
            _cents(F.col("invoiced") - F.col("total_job_cost")).alias("gross_profit"),
            _cents(F.col("budget") - F.col("total_job_cost")).alias("budget_left"),
            _cents(F.col("total_job_cost") - booked).alias("unbooked_cost"),
        )
    )


def lien_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs with unpaid invoices whose lien rights still run, with the days left to file a claim.

    Days count from the newest export to the job's earliest expiration date. Amounts are counted as
    in the receivables report: lines without an invoiced amount drop out, nothing collected is 0 and
    credit notes stay. Jobs without an expiration date are left out.
    """
    run = Run(spark, data_dir)
    columns = ["division", "job_number", "lien_rights_expiration", "total_invoiced", "total_collected"]
    lines = run.clean().where(F.col("total_invoiced").isNotNull() & F.col("job_number").isNotNull())
    return (
        distinct_rows(lines, columns)
        .groupBy("division", "job_number")
        .agg(
            F.min("lien_rights_expiration").alias("lien_expires"),
            _cents(F.sum("total_invoiced")).alias("invoiced"),
            _cents(F.sum(F.coalesce("total_collected", F.lit(0.0)))).alias("collected"),
        )
        .withColumn("days_left", D.day_gap(F.lit(run.newest), "lien_expires"))
        .withColumn("outstanding", _cents(F.col("invoiced") - F.col("collected")))
        .where("outstanding > 0 AND days_left >= 0")
        .select("division", "job_number", "lien_expires", "days_left", "invoiced", "collected", "outstanding")
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's invoiced revenue changed from one export to the next, and why.

    A line is a job and invoice number within the month it was invoiced in. Between two exports
    revenue moves by lines that appear (``added``), vanish (``removed``, negative) or change their
    amount (``changed``); an invoice whose date moves is removed from one month and added to the
    other. Each line is counted towards its own export and the following one, so all exports are
    compared in one pass.
    """
    export = Run(spark, data_dir).export
    dates = export_dates(export)
    following = dates.select(F.col("previous").alias(SNAPSHOT_COL), F.col(SNAPSHOT_COL).alias("following"))
    typed = export.withColumns(
        {"total_invoiced": parse_amount("total_invoiced"), "date_invoiced": parse_datetime("date_invoiced")}
    ).where(F.col("total_invoiced").isNotNull())
    line = ["month", "job_number", "invoice_number"]
    lines = (
        distinct_rows(typed, [SNAPSHOT_COL, "date_invoiced", "job_number", "invoice_number", "total_invoiced"])
        .withColumn("month", D.month_start("date_invoiced"))
        .groupBy(SNAPSHOT_COL, *line)
        .agg(F.sum("total_invoiced").alias("amount"))
        .join(dates, SNAPSHOT_COL)
        .join(following, SNAPSHOT_COL, "left")
    )
    none = F.lit(None).cast("double")
    own = F.when(F.col("previous").isNotNull(), F.col(SNAPSHOT_COL))
    sides = F.array(
        F.struct(own.alias(SNAPSHOT_COL), none.alias("before"), F.col("amount").alias("after")),
        F.struct(F.col("following").alias(SNAPSHOT_COL), F.col("amount").alias("before"), none.alias("after")),
    )
    before, after = F.col("before"), F.col("after")
    moves = {
        "invoiced_before": before,
        "invoiced_after": after,
        "added": F.when(before.isNull(), after),
        "removed": F.when(after.isNull(), -before),
        "changed": after - before,
    }
    return (
        lines.select(*line, F.inline(sides))
        .where(F.col(SNAPSHOT_COL).isNotNull())
        .groupBy(SNAPSHOT_COL, *line)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .groupBy(SNAPSHOT_COL, "month")
        .agg(*[_cents(F.coalesce(F.sum(v), F.lit(0.0))).alias(name) for name, v in moves.items()])
    )
