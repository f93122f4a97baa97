"""The enriched job table, the report tables, the lead list and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.functions import dates as D
from funnel_kpi.operators import profiling as P
from funnel_kpi.operators.cohorts import distinct_job_counts, group_statistics, rollup_jobs, start_cohorts
from funnel_kpi.operators.snapshots import retain_years
from funnel_kpi.plans import models as M
from funnel_kpi.schema import DEFAULT_BRANCH, MILESTONES
from funnel_kpi.sources import tables as S
from funnel_kpi.plans.run import Run, forecast_month_store


def _won_invoiced() -> Column:
    return F.when(F.col("is_win"), F.col("total_invoiced"))


def enriched_jobs(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """The 96-column enriched job table (durations, flags, buckets, cohort statistics)."""
    run = Run(spark, data_dir, as_of, branch)
    return M.enriched_jobs(run.clean(), run.as_of, branch)


def job_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The 30-column job report of retained jobs."""
    return Run(spark, data_dir, as_of).report()


def lead_list(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Distinct lead records of retained jobs."""
    return Run(spark, data_dir, as_of, branch).leads()


def cohort_ticket_stats(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Median and mean positive invoice per received-week and received-month cohort."""
    stats = M.cohort_ticket_stats(Run(spark, data_dir, as_of, branch).base())
    return stats.select(
        "branch",
        "period",
        "period_start",
        F.col("med_total_invoiced_norm").alias("med_total_invoiced"),
        F.col("avg_total_invoiced_norm").alias("avg_total_invoiced"),
        F.col("med_win_total_invoiced_norm").alias("win_med_total_invoiced"),
        F.col("avg_win_total_invoiced_norm").alias("win_avg_total_invoiced"),
    )


def cohort_ticket_columns(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Each retained row with its week and month cohort medians and means attached."""
    run = Run(spark, data_dir, as_of, branch)
    enriched = M.attach_cohort_stats(run.base())
    return enriched.select(
        "job_number",
        "invoice_number",
        "week_date_received",
        "month_date_received",
        "week_win_med_total_invoiced",
        "week_win_avg_total_invoiced",
        "week_med_total_invoiced",
        "week_avg_total_invoiced",
        "month_win_med_total_invoiced",
        "month_win_avg_total_invoiced",
        "month_med_total_invoiced",
        "month_avg_total_invoiced",
    )


def phase_durations(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Publish the phase-duration table (five phase rows per report row) and log the build."""
    run = Run(spark, data_dir, as_of, warehouse=warehouse)
    return run.publish("phase_durations", M.phase_durations(run.report()))


def phase_durations_matched(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Phase rows with the intended per-phase missing-milestone indicator."""
    report = Run(spark, data_dir, as_of).report()
    return M.phase_durations(report, match_labels=True).select(
        "job_number", "week_date", "phase", "days", "empty_phase"
    )


def operations_kpi(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Publish the operations KPI table (leads and wins beside starts, revenue, profit) and log it."""
    run = Run(spark, data_dir, as_of, warehouse=warehouse)
    return run.publish("operations_kpi", M.operations_kpi(run.report()))


def job_detail(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Publish the per-job detail table and log the build."""
    run = Run(spark, data_dir, as_of, warehouse=warehouse)
    return run.publish("job_detail", M.job_detail(run.report()))


def published_leads(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    warehouse: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Publish the lead list (replaced in full) and record its build in the audit log."""
    run = Run(spark, data_dir, as_of, branch, warehouse, now)
    return run.publish("published_leads", run.leads())


def build_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    branch: str = DEFAULT_BRANCH,
    now: dt.datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Record one build of the published lead table in the audit log; return the whole log."""
    run = Run(spark, data_dir, as_of, branch, warehouse, now)
    run.record("published_leads", run.leads().count())
    return S.read_table(spark, run.log_path(), S.BUILD_LOG_SCHEMA)


def estimator_scorecard(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per estimator: leads, wins, won invoice total and mean hours to first contact."""
    report = Run(spark, data_dir, as_of).report()
    hours = F.col("days_to_contact")
    totals = distinct_job_counts(
        report,
        ["estimator"],
        count_name="leads",
        flags={"wins": "is_win"},
        sums={"won_invoiced": _won_invoiced(), "hours": hours, "contacts": hours.isNotNull().cast("long")},
    )
    mean = F.try_divide(F.col("hours").cast("double"), F.col("contacts").cast("double"))
    return totals.select("estimator", "leads", "wins", "won_invoiced", mean.alias("avg_hours_to_contact"))


def referral_contact_funnel(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Per referring contact on the lead list: leads sent, leads won, won invoice total."""
    leads = Run(spark, data_dir, as_of, branch).leads()
    return distinct_job_counts(
        leads,
        ["referredby_contactname"],
        count_name="leads",
        flags={"wins": "is_win"},
        sums={"won_invoiced": _won_invoiced()},
    )


# Milestones counted by the lead conversion funnel, by output column.
CONVERSION_STEPS = {
    "received": "date_received",
    "contacted": "date_contacted",
    "inspected": "date_inspected",
    "estimate_sent": "date_estimate_sent",
    "authorized": "date_of_work_authorization",
    "started": "date_started",
    "closed": "date_closed",
}


def lead_conversion_funnel(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct jobs per received month and division that reached each milestone."""
    run = Run(spark, data_dir, as_of)
    kept = retain_years(run.clean(), run.as_of).withColumn("month_date", D.month_start("date_received"))
    flagged = kept.select(
        "month_date",
        "division",
        "job_number",
        *[F.col(c).isNotNull().alias(f"has_{n}") for n, c in CONVERSION_STEPS.items()],
    )
    counts = distinct_job_counts(
        flagged,
        ["month_date", "division"],
        count_name="_jobs",
        flags={n: f"has_{n}" for n in CONVERSION_STEPS},
    )
    return counts.select("month_date", "division", *CONVERSION_STEPS)


def in_progress_backlog(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Open work per division: started, not closed jobs, their invoiced amount and oldest start."""
    report = Run(spark, data_dir, as_of).report().where(F.col("is_inprogress"))
    return distinct_job_counts(
        report,
        ["division"],
        sums={"invoiced": F.col("total_invoiced")},
        lows={"oldest_start": F.col("date_started")},
    )


def start_month_cohorts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Started jobs, revenue and gross profit per start month, division and bad-lead flag."""
    report = Run(spark, data_dir, as_of).report()
    return start_cohorts(rollup_jobs(report.where(F.col("is_win")))).select(
        "month_date", "division", "bad_lead", "starts_in_month", "total_invoiced_in_month", "gp_in_month"
    )


def phase_duration_summary(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Exact median and mean hours per received week, division and phase."""
    phases = M.phase_durations(Run(spark, data_dir, as_of).report())
    stats = group_statistics(phases, ["week_date", "division", "phase"], ["days"])
    return stats.select(
        "week_date",
        "division",
        "phase",
        "rows",
        F.col("n_days").alias("measured"),
        F.col("med_days").alias("median_hours"),
        F.col("avg_days").alias("avg_hours"),
    )

def forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Stored monthly forecasts of closed months beside the wins and revenue those months brought.

    Actuals come from the newest export (the best knowledge of each month, not
    inflated by counting every export); a month with no activity has zero wins
    and revenue. Only forecasts of this branch and of months before the run
    month are compared; stored rows are taken as they are, dirty ones included.
    """
    run = Run(spark, data_dir, as_of, branch)
    run_month = D.ntz_literal(D.first_of_month(run.as_of))
    stored = forecast_month_store(spark, data_dir).where(
        (F.col("source") == F.lit(branch)) & (F.col("week_date") < run_month)
    )
    actual = M.monthly_funnel_counts(run.latest(), branch).select(
        "week_date", F.col("wins").alias("_wins"), F.col("total_invoiced").alias("_revenue")
    )
    joined = stored.join(actual, "week_date", "left")
    actual_wins = F.coalesce(F.col("_wins"), F.lit(0)).cast("long")
    actual_revenue = F.coalesce(F.col("_revenue"), F.lit(0.0))
    return joined.select(
        "source",
        "forecast_mode",
        "week_date",
        F.col("wins_in_month").alias("forecast_wins"),
        actual_wins.alias("actual_wins"),
        (F.col("wins_in_month") - actual_wins).alias("wins_error"),
        F.col("total_invoiced_in_month").alias("forecast_revenue"),
        actual_revenue.alias("actual_revenue"),
        (F.col("total_invoiced_in_month") - actual_revenue).alias("revenue_error"),
    )


def division_normalized_kpi(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The operations KPI with division labels folded (Unicode NFC, surrounding space, case).

    The text ``null`` folds to a NULL division. Only the distinct labels pass
    through the normalizer; the resulting label map is stored, so Spark knows its size
    and broadcasts it only while that is small.
    """
    report = Run(spark, data_dir, as_of).report()
    labels = report.select("division").where(F.col("division").isNotNull()).distinct()
    folded = P.normalize_label("division")
    label_map = labels.select(
        F.col("division").alias("_raw"), F.when(folded != F.lit("null"), folded).alias("_folded")
    )
    side = S.stored(spark, label_map)
    mapped = report.join(side, report["division"] == side["_raw"], "left")
    return M.operations_kpi(mapped.withColumn("division", F.col("_folded")).drop("_raw", "_folded"))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers still owe per division, by age of the invoice in steps of 30 days.

    Reads the newest export. A line exported twice is one debt, so equal rows count once. Rows
    without an invoiced amount drop out; nothing collected counts as 0; credit notes stay.
    """
    run = Run(spark, data_dir)
    age = F.datediff(F.lit(run.newest), F.col("date_invoiced").cast("date"))
    lines = run.clean().distinct().where(F.col("total_invoiced").isNotNull())
    collected = F.coalesce(F.col("total_collected"), F.lit(0.0))
    return (
        lines.groupBy("division", (F.floor(age / 30) * 30).cast("long").alias("age_from"))
        .agg(
            F.count("*").alias("invoice_rows"),
            F.round(F.sum("total_invoiced"), 2).alias("invoiced"),
            F.round(F.sum(collected), 2).alias("collected"),
        )
        .withColumn("outstanding", F.round(F.col("invoiced") - F.col("collected"), 2))
    )


# Stages of a lead before it is won or lost, in order, with the date that marks each.
LEAD_STAGES = {
    "received": "date_received",
    "contacted": "date_contacted",
    "inspected": "date_inspected",
    "estimate_sent": "date_estimate_sent",
}


def open_lead_outlook(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Wins and revenue still to come from open leads, by how past leads that got as far ended.

    Per division and last stage reached. A job is won if any of its rows is, else lost once it
    has a closing date, else open. The win rate of a stage is that of all decided jobs of the
    division that reached it; the expected ticket is the mean positive invoice of its won rows.
    Everything comes from one aggregate per job.
    """
    report = Run(spark, data_dir, as_of).report().where(F.col("job_number").isNotNull())
    ticket = F.when(F.col("is_win") & (F.col("total_invoiced") > 0), F.col("total_invoiced"))
    jobs = report.groupBy("division", "job_number").agg(
        F.bool_or("is_win").alias("won"),
        F.count("date_closed").alias("closed"),
        F.sum(ticket).alias("invoiced"),
        F.count(ticket).alias("tickets"),
        *[(F.count(date) > 0).alias(stage) for stage, date in LEAD_STAGES.items()],
    )
    decided = F.col("won") | (F.col("closed") > 0)
    last = F.coalesce(*[F.when(F.col(s), F.lit(s)) for s in reversed(LEAD_STAGES)])
    stages = [
        F.struct(
            F.lit(s).alias("stage"),
            (~decided & (last == s)).alias("stands"),
            (decided & F.col(s)).alias("passed"),
        )
        for s in LEAD_STAGES
    ]
    return (
        jobs.select("division", "won", "invoiced", "tickets", F.inline(F.array(*stages)))
        .groupBy("division", "stage")
        .agg(
            F.count_if("stands").alias("open_leads"),
            F.count_if("passed").alias("past_leads"),
            F.count_if(F.col("passed") & F.col("won")).alias("past_wins"),
            F.try_divide(F.sum("invoiced"), F.sum("tickets").cast("double")).alias("avg_ticket"),
        )
        .where("open_leads > 0")
        .withColumn("win_rate", F.try_divide(F.col("past_wins").cast("double"), F.col("past_leads")))
        .withColumn("expected_wins", F.col("open_leads") * F.col("win_rate"))
        .select(
            "division", "stage", "open_leads", "past_leads", "past_wins", "win_rate", "avg_ticket",
            "expected_wins", (F.col("expected_wins") * F.col("avg_ticket")).alias("expected_revenue"),
        )
    )


# Milestones measured from received by the cycle-time report.
CYCLE_MILESTONES = MILESTONES[1:]


def cycle_time_by_division(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Exact median, 90th percentile and mean hours from received to each milestone.

    Per received month, division and milestone, over retained job rows (each
    invoice row counts); ``reached`` is the number of rows with the milestone set.
    """
    base = Run(spark, data_dir, as_of).base()
    hours = base.select(
        F.col("month_date_received").alias("month_date"),
        "division",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("milestone"), D.hour_gap("date_received", m).alias("hours"))
                    for m in CYCLE_MILESTONES
                ]
            )
        ),
    )
    stats = group_statistics(
        hours, ["month_date", "division", "milestone"], ["hours"], {"median": 0.5, "p90": 0.9}
    )
    return stats.select(
        "month_date",
        "division",
        "milestone",
        "rows",
        F.col("n_hours").alias("reached"),
        F.col("median_hours"),
        F.col("p90_hours"),
        F.col("avg_hours"),
    )


def referral_channel_mix(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Leads, wins and won invoice total per received month and referral category and type.

    Over retained job rows; labels are compared as exported (the text ``null``
    and a real NULL are separate groups). Wins are jobs with a won row.
    """
    base = Run(spark, data_dir, as_of).base()
    keys = ["month_date", "referred_by_contact_category", "referred_by_contact_type"]
    rows = base.withColumnRenamed("month_date_received", "month_date")
    return distinct_job_counts(
        rows, keys, count_name="leads", flags={"wins": "is_win"}, sums={"won_invoiced": _won_invoiced()}
    )


def forecast_scenario_scorecard(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    """Per forecast mode: months compared and the mean absolute and mean signed error of wins and revenue.

    Built on :func:`forecast_accuracy`; rows whose forecast is NULL are not
    compared. A NULL mode is its own group, as stored.
    """
    rows = forecast_accuracy(spark, data_dir, as_of, branch)
    compared_wins = F.col("wins_error").isNotNull()
    return rows.groupBy("source", "forecast_mode").agg(
        F.count_if(compared_wins).alias("months_compared"),
        F.avg(F.abs("wins_error")).alias("mean_abs_wins_error"),
        F.avg("wins_error").alias("mean_wins_error"),
        F.avg(F.abs("revenue_error")).alias("mean_abs_revenue_error"),
        F.avg("revenue_error").alias("mean_revenue_error"),
    )
