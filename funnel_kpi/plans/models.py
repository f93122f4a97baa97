"""The reporting tables as DataFrame -> DataFrame functions.

Lineage::

    export ─ newest export ─ clean_jobs ─ job_base ─┬─ enriched_jobs (adds cohort statistics)
                                                     ├─ job_report ─┬─ phase_durations
                                                     │              ├─ operations_kpi
                                                     │              └─ job_detail
                                                     └─ lead_list ─── published leads
    export (every snapshot) ─ monthly_funnel ─ run_rate_forecast ─┬─ monthly forecast table
                                                                  └─ daily forecast log

Nothing here reads the clock or triggers a Spark action, apart from finding the
newest export date when it is not given. ``as_of`` is always explicit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_kpi.functions import dates as D
from funnel_kpi.functions import flags as FL
from funnel_kpi.functions.parsing import (
    datetime_is_bad,
    null_sentinel,
    number_is_bad,
    parse_amount,
    parse_datetime,
    parse_plain_number,
)
from funnel_kpi.operators.cohorts import (
    group_statistics,
    rollup_jobs,
    start_cohorts,
)
from funnel_kpi.operators.profiling import export_dates
from funnel_kpi.operators.forecast import forecast_current_month, rank_months, scenario_rates
from funnel_kpi.operators.reshape import phase_empty_indicator, unpivot_phases, with_filler
from funnel_kpi.operators.snapshots import latest_snapshot, retain_years, trailing_months
from funnel_kpi.schema import (
    AMOUNT_COLUMNS,
    CLEAN_RENAMES,
    DATETIME_COLUMNS,
    DEFAULT_BRANCH,
    LEAD_SOURCE,
    MILESTONES,
    NUMBER_COLUMNS,
    PHASES,
    RAW_TEXT_COLUMNS,
    REPORT_SOURCE,
    SNAPSHOT_COL,
)
from funnel_kpi.sources.tables import stored


# ---------------------------------------------------------------- typing


def typed_column(c: str) -> Column:
    """The clean form of one export column, under its clean name."""
    name = CLEAN_RENAMES.get(c, c)
    if c in DATETIME_COLUMNS:
        expr = parse_datetime(c, name)
    elif c in AMOUNT_COLUMNS:
        expr = parse_amount(c, name)
    elif c in NUMBER_COLUMNS:
        expr = parse_plain_number(c, name)
    elif c == "estimator_name":
        expr = null_sentinel(c)
    else:
        expr = F.col(c)
    return expr.alias(name)


def require_parseable(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fail the job when any of ``cols`` holds a value the typing step cannot parse.

    Use it for columns a job must check but does not output, which the
    optimizer would otherwise prune together with their parsing.
    """
    cond = F.lit(True)
    for c in cols:
        bad = datetime_is_bad(c) if c in DATETIME_COLUMNS else number_is_bad(
            c, "" if c in NUMBER_COLUMNS else "$,"
        )
        cond = cond & F.when(
            bad, F.raise_error(F.concat(F.lit(f"unparseable value in {c}: "), F.col(c)))
        ).otherwise(F.lit(True))
    return df.where(cond)


def clean_jobs(export: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    """The newest export, typed: 50 columns, five of them renamed; a bad value fails the job."""
    return latest_snapshot(export, snapshot).select(*[typed_column(c) for c in RAW_TEXT_COLUMNS])


# ---------------------------------------------------------------- job level


def phase_gaps() -> dict[str, Column]:
    """The nine milestone gaps and received-to-furthest, in days then in hours."""
    chain = list(MILESTONES)
    furthest = D.furthest_milestone(chain)
    pairs = list(zip(chain[:-1], chain[1:]))
    out: dict[str, Column] = {}
    for phase, (a, b) in zip(PHASES, pairs):
        out[f"days_to_{phase}"] = D.day_gap(a, b)
    out["consecutive_days"] = D.day_gap(chain[0], furthest)
    for phase, (a, b) in zip(PHASES, pairs):
        out[f"hours_to_{phase}"] = D.hour_gap(a, b)
    out["consecutive_hours"] = D.hour_gap(chain[0], furthest)
    return out


def job_base(clean: DataFrame, as_of: dt.date, branch: str = DEFAULT_BRANCH, years: int = 5) -> DataFrame:
    """Retained clean jobs with durations, ``base`` flags, calendar buckets and positive amounts.

    Retention runs first, so every later statistic sees retained rows only.
    """
    kept = retain_years(clean, as_of, years)
    cols: dict[str, Column] = {"branch": F.lit(branch)}
    cols.update(phase_gaps())
    cols.update(FL.status_flags("base"))
    cols.update(FL.conversion_flags())
    cols["bad_lead"] = FL.bad_lead_flag()
    cols["week_date_received"] = D.week_start("date_received")
    cols["week_date_started"] = D.week_start("date_started")
    cols["month_date_received"] = D.month_start("date_received")
    cols["month_date_started"] = D.month_start("date_started")
    cols["year_date_received"] = D.year_of("date_received")
    cols["year_date_started"] = D.year_of("date_started")
    cols["win_total_invoiced_norm"] = FL.won_positive_amount()
    cols["total_invoiced_norm"] = FL.positive_amount()
    cols["data_issue"] = FL.data_issue_flag()
    return kept.select("*", *[v.alias(k) for k, v in cols.items()])


TICKET_VALUES = ["win_total_invoiced_norm", "total_invoiced_norm"]

# Cohort periods: name and the job_base column holding the period start.
COHORT_PERIODS = (("week", "week_date_received"), ("month", "month_date_received"))


def cohort_ticket_stats(base: DataFrame) -> DataFrame:
    """Exact median and mean of positive invoice amounts per branch and received week and month.

    Both periods are computed in one pass: each row is counted once under its
    week and once under its month. Columns: branch, period, period_start, rows,
    and med_/avg_/n_ of each ticket value.
    """
    periods = F.array(
        *[F.struct(F.lit(p).alias("period"), F.col(c).alias("period_start")) for p, c in COHORT_PERIODS]
    )
    stacked = base.select("branch", F.inline(periods), *TICKET_VALUES)
    return group_statistics(stacked, ["branch", "period", "period_start"], TICKET_VALUES)


# Stored names of the eight cohort columns, in table order: (period, statistic, value column).
COHORT_COLUMNS = (
    ("week_win_med_total_invoiced", "week", "med", "win_total_invoiced_norm"),
    ("month_win_med_total_invoiced", "month", "med", "win_total_invoiced_norm"),
    ("week_med_total_invoiced", "week", "med", "total_invoiced_norm"),
    ("month_med_total_invoiced", "month", "med", "total_invoiced_norm"),
    ("week_win_avg_total_invoiced", "week", "avg", "win_total_invoiced_norm"),
    ("month_win_avg_total_invoiced", "month", "avg", "win_total_invoiced_norm"),
    ("week_avg_total_invoiced", "week", "avg", "total_invoiced_norm"),
    ("month_avg_total_invoiced", "month", "avg", "total_invoiced_norm"),
)


def attach_cohort_stats(base: DataFrame) -> DataFrame:
    """Add each row's week and month cohort medians and means (8 columns).

    The statistics hold one row per cohort; they are materialized once and,
    when their size allows, broadcast, so the wide job rows are never shuffled
    by week or month (a busy week cannot pile its rows into one task).
    """
    stats = stored(base.sparkSession, cohort_ticket_stats(base))
    out = base
    for period, key in COHORT_PERIODS:
        side = stats.where(F.col("period") == period).select(
            F.col("branch").alias("_b"),
            F.col("period_start").alias("_k"),
            *[
                F.col(f"{stat}_{value}").alias(name)
                for name, p, stat, value in COHORT_COLUMNS
                if p == period
            ],
        )
        out = out.join(side, (out["branch"] == side["_b"]) & out[key].eqNullSafe(side["_k"]), "left")
        out = out.drop("_b", "_k")
    return out.select(*base.columns, *[name for name, *_ in COHORT_COLUMNS])


def enriched_jobs(clean: DataFrame, as_of: dt.date, branch: str = DEFAULT_BRANCH) -> DataFrame:
    """The 96-column enriched job table: :func:`job_base` plus cohort medians and means."""
    return attach_cohort_stats(job_base(clean, as_of, branch))


def job_report(base: DataFrame) -> DataFrame:
    """The 30-column report. Its ``days_*`` and ``consecutive_days`` hold hour counts
    under the names dashboards have always read, and loss uses the ``report`` rule."""
    report_flags = FL.status_flags("report")
    return base.select(
        "job_number",
        "division",
        "date_received",
        "date_contacted",
        "date_inspected",
        "date_estimate_sent",
        "date_started",
        "date_closed",
        "total_invoiced",
        "total_job_cost",
        "working_gp_pct",
        "estimator",
        "secondary_loss_type",
        "job_completion_percentage",
        F.col("hours_to_contact").alias("days_to_contact"),
        F.col("hours_to_inspect").alias("days_to_inspect"),
        F.col("hours_to_send_estimate").alias("days_to_send_estimate"),
        F.col("hours_to_start").alias("days_to_start"),
        F.col("hours_to_close").alias("days_to_close"),
        F.col("consecutive_hours").alias("consecutive_days"),
        "is_pending",
        "is_inprogress",
        "is_incomplete",
        "lead_to_contact",
        "lead_to_inspect",
        "bad_lead",
        "date_of_work_authorization",
        report_flags["is_win"].alias("is_win"),
        report_flags["is_loss"].alias("is_loss"),
        F.lit(REPORT_SOURCE).alias("source"),
    )


# Lead list columns: (output name, job_base column).
LEAD_COLUMNS: tuple[tuple[str, str], ...] = (
    ("date_estimate_sent", "date_estimate_sent"),
    ("total_estimates", "total_estimates"),
    ("date_received", "date_received"),
    ("customer_contact_category", "loss_category"),
    ("date_closed", "date_closed"),
    ("date_estimate_approved", "date_estimate_approved"),
    ("date_loss", "date_of_loss"),
    ("date_invoiced", "date_invoiced"),
    ("date_cos", "date_of_cos"),
    ("date_majority_completion", "date_of_majority_completion"),
    ("date_work_authorization", "date_of_work_authorization"),
    ("date_started", "date_started"),
    ("division", "division"),
    ("estimator", "estimator"),
    ("foreman", "foreman"),
    ("insurance_carrier", "insurance_carrier"),
    ("job_name", "job_name"),
    ("job_number", "job_number"),
    ("status", "job_status"),
    ("address", "loss_address"),
    ("city", "city"),
    ("state_province", "state_province"),
    ("type_of_loss", "type_of_loss"),
    ("zip_postal_code", "zip_postal_code"),
    ("referredby_contactname", "referred_by_contact"),
)


def lead_list(base: DataFrame) -> DataFrame:
    """Distinct lead records (32 columns) with ``base`` win and loss flags and source ``Base``.

    ``invoice_number`` is not part of a lead, so equal invoices of one job
    collapse while unequal ones stay.
    """
    return base.select(
        *[F.col(src).alias(name) for name, src in LEAD_COLUMNS],
        F.lit(LEAD_SOURCE).alias("source"),
        "branch",
        "is_win",
        "is_loss",
        "total_invoiced",
        "date_inspected",
        "total_collected",
    ).distinct()


# ---------------------------------------------------------------- report tables


PHASE_IDS = [
    "job_number",
    "week_date",
    "division",
    "estimator",
    "is_win",
    "is_loss",
    "is_pending",
    "is_inprogress",
    "is_incomplete",
    "lead_to_contact",
    "lead_to_inspect",
    "total_invoiced",
    "consecutive_days",
]


def phase_durations(report: DataFrame, match_labels: bool = False) -> DataFrame:
    """Five phase rows per report row, with the received week; ``days`` holds hours.

    ``empty_phase`` stays NULL, as the published table has always had it; with
    ``match_labels=True`` it is the intended 0/1 missing-milestone indicator.
    """
    withweek = report.withColumn("week_date", D.week_start("date_received"))
    extra = FL.empty_indicators() if match_labels else {}
    long = unpivot_phases(withweek, PHASE_IDS, extra)
    empty = phase_empty_indicator() if match_labels else F.lit(None).cast("long")
    return long.select(
        *PHASE_IDS[:11],
        "phase",
        "days",
        "total_invoiced",
        "consecutive_days",
        empty.alias("empty_phase"),
    )


def operations_kpi(report: DataFrame) -> DataFrame:
    """Leads and wins by received month beside starts, revenue and gross profit by start month.

    Per month, division and bad-lead flag. Start figures come from the group of
    equal month, division and flag (plain equality: a NULL division never
    matches), else NULL; start groups without a lead group are dropped.

    Both sides derive from one aggregate per (received month, division,
    bad-lead flag, job), partial-aggregated map-side and stored once in the
    shared checkpoint folder, so the report rows are read once: the lead side
    counts its jobs, the start side rolls the won rows of each job up.
    """
    keys = ["month_date", "division", "bad_lead"]
    won = F.col("is_win")
    per_job = (
        report.withColumn("month_date", D.month_start("date_received"))
        .groupBy(*keys, "job_number")
        .agg(
            F.bool_or(won).alias("_won"),
            F.max(F.when(won, F.col("date_started"))).alias("_started"),
            F.sum(F.when(won, F.col("total_invoiced"))).alias("_invoiced"),
            F.max(F.when(won, F.col("total_job_cost"))).alias("_cost"),
        )
        .checkpoint(eager=True)
    )
    has_job = F.col("job_number").isNotNull()
    leads = per_job.groupBy(*keys).agg(
        F.count("job_number").alias("leads"),
        F.count_if(has_job & F.col("_won")).alias("wins"),
    )
    jobs = (
        per_job.where(F.col("_won"))
        .groupBy("division", "job_number")
        .agg(
            F.max("_started").alias("date_started"),
            F.sum("_invoiced").alias("total_invoiced"),
            F.max("_cost").alias("total_job_cost"),
            F.bool_or("bad_lead").alias("bad_lead"),
        )
    )
    starts = start_cohorts(jobs)
    return leads.join(starts, keys, "left").select(
        *keys, "leads", "wins", "starts_in_month", "total_invoiced_in_month", "gp_in_month"
    )


def job_detail(report: DataFrame) -> DataFrame:
    """One row per division and job, won or not, with its start month."""
    return rollup_jobs(report).select(
        "division",
        "job_number",
        "date_started",
        "date_received",
        "total_invoiced",
        "total_job_cost",
        "date_inspected",
        D.month_start("date_started").alias("month_date_started"),
    )


# ---------------------------------------------------------------- monthly funnel and forecast


def funnel_rows(export: DataFrame, keep_snapshot: bool = False) -> DataFrame:
    """Export rows reduced to what the monthly funnel needs: activity month, job, win, amount.

    Reads six export columns (and ``snapshot_date`` when asked). Dates that a row's outcome
    does not depend on are checked all the same.
    """
    checked = require_parseable(
        export, ["date_received", "date_started", "date_of_work_authorization"]
    )
    closed = parse_datetime("date_closed")
    started = parse_datetime("date_started")
    authorized = parse_datetime("date_of_work_authorization")
    return checked.select(
        *([SNAPSHOT_COL] if keep_snapshot else []),
        D.month_start(F.coalesce(closed, started)).alias("week_date"),
        F.col("job_number"),
        (started.isNotNull() | authorized.isNotNull()).alias("is_win"),
        parse_amount("total_invoiced").alias("total_invoiced"),
    )


def job_month_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per activity month, job and further ``keys``: whether it was won, and sums over its rows.

    Sums of these rows over any of the keys are those of the export rows behind them.
    """
    won = F.col("is_win")
    amt = F.col("total_invoiced")
    positive_won = won & (amt > 0)
    return rows.groupBy(*keys, "week_date", "job_number").agg(
        F.bool_or(won).alias("won"),
        F.sum(F.when(won, amt).otherwise(F.lit(0.0))).alias("revenue"),
        F.sum(F.when(positive_won, amt)).alias("tickets_total"),
        F.count_if(positive_won).alias("tickets"),
    )


def month_totals(per_job: DataFrame, source: str) -> DataFrame:
    """The monthly funnel from one row per activity month and job."""
    has_job = F.col("job_number").isNotNull()
    return per_job.groupBy("week_date").agg(
        F.lit(source).alias("source"),
        F.count("job_number").alias("jobs"),
        F.count_if(has_job & F.col("won")).alias("wins"),
        F.sum("revenue").alias("total_invoiced"),
        F.try_divide(F.sum("tickets_total"), F.sum("tickets").cast("double")).alias("avg_total_invoiced"),
    ).select("source", "week_date", "jobs", "wins", "total_invoiced", "avg_total_invoiced")


def monthly_funnel_counts(export: DataFrame, source: str = DEFAULT_BRANCH) -> DataFrame:
    """Jobs, wins, won revenue and mean positive won ticket per activity month, without filler.

    Every export and every repeated row adds again to revenue. Aggregation is
    two-level: per (month, job) first, partial-aggregated map-side, then per month.
    """
    return month_totals(job_month_sums(funnel_rows(export), []), source)


def monthly_funnel(
    export: DataFrame,
    as_of: dt.date,
    source: str = DEFAULT_BRANCH,
    guard: str = "sum",
) -> DataFrame:
    """The monthly funnel over every export, plus the zero row for an absent run month."""
    return with_filler(monthly_funnel_counts(export, source), as_of, guard)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def monthly_funnel_by_run_date(export: DataFrame, source: str = DEFAULT_BRANCH) -> DataFrame:
    """The monthly funnel as a run on each export date would compute it, for all dates at once.

    A run on date d sees only the exports taken on or before d. Instead of
    recomputing the funnel per date, one pass finds, per (month, job), the first
    export holding the job and the first holding a won row, and per (month,
    export) the revenue and positive-ticket increments. Running sums over export
    dates then give every date's counts, exactly. Rows: ``as_of`` plus the funnel
    columns, the run-month filler included (``sum`` guard).
    """
    rows = funnel_rows(export, keep_snapshot=True)
    s = F.col(SNAPSHOT_COL)
    won = F.col("is_win")
    amt = F.col("total_invoiced")
    month_keys = ["week_date", SNAPSHOT_COL]
    firsts = (
        rows.where(F.col("job_number").isNotNull())
        .groupBy("week_date", "job_number")
        .agg(F.min(s).alias("_first"), F.min(F.when(won, s)).alias("_first_won"))
    )
    new_jobs = firsts.groupBy("week_date", F.col("_first").alias(SNAPSHOT_COL)).agg(
        F.count(F.lit(1)).alias("new_jobs")
    )
    new_wins = (
        firsts.where(F.col("_first_won").isNotNull())
        .groupBy("week_date", F.col("_first_won").alias(SNAPSHOT_COL))
        .agg(F.count(F.lit(1)).alias("new_wins"))
    )
    contribution = F.when(won, amt).otherwise(F.lit(0.0))
    positive = won & (amt > 0)
    money = rows.groupBy(*month_keys).agg(
        F.sum(contribution).alias("rev"),
        F.count(contribution).alias("rev_n"),
        F.sum(F.when(positive, amt)).alias("pos_sum"),
        F.count_if(positive).alias("pos_n"),
    )
    inc = money
    for part in (new_jobs, new_wins):
        inc = inc.join(part, _null_safe_keys(inc, part, month_keys), "left").select(
            *[inc[c] for c in inc.columns], *[part[c] for c in part.columns if c not in month_keys]
        )
    measures = ["new_jobs", "new_wins", "rev", "rev_n", "pos_sum", "pos_n"]
    dates = export_dates(export).select(F.col(SNAPSHOT_COL).alias("as_of"))
    first_export = inc.groupBy("week_date").agg(F.min(SNAPSHOT_COL).alias("_since"))
    # One grid row per month and every export date from the month's first export on.
    grid = first_export.join(dates, F.col("as_of") >= F.col("_since")).select(
        "week_date", F.col("as_of").alias("_t"), F.lit(1).alias("_kind"), *[F.lit(None).alias(m) for m in measures]
    )
    events = inc.select(
        "week_date", F.col(SNAPSHOT_COL).alias("_t"), F.lit(0).alias("_kind"), *measures
    ).unionByName(grid)
    upto = (
        Window.partitionBy("week_date")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = events.select(
        "week_date", "_t", "_kind", *[F.sum(m).over(upto).alias(m) for m in measures]
    ).where(F.col("_kind") == 1)
    counts = totals.select(
        F.col("_t").alias("as_of"),
        F.lit(source).alias("source"),
        "week_date",
        F.coalesce(F.col("new_jobs"), F.lit(0)).cast("long").alias("jobs"),
        F.coalesce(F.col("new_wins"), F.lit(0)).cast("long").alias("wins"),
        F.when(F.col("rev_n") > 0, F.col("rev")).alias("total_invoiced"),
        F.try_divide(F.col("pos_sum"), F.col("pos_n").cast("double")).alias("avg_total_invoiced"),
    )
    return with_filler(counts, F.col("as_of"), "sum", by=("as_of",))


def run_rate_forecast_by_run_date(funnels: DataFrame) -> DataFrame:
    """Run-rate forecasts for every run date at once, from :func:`monthly_funnel_by_run_date`."""
    keys = ("as_of", "source")
    recent = funnels.where(
        F.col("week_date") >= F.add_months(F.col("as_of"), -12).cast("timestamp_ntz")
    )
    ranked = rank_months(recent, keys)
    return forecast_current_month(ranked, scenario_rates(ranked, keys), F.col("as_of"), keys)


def run_rate_forecast(funnel: DataFrame, as_of: dt.date) -> DataFrame:
    """Each source's newest month of the last 12, projected under the three scenarios."""
    ranked = rank_months(trailing_months(funnel, as_of, 12))
    return forecast_current_month(ranked, scenario_rates(ranked), as_of)


def run_month_forecast(funnel: DataFrame, as_of: dt.date, source: str) -> DataFrame:
    """The run month projected under the three scenarios, whatever later months hold.

    Months after the run month, which only mistyped dates create, are left out; a run month
    without activity counts as a month with no jobs.
    """
    month = F.trunc(F.lit(as_of), "month").cast("timestamp_ntz")
    known = trailing_months(funnel, as_of, 12).where(F.col("week_date") <= month)
    zeros = [F.lit(0).cast(funnel.schema[c].dataType).alias(c) for c in funnel.columns[2:]]
    idle = (
        known.agg(F.count_if(F.col("week_date") == month).alias("n"))
        .where("n = 0")
        .select(F.lit(source).alias("source"), month.alias("week_date"), *zeros)
    )
    ranked = rank_months(known.unionByName(idle))
    return forecast_current_month(ranked, scenario_rates(ranked), as_of)


def forecast_log_rows(forecast: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows of the daily forecast log for a run on ``as_of``."""
    return forecast.select(
        "source",
        "forecast_mode",
        F.lit(as_of).alias("day_forecast"),
        F.col("jobs").alias("leads"),
        F.col("wins").alias("starts"),
        F.col("wins_to_date").alias("estimated_wins"),
    )
