"""Hand-computed cases for the semantics that are easy to get wrong.

All job data in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from funnel_kpi.functions import dates as D
from funnel_kpi.functions import flags as FL
from funnel_kpi.functions.parsing import parse_amount, parse_datetime
from funnel_kpi.operators.cohorts import median_and_mean
from funnel_kpi.operators.profiling import future_dated_milestones, label_variants
from funnel_kpi.operators.reshape import month_filler
from funnel_kpi.plans import models as M
from tests.builders import export_rows, funnel_rows

AS_OF = dt.date(2024, 6, 10)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v").alias("x")).collect()]


# ---------------------------------------------------------------- parsing


def test_money_parsing(spark):
    got = _one_col(spark, ["$1,234.50", "-$20.00", "null", None, "$0.00", "1234.50"], parse_amount)
    assert got == [1234.5, -20.0, None, None, 0.0, 1234.5]


@pytest.mark.parametrize("bad", ["", "NULL", "35%", "(12.00)", " 12.00", "1e5"])
def test_money_parsing_rejects(spark, bad):
    with pytest.raises(PySparkException):
        _one_col(spark, [bad], parse_amount)


def test_datetime_parsing(spark):
    got = _one_col(
        spark,
        ["2024-03-09 23:50:00", "2024-03-09T23:50:00", "2024-03-09", "2024-03-09 23:50:00.125", "null", None],
        parse_datetime,
    )
    assert got == [
        dt.datetime(2024, 3, 9, 23, 50),
        dt.datetime(2024, 3, 9, 23, 50),
        dt.datetime(2024, 3, 9),
        dt.datetime(2024, 3, 9, 23, 50, 0, 125000),
        None,
        None,
    ]


@pytest.mark.parametrize("bad", ["03/01/2024", "2024-02-30", "NULL", "", "2024", "2024-01-01 25:00:00"])
def test_datetime_parsing_rejects(spark, bad):
    with pytest.raises(PySparkException):
        _one_col(spark, [bad], parse_datetime)


def test_clean_jobs_keeps_null_text_in_untyped_columns(spark):
    export = export_rows(spark, [{"job_number": "J1", "division": "null", "estimator_name": "null"}])
    row = M.clean_jobs(export).first()
    assert row["division"] == "null" and row["estimator"] is None


def test_clean_jobs_reads_only_newest_export(spark):
    export = export_rows(
        spark,
        [
            {"job_number": "J1", "snapshot_date": dt.date(2024, 5, 1), "date_of_cos": "03/01/2024"},
            {"job_number": "J2", "snapshot_date": dt.date(2024, 6, 1)},
        ],
    )
    assert [r["job_number"] for r in M.clean_jobs(export).collect()] == ["J2"]


# ---------------------------------------------------------------- durations and weeks

GAPS = [
    ("2024-03-09 23:50:00", "2024-03-10 00:10:00", 1, 1, dt.datetime(2024, 3, 3)),
    ("2024-03-10 00:10:00", "2024-03-09 23:50:00", -1, -1, dt.datetime(2024, 3, 10)),
    ("2024-03-11 08:00:00", "2024-03-11 08:59:00", 0, 0, dt.datetime(2024, 3, 10)),
    ("2024-02-28 12:00:00", "2024-03-01 11:00:00", 2, 47, dt.datetime(2024, 2, 25)),
    ("2024-03-10 00:10:00", "2024-03-10 02:30:00", 0, 2, dt.datetime(2024, 3, 10)),
    ("2024-01-01 00:00:00", None, None, None, dt.datetime(2023, 12, 31)),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_gaps_count_boundaries_and_weeks_start_sunday(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(a, b) for a, b, *_ in GAPS], "a string, b string").select(
            parse_datetime("a").alias("a"), parse_datetime("b").alias("b")
        )
        got = df.select(
            D.day_gap("a", "b").alias("d"), D.hour_gap("a", "b").alias("h"), D.week_start("a").alias("w")
        ).collect()
        assert [(r.d, r.h, r.w) for r in got] == [(d, h, w) for _, _, d, h, w in GAPS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_furthest_milestone_follows_chain_order(spark):
    export = export_rows(
        spark,
        [
            {
                "job_number": "J1",
                "date_received": "2024-01-01 00:00:00",
                "date_contacted": "2024-03-01 00:00:00",
                "date_inspected": "2024-01-05 00:00:00",
            }
        ],
    )
    row = M.clean_jobs(export).select(*[v.alias(k) for k, v in M.phase_gaps().items()]).first()
    assert row["consecutive_days"] == 4
    assert row["days_to_inspect"] == -56


def test_months_back_clamps_to_month_end():
    assert D.months_back(dt.date(2024, 3, 31), 1) == dt.date(2024, 2, 29)
    assert D.months_back(dt.date(2024, 6, 10), 12) == dt.date(2023, 6, 10)


# ---------------------------------------------------------------- status flags

FLAG_CASES = [
    # started, authorized, closed -> win, loss base, loss report, loss monthly, pending, inprog base, inprog monthly
    (0, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    (0, 0, 1, 0, 1, 1, 1, 0, 0, 0),
    (0, 1, 0, 1, 0, 0, 0, 0, 0, 1),
    (0, 1, 1, 1, 1, 1, 0, 0, 0, 0),
    (1, 0, 0, 1, 0, 0, 0, 0, 1, 1),
    (1, 0, 1, 1, 0, 1, 0, 0, 0, 0),
    (1, 1, 0, 1, 0, 0, 0, 0, 1, 1),
    (1, 1, 1, 1, 0, 0, 0, 0, 0, 0),
]


def test_status_flags_three_rule_sets(spark):
    day = "2024-02-01 10:00:00"
    rows = []
    for i, (s, a, c, *_) in enumerate(FLAG_CASES):
        rows.append(
            {
                "job_number": f"J{i}",
                "date_received": day,
                "date_started": day if s else "null",
                "date_of_work_authorization": day if a else "null",
                "date_closed": day if c else "null",
            }
        )
    clean = M.clean_jobs(export_rows(spark, rows))
    base, report, monthly = (FL.status_flags(r) for r in ("base", "report", "monthly"))
    got = clean.select(
        "job_number",
        base["is_win"].cast("int"),
        base["is_loss"].cast("int"),
        report["is_loss"].cast("int"),
        monthly["is_loss"].cast("int"),
        base["is_pending"].cast("int"),
        base["is_inprogress"].cast("int"),
        monthly["is_inprogress"].cast("int"),
    ).collect()
    by_job = {r[0]: tuple(r[1:]) for r in got}
    for i, case in enumerate(FLAG_CASES):
        assert by_job[f"J{i}"] == case[3:], i


BAD_LEAD_CASES = [
    ("reconstruction", "55", "storm", True),
    ("reconstruction", "null", "bad lead", False),
    ("Reconstruction", "55", "storm", False),
    (None, "0", "bad lead", True),
    ("water", "55", "Bad lead", False),
    ("water", "55", "badger damage", True),
    ("reconstruction ", "55", " bad lead", False),
    ("null", "55", None, False),
]


def test_bad_lead_flag(spark):
    rows = [
        {"job_number": f"J{i}", "division": d, "job_completion_percentage": c, "secondary_loss_type": t}
        for i, (d, c, t, _) in enumerate(BAD_LEAD_CASES)
    ]
    clean = M.clean_jobs(export_rows(spark, rows))
    got = {r[0]: r[1] for r in clean.select("job_number", FL.bad_lead_flag()).collect()}
    assert [got[f"J{i}"] for i in range(len(BAD_LEAD_CASES))] == [e for *_, e in BAD_LEAD_CASES]


def test_retention_keeps_six_calendar_years(spark):
    export = export_rows(
        spark,
        [
            {"job_number": "keep", "date_received": "2019-01-01 00:00:00"},
            {"job_number": "drop", "date_received": "2018-12-31 23:59:00"},
            {"job_number": "none"},
            {"job_number": "future", "date_received": "2031-01-01 00:00:00"},
        ],
    )
    kept = M.job_base(M.clean_jobs(export), dt.date(2024, 5, 1))
    assert sorted(r[0] for r in kept.select("job_number").collect()) == ["future", "keep"]


# ---------------------------------------------------------------- cohort statistics


def test_cohort_median_and_mean(spark):
    amounts = [("100", True), ("200", True), ("900", False), ("0", False), ("-50", False), ("null", False)]
    rows = [
        {
            "job_number": f"J{i}",
            "date_received": "2024-03-05 09:00:00",
            "date_started": "2024-03-06 09:00:00" if started else "null",
            "total_invoiced": a,
        }
        for i, (a, started) in enumerate(amounts)
    ]
    base = M.job_base(M.clean_jobs(export_rows(spark, rows)), AS_OF)
    stats = M.cohort_ticket_stats(base).where(F.col("period") == "month").first()
    assert stats["med_total_invoiced_norm"] == 200.0
    assert stats["avg_total_invoiced_norm"] == 400.0
    assert stats["med_win_total_invoiced_norm"] == 150.0
    assert stats["avg_win_total_invoiced_norm"] == 150.0
    enriched = M.attach_cohort_stats(base)
    assert enriched.select("month_med_total_invoiced").distinct().collect()[0][0] == 200.0
    assert len(enriched.columns) == 96


def test_exact_median_matches_sorting(spark):
    import random

    rng = random.Random(7)
    data = [(g, float(rng.randint(-50, 500))) for g in range(5) for _ in range(rng.randint(1, 40))]
    data += [(9, None)]
    df = spark.createDataFrame(data, "g int, v double")
    got = {r.g: r.med_v for r in median_and_mean(df, ["g"], ["v"]).collect()}
    for g in {g for g, _ in data}:
        vals = sorted(v for k, v in data if k == g and v is not None)
        if not vals:
            assert got[g] is None
            continue
        n = len(vals)
        want = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert got[g] == want


# ---------------------------------------------------------------- report tables


def _kpi_export(spark):
    def job(name, received, started="null", authorized="null", amounts=("null",), cost="null"):
        return [
            {
                "job_number": name,
                "division": "water",
                "secondary_loss_type": "storm",
                "date_received": f"2024-{received} 09:00:00",
                "date_started": started if started == "null" else f"2024-{started} 09:00:00",
                "date_of_work_authorization": authorized if authorized == "null" else f"2024-{authorized} 09:00:00",
                "total_invoiced": a,
                "total_job_cost": cost,
                "invoice_number": f"INV-{name}-{i}",
            }
            for i, a in enumerate(amounts)
        ]

    rows = (
        job("A", "01-30", "02-02", amounts=("100", "200"), cost="120")
        + job("B", "02-05", "02-06", amounts=("50",))
        + job("C", "02-07", authorized="02-08", amounts=("70",), cost="10")
        + job("D", "02-20", "03-01", amounts=("400",), cost="100")
        + job("E", "02-21")
    )
    return export_rows(spark, rows)


def test_operations_kpi_case(spark):
    report = M.job_report(M.job_base(M.clean_jobs(_kpi_export(spark)), AS_OF))
    got = {
        r.month_date.month: (r.leads, r.wins, r.starts_in_month, r.total_invoiced_in_month, r.gp_in_month)
        for r in M.operations_kpi(report).collect()
    }
    assert got == {1: (1, 1, None, None, None), 2: (4, 3, 2, 350.0, 180.0)}


def test_job_detail_sums_invoices_and_takes_max_cost(spark):
    report = M.job_report(M.job_base(M.clean_jobs(_kpi_export(spark)), AS_OF))
    a = M.job_detail(report).where(F.col("job_number") == "A").first()
    assert (a.total_invoiced, a.total_job_cost, a.month_date_started) == (300.0, 120.0, dt.datetime(2024, 2, 1))


def test_phase_rows(spark):
    export = export_rows(
        spark,
        [{"job_number": "J1", "date_received": "2024-03-09 23:50:00", "date_contacted": "2024-03-10 00:10:00"}],
    )
    report = M.job_report(M.job_base(M.clean_jobs(export), AS_OF))
    plain = M.phase_durations(report).orderBy("phase").collect()
    assert len(plain) == 5
    assert {r.phase: r.days for r in plain} == {
        "contact": 1,
        "inspect": None,
        "estimate": None,
        "start": None,
        "finish": None,
    }
    assert all(r.empty_phase is None for r in plain)
    assert plain[0].week_date == dt.datetime(2024, 3, 3)
    matched = {r.phase: r.empty_phase for r in M.phase_durations(report, match_labels=True).collect()}
    assert matched == {"contact": 0, "inspect": 1, "estimate": 1, "start": 1, "finish": 1}


def test_lead_list_collapses_equal_invoices_only(spark):
    same = {"job_number": "J1", "date_received": "2024-01-02 10:00:00", "total_invoiced": "$10.00"}
    rows = [
        dict(same, invoice_number="I1"),
        dict(same, invoice_number="I2"),
        dict(same, invoice_number="I3", total_invoiced="$11.00"),
    ]
    leads = M.lead_list(M.job_base(M.clean_jobs(export_rows(spark, rows)), AS_OF))
    assert leads.count() == 2
    assert len(leads.columns) == 32


# ---------------------------------------------------------------- monthly funnel and filler


def test_monthly_funnel_counts_every_export(spark):
    x = {"job_number": "X", "date_received": "2024-04-20 10:00:00", "date_started": "2024-04-28 10:00:00", "total_invoiced": "$100.00"}
    y = {"job_number": "Y", "date_received": "2024-04-21 10:00:00"}
    rows = []
    for i, snap in enumerate([dt.date(2024, 5, 1), dt.date(2024, 5, 15), dt.date(2024, 6, 1)]):
        xr = dict(x, snapshot_date=snap)
        if i == 2:
            xr["date_closed"] = "2024-05-02 10:00:00"
        rows += [xr, dict(y, snapshot_date=snap)]
    funnel = M.monthly_funnel(export_rows(spark, rows), AS_OF)
    got = {
        (r.week_date.month if r.week_date else None): (r.jobs, r.wins, r.total_invoiced, r.avg_total_invoiced)
        for r in funnel.collect()
    }
    assert got == {4: (1, 1, 200.0, 100.0), 5: (1, 1, 100.0, 100.0), None: (1, 0, 0.0, None)}


@pytest.mark.parametrize(
    "months, sum_guard, calendar_guard",
    [
        (["2024-04-01", "2024-05-01"], True, True),
        (["2024-05-01", None], False, True),
        (["2023-07-01", "2024-05-01"], False, True),
        (["2024-06-01"], False, False),
    ],
)
def test_filler_guards(spark, months, sum_guard, calendar_guard):
    funnel = funnel_rows(spark, [("Northside", m, 3, 1, 10.0, 10.0) for m in months])
    for guard, want in (("sum", sum_guard), ("calendar", calendar_guard)):
        rows = month_filler(funnel, AS_OF, guard).collect()
        assert (len(rows) == 1) is want, guard
        if rows:
            assert tuple(rows[0]) == ("Northside", dt.datetime(2024, 6, 1), 0, 0, 0.0, 0.0)


# ---------------------------------------------------------------- forecast

FORECAST_INPUT = [
    ("S", "2023-06-01", 10, 10, 0.0, 9000.0),
    ("S", "2024-02-01", 10, 8, 0.0, 4000.0),
    ("S", "2024-03-01", 10, 4, 0.0, 1000.0),
    ("S", "2024-04-01", 20, 6, 0.0, None),
    ("S", "2024-05-01", 10, 5, 0.0, 3000.0),
    ("S", "2024-06-01", 5, 1, 0.0, 500.0),
]


def _forecast(spark, rows):
    out = M.run_rate_forecast(funnel_rows(spark, rows), AS_OF).collect()
    return {(r.source, r.forecast_mode): r for r in out}


def test_forecast_scenarios(spark):
    other = [("T", m, 7, 7, 0.0, 1.0) for m in ("2024-01-01", "2024-06-01")]
    got = _forecast(spark, FORECAST_INPUT + other)
    expected = {
        "Last Month": (0.5, 0.25, 7.5, 2.5, 3000.0, 22500.0),
        "Best Month": (0.8, 0.4, 12.0, 4.0, 4000.0, 48000.0),
        "Trailing 3 Months": (0.4, 0.2, 6.0, 2.0, 2000.0, 12000.0),
    }
    for mode, want in expected.items():
        r = got[("S", mode)]
        assert (r.leads_per_day, r.days_in_month, r.best_month, r.days_to_date) == (0.5, 30, 5, 10)
        have = (
            r.previous_win_pct,
            r.estimated_wins_per_day,
            r.wins_in_month,
            r.wins_to_date,
            r.avg_total_invoiced_ytd,
            r.total_invoiced_in_month,
        )
        assert have == pytest.approx(want), mode
    assert len(got) == 6


def test_forecast_best_month_tie_goes_to_latest(spark):
    rows = [r if r[1] != "2024-05-01" else ("S", "2024-05-01", 10, 8, 0.0, 3000.0) for r in FORECAST_INPUT]
    assert _forecast(spark, rows)[("S", "Best Month")].total_invoiced_in_month == pytest.approx(36000.0)


def test_forecast_zero_jobs_month(spark):
    rows = [r if r[1] != "2024-06-01" else ("S", "2024-06-01", 0, 0, 0.0, 0.0) for r in FORECAST_INPUT]
    got = _forecast(spark, rows)
    for mode in ("Last Month", "Best Month", "Trailing 3 Months"):
        r = got[("S", mode)]
        assert r.win_pct is None
        assert r.wins_in_month == 0.0 and r.total_invoiced_in_month == 0.0


def test_forecast_single_month(spark):
    got = _forecast(spark, [("S", "2024-06-01", 5, 1, 0.0, 500.0)])
    assert got[("S", "Last Month")].wins_in_month is None
    assert got[("S", "Trailing 3 Months")].wins_in_month is None
    assert got[("S", "Best Month")].wins_in_month == pytest.approx(3.0)


def test_exact_percentiles_interpolate_like_percentile_cont(spark):
    import random

    from funnel_kpi.operators.cohorts import group_statistics

    rng = random.Random(11)
    data = [(g, float(rng.randint(-20, 300))) for g in range(4) for _ in range(rng.randint(1, 30))]
    df = spark.createDataFrame(data, "g int, v double")
    qs = {"p10": 0.1, "med": 0.5, "p90": 0.9}
    got = {r.g: r for r in group_statistics(df, ["g"], ["v"], qs).collect()}
    for g in {g for g, _ in data}:
        vals = sorted(v for k, v in data if k == g)
        for name, q in qs.items():
            pos = q * (len(vals) - 1)
            lo, hi = vals[int(pos)], vals[min(int(pos) + 1, len(vals) - 1)]
            want = lo + (hi - lo) * (pos - int(pos))
            assert got[g][f"{name}_v"] == pytest.approx(want), (g, name)


def test_clean_jobs_fails_on_a_malformed_value(spark, scratch):
    export = export_rows(spark, [{"job_number": "J1", "total_job_cost": "$12.00"}, {"job_number": "J2", "total_job_cost": "12%"}])
    with pytest.raises(PySparkException):
        M.clean_jobs(export).write.parquet(f"{scratch}/clean")
    assert not os.path.exists(f"{scratch}/clean/_SUCCESS")


def test_monthly_funnel_checks_received_dates_of_every_export(spark):
    export = export_rows(
        spark,
        [
            {"job_number": "J1", "snapshot_date": dt.date(2024, 5, 1), "date_received": "05/01/2024"},
            {"job_number": "J2", "snapshot_date": dt.date(2024, 6, 1), "date_received": "2024-05-01"},
        ],
    )
    with pytest.raises(PySparkException):
        M.monthly_funnel(export, AS_OF).collect()


def test_datetime_parse_round_trip_on_newest_export(spark, data_root):
    from funnel_kpi.plans import jobs
    from funnel_kpi.schema import DATETIME_COLUMNS

    data_dir = os.path.join(data_root, "sf0.01")
    raw = jobs.latest_snapshot_rows(spark, data_dir)
    parsed = jobs.parse_export_datetimes(spark, data_dir)
    for c in DATETIME_COLUMNS:
        text = F.nullif(F.col(c), F.lit("null"))
        second = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(
            F.regexp_replace(F.substring(text, 1, 19), "T", " ")
        )
        want = sorted((r[0] for r in raw.select(second).collect()), key=str)
        got = sorted((r[0] for r in parsed.select(F.date_format(c, "yyyy-MM-dd HH:mm:ss")).collect()), key=str)
        assert got == want, c


def test_label_folding_joins_case_space_and_unicode_variants(spark):
    # Made-up division labels: composed and decomposed accents, case and space variants.
    composed, decomposed = "caf\u00e9", "cafe\u0301"
    rows = [{"job_number": f"J{i}", "division": d} for i, d in enumerate(
        [composed, decomposed, "Café ", "water", " WATER", "water", "null", None]
    )]
    got = {
        (r.column_name, r.normalized): (r.variants, r.rows)
        for r in label_variants(export_rows(spark, rows)).collect()
    }
    assert got == {("division", "café"): (3, 3), ("division", "water"): (2, 3)}


def test_future_dated_milestones_boundary(spark):
    snap = dt.date(2024, 6, 10)
    rows = [
        {"job_number": "same-day", "date_closed": "2024-06-10 23:59:59"},
        {"job_number": "next-day", "date_closed": "2024-06-11 00:00:00"},
        {"job_number": "typo", "date_closed": "2092-06-01"},
        {"job_number": "open", "date_contacted": "2024-06-12 08:00:00"},
    ]
    got = {
        r.milestone: (r.rows, r.latest)
        for r in future_dated_milestones(export_rows(spark, rows, snapshot=snap)).collect()
    }
    assert got == {
        "date_closed": (2, dt.datetime(2092, 6, 1)),
        "date_contacted": (1, dt.datetime(2024, 6, 12, 8)),
    }
