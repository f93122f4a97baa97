"""The estimate reports stay within their stated error bounds of the exact values."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from funnel_kpi.plans import jobs
from funnel_kpi.plans import models as M


def _data_dirs(root):
    return [os.path.join(root, "sf0.01"), os.path.join(root, "sf0.001")]


def test_approx_distinct_jobs_within_bound(spark, data_root):
    for data_dir in _data_dirs(data_root):
        approx = {r.week_date: r for r in jobs.approx_monthly_distinct_jobs(spark, data_dir).collect()}
        exact = M.monthly_funnel_counts(jobs.export_table(spark, data_dir)).collect()
        assert set(approx) == {r.week_date for r in exact}
        for r in exact:
            a = approx[r.week_date]
            assert abs(a.approx_jobs - r.jobs) <= 0.05 * r.jobs + 1
            assert abs(a.approx_wins - r.wins) <= 0.05 * r.wins + 1


def _rank_ok(sorted_values, value, target_rank, n):
    """Some occurrence of ``value`` has a 1-based rank within 0.01 * n + 1 of ``target_rank``."""
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target_rank) <= 0.01 * n + 1 for r in ranks)


def test_approx_cohort_median_within_rank_bound(spark, data_root):
    data_dir = _data_dirs(data_root)[0]
    base = jobs.Run(spark, data_dir).base()
    values = {}
    for r in base.select("month_date_received", "total_invoiced_norm").collect():
        values.setdefault(r[0], [])
        if r[1] is not None:
            values[r[0]].append(r[1])
    for r in jobs.approx_cohort_median_ticket(spark, data_dir).collect():
        vals = sorted(values[r.month_start])
        assert r.values == len(vals)
        if not vals:
            assert r.approx_median is None
        else:
            assert _rank_ok(vals, r.approx_median, len(vals) / 2, len(vals))


def test_approx_phase_quantiles_within_rank_bound(spark, data_root):
    data_dir = _data_dirs(data_root)[0]
    phases = M.phase_durations(jobs.Run(spark, data_dir).report())
    by_phase = {}
    for r in phases.where(F.col("days").isNotNull()).select("phase", "days").collect():
        by_phase.setdefault(r.phase, []).append(r.days)
    for r in jobs.approx_phase_hours_quantiles(spark, data_dir).collect():
        vals = sorted(by_phase.get(r.phase, []))
        assert r.measured == len(vals)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert _rank_ok(vals, v, q * len(vals), len(vals)), (r.phase, q)
