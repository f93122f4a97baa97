"""Results kept per export equal a rebuild and read new exports only. All job data is made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnel_kpi.plans import incremental_jobs as I
from funnel_kpi.plans.forecast_jobs import monthly_funnel
from tests.builders import export_rows
from tests.compare import compare_rows

DAYS = [dt.date(2024, 5, d) for d in (1, 8, 15, 22)]


def _export(spark, root, exports, name="job_export"):
    """One folder per export date, as exports are kept; later calls may leave some out."""
    rows = [{**row, "snapshot_date": day} for day, some in exports.items() for row in some]
    path = f"{root}/{name}.parquet"
    export_rows(spark, rows).write.mode("overwrite").partitionBy("snapshot_date").parquet(path)


def _same(a, b):
    return not compare_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])


A = {"job_number": "A", "date_received": "2024-04-02"}
A2 = A | {"date_started": "2024-05-09"}
B = {"job_number": "B", "date_received": "2024-04-05"}
EXPORTS = {DAYS[0]: [A, A, B], DAYS[1]: [A, {"job_number": None}], DAYS[2]: [A2, A, B], DAYS[3]: [A2, B]}


def test_history_states_each_run_once(spark, scratch):
    _export(spark, scratch, EXPORTS)
    got = I.job_milestone_history(spark, scratch)
    assert sorted(map(tuple, got.select("job_number", "valid_from", "valid_to", F.to_date("date_started")).collect())) == [
        ("A", DAYS[0], DAYS[2], None),
        ("A", DAYS[2], None, dt.date(2024, 5, 9)),
        ("B", DAYS[0], DAYS[1], None),
        ("B", DAYS[2], None, None),
    ]


@pytest.mark.parametrize("steps", [[1, 2, 3, 4], [1, 4], [3, 4, 4]])
def test_history_extended_by_exports_equals_a_rebuild(spark, scratch, steps):
    for n in steps:
        _export(spark, scratch, {day: EXPORTS[day] for day in DAYS[:n]})
        grown = I.job_milestone_history(spark, scratch, f"{scratch}/w")
    assert _same(grown, I.job_milestone_history(spark, scratch))


def test_history_with_an_export_found_late_equals_a_rebuild(spark, scratch):
    _export(spark, scratch, {day: EXPORTS[day] for day in (DAYS[0], DAYS[3])})
    I.job_milestone_history(spark, scratch, f"{scratch}/w")
    _export(spark, scratch, EXPORTS)
    late = I.job_milestone_history(spark, scratch, f"{scratch}/w")
    assert _same(late, I.job_milestone_history(spark, scratch))


def _money(n):
    return {"date_closed": "2024-05-0%d" % n, "date_started": "2024-04-20", "total_invoiced": f"${n}00.00"}


def test_funnel_sums_follow_new_changed_and_removed_exports(spark, scratch):
    day = dt.date(2024, 5, 22)
    first = {DAYS[0]: [A | _money(1), B], DAYS[1]: [A | _money(1), B | _money(2)]}
    for exports, again in (
        (first, ()),
        (first | {DAYS[2]: [A | _money(3)]}, ()),
        (first | {DAYS[2]: [A | _money(5), B | _money(4)]}, (DAYS[2],)),
        ({DAYS[1]: first[DAYS[1]]}, ()),
    ):
        _export(spark, scratch, exports)
        stored = I.incremental_monthly_funnel(spark, scratch, day, warehouse=f"{scratch}/w", again=again)
        assert _same(stored, monthly_funnel(spark, scratch, day))


def test_funnel_sums_do_not_read_known_exports_again(spark, scratch):
    exports = {DAYS[0]: [A | _money(1)]}
    _export(spark, scratch, exports)
    I.incremental_monthly_funnel(spark, scratch, warehouse=f"{scratch}/w")
    unreadable = {DAYS[0]: [A | {"date_closed": "soon"}], DAYS[1]: [B | _money(2)]}
    _export(spark, scratch, unreadable)
    assert I.incremental_monthly_funnel(spark, scratch, warehouse=f"{scratch}/w").agg(F.sum("wins")).first()[0] == 2


def test_rollups_stay_within_their_error(spark, scratch):
    def lot(prefix, n, month):
        return [
            {"job_number": f"{prefix}{k}", "date_closed": f"2024-{month}-03", "total_invoiced": str(k + 1),
             "date_started": "2024-01-01" if k % 2 else "null"}
            for k in range(n)
        ]

    _export(spark, scratch, {DAYS[0]: lot("a", 3000, "02"), DAYS[1]: lot("a", 3000, "02") + lot("b", 2000, "05")})
    _export(spark, scratch, {DAYS[0]: lot("a", 40, "02")}, "lakeshore_export")
    got = {(r.source, r.period, str(r.period_start)[:7]): r for r in I.activity_rollups(spark, scratch).collect()}
    assert len(got) == 4 + 3
    whole = got["Northside", "all", "None"]
    assert abs(whole.approx_jobs - 5000) <= 251 and abs(whole.approx_wins - 2500) <= 126
    assert whole.tickets == 4000
    values = sorted([k + 1 for k in range(1, 3000, 2)] * 2 + [k + 1 for k in range(1, 2000, 2)])
    assert whole.approx_median_ticket in values
    assert abs(values.index(whole.approx_median_ticket) - 2000) <= 81
    assert got["Lakeshore", "quarter", "2024-01"].approx_jobs == 40
