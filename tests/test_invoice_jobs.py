"""Job costs, lien rights and restated months, by hand. All job data is made up."""

import datetime as dt

from funnel_kpi.plans.invoice_jobs import job_costing, lien_watchlist, revenue_restatements
from tests.builders import export_rows

DAY = dt.date(2024, 6, 10)


def _land(spark, root, rows):
    export_rows(spark, rows, DAY).coalesce(1).write.parquet(f"{root}/job_export.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_costs_of_won_jobs(spark, scratch):
    line = {"job_number": "1", "division": "mold", "date_started": "2024-05-01", "total_job_cost": "$70.00"}
    rows = [
        {**line, "total_invoiced": "$100.10", "subtrade_cost": "$20.00", "total_work_order_budget": "60"},
        {**line, "total_invoiced": "$100.10", "subtrade_cost": "20.00", "total_work_order_budget": "$60.00"},
        {**line, "total_invoiced": "$100.10", "subtrade_cost": "$20.00", "total_work_order_budget": "60",
         "updated_date": "2024-05-02 00:00:00.000001"},
        {**line, "total_invoiced": "-$0.20", "labor_cost": "$5.00", "total_job_cost": "null"},
        {**line, "total_invoiced": "$9.00", "date_started": "null"},
        {"job_number": "2", "division": None, "date_of_work_authorization": "2024-05-01", "total_invoiced": "$1.00"},
        {**line, "job_number": None},
        {"job_number": "3", "division": "mold", "date_closed": "2024-05-01", "total_invoiced": "$1.00"},
    ]
    _land(spark, scratch, rows)
    assert _rows(job_costing(spark, scratch)) == [
        ("mold", "1", 200.0, 120.0, 70.0, 40.0, None, 5.0, None, None, 130.0, 50.0, 25.0),
        (None, "2", 1.0, None, None, None, None, None, None, None, None, None, None),
    ]


def test_liens_that_still_run(spark, scratch):
    line = {"division": "water", "total_invoiced": "$50.00", "lien_rights_expiration": "2024-06-12 23:00:00"}
    rows = [
        {**line, "job_number": "owes"},
        {**line, "job_number": "owes"},
        {**line, "job_number": "owes", "total_collected": "$20.00", "lien_rights_expiration": "2024-07-01"},
        {**line, "job_number": "owes", "total_invoiced": "null", "lien_rights_expiration": "2024-06-01"},
        {**line, "job_number": "today", "lien_rights_expiration": "2024-06-10"},
        {**line, "job_number": "lapsed", "lien_rights_expiration": "2024-06-09"},
        {**line, "job_number": "paid", "total_collected": "$50.00"},
        {**line, "job_number": "credited"},
        {**line, "job_number": "credited", "total_invoiced": "-$50.00"},
        {**line, "job_number": "no date", "lien_rights_expiration": "null"},
    ]
    _land(spark, scratch, rows)
    assert _rows(lien_watchlist(spark, scratch)) == [
        ("water", "owes", dt.datetime(2024, 6, 12, 23), 2, 100.0, 20.0, 80.0),
        ("water", "today", dt.datetime(2024, 6, 10), 0, 50.0, 0.0, 50.0),
    ]


def test_months_restated_between_exports(spark, scratch):
    first, second, third = dt.date(2024, 5, 1), dt.date(2024, 5, 8), dt.date(2024, 5, 15)

    def line(day, invoice, amount, invoiced="2024-04-03", **more):
        return {
            "snapshot_date": day, "job_number": "1", "invoice_number": invoice, "total_invoiced": amount,
            "date_invoiced": invoiced, **more,
        }

    rows = [
        line(first, "a", "$10.00"), line(first, "a", "$10.00"), line(first, "b", "$5.00"), line(first, None, "$1.00"),
        line(second, "a", "$12.50"), line(second, "b", "$5.00", "2024-03-31"), line(second, None, "$1.00"),
        line(second, "c", "$7.00", "null"), line(second, "d", "null", "2024-02-01"),
        line(third, "a", "$12.50"), line(third, "a", "$2.00"),
    ]
    _land(spark, scratch, rows)
    april, march = dt.datetime(2024, 4, 1), dt.datetime(2024, 3, 1)
    assert _rows(revenue_restatements(spark, scratch)) == sorted(
        [
            (second, april, 16.0, 13.5, 0.0, -5.0, 2.5),
            (second, march, 0.0, 5.0, 5.0, 0.0, 0.0),
            (second, None, 0.0, 7.0, 7.0, 0.0, 0.0),
            (third, april, 13.5, 14.5, 0.0, -1.0, 2.0),
            (third, march, 5.0, 0.0, 0.0, -5.0, 0.0),
            (third, None, 7.0, 0.0, 0.0, -7.0, 0.0),
        ],
        key=str,
    )


def test_reports_of_an_empty_export(spark, scratch):
    _land(spark, scratch, [])
    for report in (job_costing, lien_watchlist, revenue_restatements):
        assert report(spark, scratch).collect() == []
