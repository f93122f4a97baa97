"""Stalled jobs, repeated leads and win scores on small exports. All job data is made up."""

import datetime as dt
import random
import unicodedata

from funnel_kpi.operators.repeated_leads import repeated_leads
from funnel_kpi.operators.win_scores import held_out_loss, lead_outcomes, score_leads
from funnel_kpi.plans.follow_up_jobs import lead_win_scores, stalled_jobs
from funnel_kpi.plans.models import clean_jobs
from funnel_kpi.sources.tables import write_counted
from tests.builders import export_rows

LEAD_SCHEMA = (
    "source string, job_number string, date_received timestamp_ntz, division string, loss_address string, "
    "zip_postal_code string"
)


def test_jobs_waiting_longer_than_nine_in_ten(spark, scratch):
    def job(number, received, contacted="null", **more):
        return {"job_number": number, "division": "water", "date_received": received, "date_contacted": contacted, **more}

    # Waits after receipt: nine of 3 days, one of 40; the last job skips the contact.
    rows = [job(f"done{i}", "2024-01-01 23:00:00", "2024-01-04 01:00:00") for i in range(9)]
    rows += [job("slow", "2024-01-01", date_inspected="2024-02-10", date_closed="2024-02-01")]
    rows += [job("waits", "2024-06-06"), job("fresh", "2024-06-07"), job("closed", "null", date_closed="2024-01-01")]
    rows += [job("waits", "2024-06-01"), job("other", "2024-01-01", division=None), job(None, "2024-01-01")]
    export_rows(spark, rows, dt.date(2024, 6, 10)).coalesce(1).write.parquet(f"{scratch}/job_export.parquet")
    got = [tuple(r) for r in stalled_jobs(spark, scratch).collect()]
    assert got == [("water", "waits", "date_received", dt.datetime(2024, 6, 6), 4, 3)]


def _groups_by_pairs(rows):
    """Every pair of rows compared, linked leads relabelled until nothing changes."""

    def fold(text):
        return " ".join(unicodedata.normalize("NFC", text.lower()).split()) if text else ""

    known, received = [], {}
    for source, number, day, division, address, code in rows:
        if number is None:
            continue
        lead = (source, number)
        received[lead] = min(filter(None, [received.get(lead), day]), default=None)
        place = (fold(division), fold(address), fold((code or "").split("-")[0]))
        if day and not {"", "null"} & set(place):
            known.append((lead, place, day.date()))
    label = {lead: lead for lead in received}
    changed = True
    while changed:
        changed = False
        for a, place, day in known:
            for b, other, later in known:
                if place == other and abs((later - day).days) <= 30 and label[a] > label[b]:
                    label[a] = label[b]
                    changed = True
    out = []
    for lead, group in label.items():
        members = [m for m in label if label[m] == group]
        if len(members) > 1:
            first = min(members, key=lambda m: (received[m], m))
            out.append((*lead, received[lead], len(members), *first))
    return sorted(out)


def test_repeated_leads_equal_all_pairs_compared(spark):
    rng = random.Random(3)
    addresses = ["1 Café St", "1  café st ", "2 Oak Rd", "2 OAK\tRD", "3 Elm", "null", " ", None]
    rows = [
        (
            rng.choice(["North", "South"]),
            rng.choice([None, *map(str, range(60))]),
            rng.choice([None, *[dt.datetime(2024, 1, 1, 20) + dt.timedelta(hours=rng.randrange(24 * 700))] * 15]),
            rng.choice(["water", "Water ", "mold", "mold", None]),
            rng.choice(addresses),
            rng.choice(["12345", "12345-6789", "12345", "-1", "54321", "Null"]),
        )
        for _ in range(150)
    ]
    expected = _groups_by_pairs(rows)
    assert len({r[4:] for r in expected}) > 3
    leads = spark.createDataFrame(rows + rows[:40], LEAD_SCHEMA)
    assert sorted(tuple(r) for r in repeated_leads(spark, leads).collect()) == expected
    assert repeated_leads(spark, leads.limit(0)).collect() == []


def test_win_scores_learn_from_labels_known_on_receipt(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        kind = rng.choice(["Plumber", "Adjuster"])
        won = rng.random() < (0.9 if kind == "Adjuster" else 0.3)
        end = {} if i % 9 == 0 else {"date_started" if won else "date_closed": "2024-03-01"}
        rows.append({"job_number": str(i), "date_received": "2024-02-01", "referred_by_contact_category": kind, **end})
    rows.append({**rows[1], "date_closed": "2024-04-01"})
    rows.append({"job_number": None})
    clean = clean_jobs(export_rows(spark, rows))
    scores = score_leads(spark, lead_outcomes(clean))
    got = {r["job_number"]: r for r in scores.collect()}
    assert len(got) == scores.count() == 900
    assert all(0 < r["win_probability"] < 1 for r in got.values())
    assert not any(r["held_out"] for r in got.values() if r["outcome"] == "open")
    decided = [r for r in got.values() if r["outcome"] != "open"]
    assert len(decided) == 800 and 0.15 < sum(r["held_out"] for r in decided) / 800 < 0.25
    learning = [r["outcome"] == "won" for r in decided if not r["held_out"]]
    loss, constant = held_out_loss(scores, sum(learning) / len(learning))
    assert loss < 0.9 * constant


def test_win_scores_after_a_counted_write_in_the_same_session(spark, scratch):
    write_counted(spark.range(3), f"{scratch}/counted", {})
    ends = ["date_started", "date_closed"]
    rows = [{"job_number": str(i), ends[i % 2]: "2024-03-01"} for i in range(40)]
    assert score_leads(spark, lead_outcomes(clean_jobs(export_rows(spark, rows)))).count() == 40


def test_win_scores_without_both_outcomes(spark, scratch):
    rows = [{"job_number": str(i), "date_started": "2024-03-01"} for i in range(3)] + [{"job_number": "open"}]
    export_rows(spark, rows).coalesce(1).write.parquet(f"{scratch}/job_export.parquet")
    scores = lead_win_scores(spark, scratch).collect()
    assert len(scores) == 4 and len({r["win_probability"] for r in scores}) == 1
    assert 0.5 < scores[0]["win_probability"] < 1
    assert score_leads(spark, lead_outcomes(clean_jobs(export_rows(spark, [])))).collect() == []
