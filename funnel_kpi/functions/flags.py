"""Row-level job classification: status, conversion, completeness and bad leads.

Reports disagree on what a loss or an open job is, so the status flags come in
three rule sets, picked by name:

========== ============================== ============================= =====================================
flag       ``base`` (enriched, leads)     ``report`` (report tables)    ``monthly`` (monthly funnel)
========== ============================== ============================= =====================================
is_win     started or authorized          same                          same
is_loss    not started, closed            (not started or not auth.),   not started, not authorized, closed
                                          closed
pending    none of started, auth., closed same                          same
inprogress started, not closed            same as base                  (started or authorized), not closed
incomplete early milestone missing,       same as base                  early milestone missing, started or
           started                                                      authorized
========== ============================== ============================= =====================================

Flags are never NULL, and a row can be both won and lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE_SETS = ("base", "report", "monthly")

# Milestones whose absence makes a begun job incomplete.
EARLY_MILESTONES = ("date_received", "date_contacted", "date_inspected", "date_estimate_sent")

# Milestones after received whose absence marks a data issue.
LATER_MILESTONES = (
    "date_contacted",
    "date_inspected",
    "date_estimate_sent",
    "date_of_work_authorization",
    "date_started",
    "date_of_majority_completion",
    "referral_fee_date_paid",
    "date_invoiced",
    "date_closed",
)

# Bad-lead rule: in this division a completion code marks a bad lead; elsewhere a loss-type prefix does.
BAD_LEAD_DIVISION = "reconstruction"
BAD_LEAD_COMPLETION = 55.0
BAD_LEAD_PREFIX = "bad"


def _set(c: str) -> Column:
    return F.col(c).isNotNull()


def status_flags(
    rules: str = "base",
    started: str = "date_started",
    authorized: str = "date_of_work_authorization",
    closed: str = "date_closed",
) -> dict[str, Column]:
    """``is_win``, ``is_loss``, ``is_pending``, ``is_inprogress`` and ``is_incomplete`` under a rule set."""
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}, got {rules!r}")
    s, a, c = _set(started), _set(authorized), _set(closed)
    early_missing = F.lit(False)
    for m in EARLY_MILESTONES:
        early_missing = early_missing | F.col(m).isNull()
    if rules == "base":
        loss = ~s & c
    elif rules == "report":
        loss = (~s | ~a) & c
    else:
        loss = ~s & ~a & c
    begun = (s | a) if rules == "monthly" else s
    return {
        "is_win": s | a,
        "is_loss": loss,
        "is_pending": ~s & ~a & ~c,
        "is_inprogress": begun & ~c,
        "is_incomplete": early_missing & begun,
    }


def conversion_flags(received: str = "date_received") -> dict[str, Column]:
    """Lead reached contact / inspection: received and that milestone both set."""
    return {
        "lead_to_contact": _set(received) & _set("date_contacted"),
        "lead_to_inspect": _set(received) & _set("date_inspected"),
    }


def data_issue_flag() -> Column:
    """Any of the nine milestones after received is missing."""
    out = F.lit(False)
    for m in LATER_MILESTONES:
        out = out | F.col(m).isNull()
    return out


# 0/1 indicators of a missing milestone, by output name.
EMPTY_INDICATORS = {
    "date_contacted_empty": "date_contacted",
    "date_inspected_empty": "date_inspected",
    "date_estimated_empty": "date_estimate_sent",
    "date_started_empty": "date_started",
    "date_closed_empty": "date_closed",
}


def empty_indicators() -> dict[str, Column]:
    return {name: F.col(c).isNull().cast("long") for name, c in EMPTY_INDICATORS.items()}


def bad_lead_flag(
    division: str = "division",
    completion: str = "job_completion_percentage",
    loss_type: str = "secondary_loss_type",
    match_division: str = BAD_LEAD_DIVISION,
    match_completion: float = BAD_LEAD_COMPLETION,
    prefix: str = BAD_LEAD_PREFIX,
) -> Column:
    """Case-sensitive bad-lead rule; NULL comparisons give False, so the flag is never NULL."""
    return F.coalesce(
        F.when(
            F.col(division) == F.lit(match_division), F.col(completion) == F.lit(match_completion)
        ).otherwise(F.col(loss_type).startswith(prefix)),
        F.lit(False),
    )


def positive_amount(amount: str = "total_invoiced") -> Column:
    """The amount when it is greater than zero, else NULL."""
    return F.when(F.col(amount) > 0, F.col(amount))


def won_positive_amount(amount: str = "total_invoiced", started: str = "date_started") -> Column:
    """The positive amount of a started job; an authorization alone does not count."""
    return F.when(F.col(started).isNotNull() & (F.col(amount) > 0), F.col(amount))
