"""Strict typing of export text: the text ``null``, datetimes, money and numbers.

Every parser is a Column expression, so it runs inside whole-stage codegen.
A value that is neither NULL, the text ``null`` nor of the accepted form fails
the job with a message naming the column, instead of turning silently into
NULL. The ``*_is_bad`` predicates apply the very same grammar without failing,
for validation and quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the export writes for a missing value.
NULL_TOKEN = "null"

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss with an optional fraction.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"

# An optional sign, digits and an optional fraction (money after removing "$" and ",").
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Characters removed from money text before it is read.
MONEY_STRIP = "$,"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c: str | Column, token: str = NULL_TOKEN) -> Column:
    """NULL when the value is NULL or exactly the text ``token``."""
    return F.nullif(_col(c), F.lit(token))


def _datetime_candidate(c: str | Column) -> tuple[Column, Column]:
    v = null_sentinel(c)
    return v, v.try_cast("timestamp_ntz")


def datetime_is_bad(c: str | Column) -> Column:
    """True when a non-missing value is not a real datetime of the accepted form."""
    v, ts = _datetime_candidate(c)
    return v.isNotNull() & ~F.coalesce(v.rlike(DATETIME_PATTERN) & ts.isNotNull(), F.lit(False))


def parse_datetime(c: str, name: str | None = None) -> Column:
    """Parse export text to ``timestamp_ntz``; fail the job on any other form.

    No time zone is involved: the text is read as a wall-clock value.
    """
    v, ts = _datetime_candidate(c)
    label = name or c
    return F.when(v.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        v.rlike(DATETIME_PATTERN) & ts.isNotNull(), ts
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable datetime in {label}: "), v))
    )


def _number_candidate(c: str | Column, strip: str) -> tuple[Column, Column]:
    v = null_sentinel(c)
    if strip:
        v = F.translate(v, strip, "")
    return v, v.try_cast("double")


def number_is_bad(c: str | Column, strip: str = MONEY_STRIP) -> Column:
    """True when a non-missing value, after removing ``strip``, is not a plain decimal number."""
    v, num = _number_candidate(c, strip)
    return v.isNotNull() & ~F.coalesce(v.rlike(NUMBER_PATTERN) & num.isNotNull(), F.lit(False))


def parse_number(c: str, strip: str = MONEY_STRIP, name: str | None = None) -> Column:
    """Parse money (``$1,234.50``, ``-$20.00``) or a plain number to double; fail on any other form."""
    v, num = _number_candidate(c, strip)
    label = name or c
    return F.when(v.isNull(), F.lit(None).cast("double")).when(
        v.rlike(NUMBER_PATTERN) & num.isNotNull(), num
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable number in {label}: "), v))
    )


def parse_amount(c: str, name: str | None = None) -> Column:
    return parse_number(c, MONEY_STRIP, name)


def parse_plain_number(c: str, name: str | None = None) -> Column:
    return parse_number(c, "", name)
