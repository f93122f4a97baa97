"""The validity predicates agree with an independent reading of the grammar on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from funnel_kpi.functions.parsing import datetime_is_bad, number_is_bad

DIGITS = st.integers(min_value=0, max_value=99)


@st.composite
def datetime_texts(draw):
    year = draw(st.integers(min_value=1, max_value=9999))
    month, day = draw(st.integers(0, 13)), draw(st.integers(0, 32))
    text = f"{year:04d}-{month:02d}-{day:02d}"
    if draw(st.booleans()):
        sep = draw(st.sampled_from([" ", "T", "  ", "t"]))
        hh, mm, ss = draw(st.integers(0, 25)), draw(st.integers(0, 61)), draw(st.integers(0, 61))
        text += f"{sep}{hh:02d}:{mm:02d}:{ss:02d}"
        if draw(st.booleans()):
            text += "." + "".join(draw(st.lists(st.sampled_from("0123456789"), min_size=0, max_size=8)))
    return draw(st.sampled_from([text, " " + text, text + " ", text.replace("-", "/"), text]))


@st.composite
def money_texts(draw):
    whole = draw(st.integers(min_value=0, max_value=10**9))
    text = f"{whole:,}" if draw(st.booleans()) else str(whole)
    if draw(st.booleans()):
        text += "." + "".join(draw(st.lists(st.sampled_from("0123456789"), min_size=0, max_size=3)))
    if draw(st.booleans()):
        text = "$" + text
    if draw(st.booleans()):
        text = draw(st.sampled_from(["-", "+", "--", "(", " "])) + text
    return draw(st.sampled_from([text, text + "%", text, text.replace(".", "e", 1)]))


def datetime_ok(v: str | None) -> bool:
    if v is None or v == "null":
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?", v):
        return False
    try:
        dt.datetime.strptime(v[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S" if len(v) > 10 else "%Y-%m-%d")
    except ValueError:
        return False
    return True


def money_ok(v: str | None) -> bool:
    if v is None or v == "null":
        return True
    return re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v.replace("$", "").replace(",", "")) is not None


TEXTS = st.one_of(datetime_texts(), money_texts(), st.text(max_size=12), st.sampled_from(["null", "NULL", ""]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.one_of(TEXTS, st.none()), min_size=50, max_size=150))
def test_validity_predicates_match_the_grammar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(datetime_is_bad("v").alias("d"), number_is_bad("v").alias("m")).collect()
    for v, row in zip(values, got):
        assert row.d == (not datetime_ok(v)), v
        assert row.m == (not money_ok(v)), v
