"""Leads entered more than once: same division and address, received within a few weeks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnel_kpi.functions.parsing import NULL_TOKEN
from funnel_kpi.operators.graph import connected_components
from funnel_kpi.sources.tables import stored

# Longest gap in calendar days between two entries of one lead.
MOST_DAYS_APART = 30

PLACE = ["division", "loss_address", "zip_postal_code"]


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """Lower case, Unicode NFC form, every run of white space one space and none around."""
    return values.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s.lower()).split()))


def lead_visits(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``(lead, place, visit)``: the leads entered for a place within one run of close dates.

    Rows of one place link up along dates at most ``MOST_DAYS_APART`` days apart, so the links are
    the runs of its dates without a longer gap. Runs are found on the distinct dates of a place,
    which stay few however many leads a place has.
    """
    parts = [fold_text(c) for c in PLACE[:2]] + [fold_text(F.substring_index("zip_postal_code", "-", 1))]
    folded = rows.select("lead", F.to_date("date_received").alias("day"), *[p.alias(c) for p, c in zip(parts, PLACE)])
    for column in PLACE:
        folded = folded.where((F.col(column) != "") & (F.col(column) != NULL_TOKEN))
    place = F.sha2(F.concat_ws("\n", *PLACE), 256).alias("place")
    entries = stored(spark, folded.where(F.col("day").isNotNull()).select("lead", place, "day").distinct())
    by_day = Window.partitionBy("place").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(by_day))
    runs = (
        entries.select("place", "day")
        .distinct()
        .withColumn("start", F.when(gap.isNull() | (gap > MOST_DAYS_APART), F.col("day")))
        .select("place", "day", F.max("start").over(by_day).alias("visit"))
    )
    return entries.join(runs, ["place", "day"]).select("lead", "place", "visit").distinct()


def repeated_leads(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Every lead that belongs to a group of several entries, with the group's size and first lead.

    ``rows`` has source, job_number, date_received, division, loss_address and zip_postal_code; a
    lead is a source and job number and may have many rows. Two rows match if division, address
    and postal code (up to a dash) agree without regard to case, Unicode form and white space, and
    they were received at most ``MOST_DAYS_APART`` calendar days apart. A row that lacks one of these
    matches none. Leads are grouped also through third leads. The first lead is the one received
    earliest, ties going to the smallest source and job number. Repeated rows change nothing.
    """
    rows = rows.where(F.col("job_number").isNotNull()).withColumn("lead", F.struct("source", "job_number"))
    visits = stored(spark, lead_visits(spark, rows))
    first = visits.groupBy("place", "visit").agg(F.min("lead").alias("v"))
    links = visits.join(first, ["place", "visit"]).select(F.col("lead").alias("u"), "v")
    groups = connected_components(spark, links)
    received = rows.groupBy("lead").agg(F.min("date_received").alias("date_received"))
    members = stored(spark, groups.join(received, groups["node"] == received["lead"]).drop("node"))
    sizes = members.groupBy("component").agg(
        F.count("*").alias("leads"), F.min(F.struct("date_received", "lead")).alias("first")
    )
    return members.join(sizes, "component").select(
        "lead.source",
        "lead.job_number",
        "date_received",
        "leads",
        F.col("first.lead.source").alias("first_source"),
        F.col("first.lead.job_number").alias("first_job_number"),
    )
