"""Export monitoring: sizes, missing values, grain, parse validity, vanished and late jobs.

These jobs watch the raw export before it reaches the reports. They read every
snapshot, so each is written as one or two aggregations whose shuffle carries
pre-aggregated rows, never whole exports to one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnel_kpi.functions.parsing import (
    NULL_TOKEN,
    datetime_is_bad,
    number_is_bad,
    parse_datetime,
)
from funnel_kpi.schema import (
    DATETIME_COLUMNS,
    MILESTONES,
    NUMBER_COLUMNS,
    PARSED_COLUMNS,
    RAW_COLUMNS,
    RAW_TEXT_COLUMNS,
    SNAPSHOT_COL,
)
from funnel_kpi.sources.export import newest_snapshot_date


def _stack(df: DataFrame, keep: list[str], names: list[str], label: str, value_of) -> DataFrame:
    """One row per name: ``keep`` columns, ``label`` = name and the value ``value_of(name)``."""
    return df.select(
        *keep,
        F.inline(F.array(*[F.struct(F.lit(n).alias(label), value_of(n)) for n in names])),
    )


def row_multiplicity(export: DataFrame) -> DataFrame:
    """Distinct export rows over all 51 columns with how often each occurs (NULLs equal).

    Rows are told apart by a digest of their JSON text, which names every non-NULL column and
    escapes its value, so long notes are not shuffled. Returns the grain columns and ``_copies``.
    """
    digest = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256).alias("_digest")
    grain = [SNAPSHOT_COL, "job_number", "invoice_number"]
    return export.select(*grain, digest).groupBy(*grain, "_digest").agg(F.count("*").alias("_copies"))


def snapshot_inventory(export: DataFrame) -> DataFrame:
    """Per export: rows, distinct jobs, distinct rows and distinct invoice numbers.

    Exact repeats collapse map-side in the first aggregation, so the later
    distinct counts see each distinct row once.
    """
    inv = F.col("invoice_number")
    return (
        row_multiplicity(export)
        .groupBy(SNAPSHOT_COL)
        .agg(
            F.sum("_copies").cast("long").alias("rows"),
            F.count_distinct("job_number").alias("jobs"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(F.when(inv != F.lit(NULL_TOKEN), inv)).alias("invoices"),
        )
    )


def export_grain_duplicates(export: DataFrame) -> DataFrame:
    """(export, job, invoice) combinations held by more than one row.

    ``distinct_rows`` = 1 means exact repeats; more means the same invoice with other values.
    """
    keys = [SNAPSHOT_COL, "job_number", "invoice_number"]
    return (
        row_multiplicity(export)
        .groupBy(*keys)
        .agg(
            F.sum("_copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
    )


def export_null_profile(export: DataFrame) -> DataFrame:
    """Per export and text column: rows, real NULLs and the exact text ``null``."""
    wide = export.groupBy(SNAPSHOT_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in RAW_TEXT_COLUMNS],
        *[F.count_if(F.col(c) == F.lit(NULL_TOKEN)).alias(f"t_{c}") for c in RAW_TEXT_COLUMNS],
    )
    return _stack(
        wide,
        [SNAPSHOT_COL],
        list(RAW_TEXT_COLUMNS),
        "column_name",
        lambda c: F.struct(
            F.col("rows").alias("rows"),
            F.col(f"n_{c}").alias("null_rows"),
            F.col(f"t_{c}").alias("null_text_rows"),
        ).alias("v"),
    ).select(SNAPSHOT_COL, "column_name", "v.rows", "v.null_rows", "v.null_text_rows")


def value_is_bad(c: str):
    """The typing step's grammar for column ``c``, as a "cannot be parsed" predicate."""
    if c in DATETIME_COLUMNS:
        return datetime_is_bad(c)
    return number_is_bad(c, "" if c in NUMBER_COLUMNS else "$,")


def validate_export_values(export: DataFrame) -> DataFrame:
    """Per export and checked column: how many values the typing step would reject (only > 0)."""
    wide = export.groupBy(SNAPSHOT_COL).agg(
        *[F.count_if(value_is_bad(c)).alias(f"b_{c}") for c in PARSED_COLUMNS]
    )
    return _stack(
        wide, [SNAPSHOT_COL], list(PARSED_COLUMNS), "column_name", lambda c: F.col(f"b_{c}").alias("bad_values")
    ).where(F.col("bad_values") > 0)


def with_bad_columns(export: DataFrame) -> DataFrame:
    """Export rows plus ``bad_columns``: failing checked columns in export order, joined by ``,``.

    Empty text when the row is accepted.
    """
    names = F.concat_ws(",", *[F.when(value_is_bad(c), F.lit(c)) for c in PARSED_COLUMNS])
    return export.select(*RAW_COLUMNS, names.alias("bad_columns"))


# Partition column that separates accepted from quarantined rows in a split export table.
ROW_STATUS = "row_status"


def with_row_status(export: DataFrame) -> DataFrame:
    """Export rows with ``bad_columns`` and a status: ``accepted`` or ``quarantined``."""
    return with_bad_columns(export).withColumn(
        ROW_STATUS, F.when(F.col("bad_columns") == "", F.lit("accepted")).otherwise(F.lit("quarantined"))
    )


def write_split(export: DataFrame, path: str) -> None:
    """Validate rows once and write accepted and quarantined ones in one pass, replacing ``path``."""
    with_row_status(export).write.mode("overwrite").partitionBy(ROW_STATUS).parquet(path)


def jobs_missing_from_latest(export: DataFrame) -> DataFrame:
    """Jobs held by some export but not the newest one, with where and how often last seen."""
    latest = newest_snapshot_date(export)
    per_export = (
        export.where(F.col("job_number").isNotNull())
        .groupBy("job_number", SNAPSHOT_COL)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_export.groupBy("job_number")
        .agg(
            F.max(SNAPSHOT_COL).alias("last_seen"),
            F.max_by("n", SNAPSHOT_COL).alias("rows_last_seen"),
        )
        .where(F.col("last_seen") != F.lit(latest))
    )


def export_dates(export: DataFrame) -> DataFrame:
    """Each export date with the export before it (``previous``; NULL for the first).

    The dates are one row per export, so they are read once and kept as a small local table.
    """
    dates = sorted(r[0] for r in export.select(SNAPSHOT_COL).distinct().collect())
    rows = list(zip(dates, [None] + dates[:-1]))
    return export.sparkSession.createDataFrame(rows, f"{SNAPSHOT_COL} date, previous date")


def late_arriving_jobs(export: DataFrame) -> DataFrame:
    """Jobs first seen in an export although received before the previous export was taken."""
    per_export = (
        export.where(F.col("job_number").isNotNull())
        .groupBy("job_number", SNAPSHOT_COL)
        .agg(F.min(parse_datetime("date_received")).alias("received"))
    )
    per_job = per_export.groupBy("job_number").agg(
        F.min(SNAPSHOT_COL).alias("first_seen"),
        F.min_by("received", SNAPSHOT_COL).alias("received"),
    )
    dates = export_dates(export).withColumnRenamed(SNAPSHOT_COL, "first_seen")
    return (
        per_job.join(dates, "first_seen")
        .where(F.col("previous").isNotNull() & (F.col("received") < F.col("previous").cast("timestamp_ntz")))
        .select("job_number", "first_seen", "previous", "received")
    )


def snapshot_milestone_changes(export: DataFrame) -> DataFrame:
    """Per export (but the first) and milestone: jobs newly set, cleared or changed since the previous export.

    A job's milestone in an export is its latest non-NULL value there. Only
    jobs present in both exports count; every export gets ten rows, zeros kept.
    The per-(job, export) state is computed once; a ``lag`` window per job
    pairs each state with the job's previous appearance, which counts only when
    it is the table's previous export. A job holds one state row per export, so
    even the busiest job's window is small.
    """
    state = (
        export.where(F.col("job_number").isNotNull())
        .groupBy("job_number", SNAPSHOT_COL)
        .agg(*[F.max(parse_datetime(m)).alias(m) for m in MILESTONES])
    )
    by_job = Window.partitionBy("job_number").orderBy(SNAPSHOT_COL)
    paired = state.select(
        "job_number",
        SNAPSHOT_COL,
        *MILESTONES,
        F.lag(SNAPSHOT_COL).over(by_job).alias("_seen_before"),
        *[F.lag(m).over(by_job).alias(f"p_{m}") for m in MILESTONES],
    )
    dates = export_dates(export)
    both = paired.join(dates, SNAPSHOT_COL).where(F.col("_seen_before") == F.col("previous"))
    counts = both.groupBy(SNAPSHOT_COL).agg(
        *[
            agg
            for m in MILESTONES
            for agg in (
                F.count_if(F.col(f"p_{m}").isNull() & F.col(m).isNotNull()).alias(f"s_{m}"),
                F.count_if(F.col(f"p_{m}").isNotNull() & F.col(m).isNull()).alias(f"c_{m}"),
                F.count_if(F.col(f"p_{m}") != F.col(m)).alias(f"x_{m}"),
            )
        ]
    )
    every = dates.where(F.col("previous").isNotNull()).select(SNAPSHOT_COL).join(counts, SNAPSHOT_COL, "left")
    return _stack(
        every,
        [SNAPSHOT_COL],
        list(MILESTONES),
        "milestone",
        lambda m: F.struct(
            F.coalesce(F.col(f"s_{m}"), F.lit(0)).cast("long").alias("newly_set"),
            F.coalesce(F.col(f"c_{m}"), F.lit(0)).cast("long").alias("cleared"),
            F.coalesce(F.col(f"x_{m}"), F.lit(0)).cast("long").alias("changed"),
        ).alias("v"),
    ).select(SNAPSHOT_COL, "milestone", "v.newly_set", "v.cleared", "v.changed")


def future_dated_milestones(export: DataFrame) -> DataFrame:
    """Per export and milestone: rows dated after the day the export was taken, and the latest such date.

    An export cannot know a milestone that has not happened yet, so such dates
    are typing mistakes (a year decades ahead) that push jobs into far-future
    activity months. One aggregation per export; only milestones with at least
    one such row are reported.
    """
    day_after = F.date_add(F.col(SNAPSHOT_COL), 1).cast("timestamp_ntz")
    parsed = export.select(SNAPSHOT_COL, *[parse_datetime(m).alias(m) for m in MILESTONES])
    wide = parsed.groupBy(SNAPSHOT_COL).agg(
        *[
            agg
            for m in MILESTONES
            for agg in (
                F.count_if(F.col(m) >= day_after).alias(f"n_{m}"),
                F.max(F.when(F.col(m) >= day_after, F.col(m))).alias(f"x_{m}"),
            )
        ]
    )
    return (
        _stack(
            wide,
            [SNAPSHOT_COL],
            list(MILESTONES),
            "milestone",
            lambda m: F.struct(F.col(f"n_{m}").alias("rows"), F.col(f"x_{m}").alias("latest")).alias("v"),
        )
        .select(SNAPSHOT_COL, "milestone", "v.rows", "v.latest")
        .where(F.col("rows") > 0)
    )


@F.pandas_udf(T.StringType())
def normalize_label(values: pd.Series) -> pd.Series:
    """Unicode NFC form, surrounding white space removed, lower case."""
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


LABEL_COLUMNS = ("division", "estimator_name", "secondary_loss_type")


def label_variants(latest: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Labels that differ only in case, surrounding space or Unicode composition.

    Raw values are counted first (one row per distinct label), and only those
    distinct labels pass through the Python normalizer, so its cost does not
    grow with the rows.
    """
    labels = (
        _stack(latest, [], list(columns), "column_name", lambda c: F.col(c).alias("raw"))
        .where(F.col("raw").isNotNull())
        .groupBy("column_name", "raw")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        labels.withColumn("normalized", normalize_label("raw"))
        .groupBy("column_name", "normalized")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("variants") > 1)
    )
