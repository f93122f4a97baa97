"""Results that grow with each export, kept up to date without reading older exports again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnel_kpi.schema import SNAPSHOT_COL
from funnel_kpi.sources.commits import Change, current_state
from funnel_kpi.sources.tables import read_table, table_exists


def refresh_summaries(
    spark: SparkSession,
    export: DataFrame,
    dates: Iterable[dt.date],
    path: str,
    summarise: Callable[[DataFrame], DataFrame],
    again: Iterable[dt.date] = (),
) -> None:
    """Bring the table of per-export summaries at ``path`` to the exports taken on ``dates``.

    ``summarise`` turns export rows into summary rows that keep ``snapshot_date``. Only exports
    without summaries are read, and those in ``again``, whose summaries are replaced because they
    were ingested anew. Summaries of exports that no longer exist go. All of it counts at once.
    """
    _, folders = current_state(spark, path)
    known = {dt.date.fromisoformat(f.rsplit("=", 1)[-1]) for f in folders or []}
    held = set(dates)
    todo = sorted(held - known | held & set(again))
    stale = sorted(known - held | known & set(again))
    if folders is not None and not todo and not stale:
        return
    change = Change(spark)
    rows = summarise(export.where(F.col(SNAPSHOT_COL).isin(todo)))
    change.replace_partitions(
        rows.hint("rebalance", SNAPSHOT_COL), path, SNAPSHOT_COL, tuple(f"{SNAPSHOT_COL}={d}" for d in stale)
    )
    change.commit()


def state_runs(states: DataFrame, key: str, state: list[str], dates: list[dt.date]) -> DataFrame:
    """Merge each key's states on consecutive export dates into runs of one equal state.

    ``states`` has ``key``, ``seen`` (an export date), ``since`` (the start of the run that the
    row belongs to, as far as known) and the ``state`` columns, once per key and date. A run ends
    when the state changes, NULL equal to NULL, or the key is missing from an export. Returns the
    key, ``valid_from``, ``valid_to`` (the export date after the run; NULL if it lasts) and state.
    """
    following = list(zip(dates, [*dates[1:], None]))
    calendar = states.sparkSession.createDataFrame(following, "seen date, next date")  # one row per export
    order = Window.partitionBy(key).orderBy("seen")
    now = F.struct(*state)
    goes_on = (F.lag("next").over(order) == F.col("seen")) & F.lag(now).over(order).eqNullSafe(now)
    begins = (~F.coalesce(goes_on, F.lit(False))).cast("int")
    return (
        states.join(F.broadcast(calendar), "seen")
        .withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(order))
        .groupBy(key, "run")
        .agg(
            F.min("since").alias("valid_from"),
            F.max_by("next", "seen").alias("valid_to"),
            *[F.max(c).alias(c) for c in state],
        )
        .drop("run")
    )


def refresh_history(
    spark: SparkSession,
    states_of: Callable[[dt.date | None], DataFrame],
    dates: list[dt.date],
    path: str,
    dates_path: str,
    schema: T.StructType,
    rebuild: bool = False,
) -> DataFrame:
    """Bring a history table of :func:`state_runs` to the exports taken on ``dates``.

    ``states_of(after)`` gives one row per key and export taken later than ``after`` (all if
    None): the key, ``seen`` and the state columns. ``schema`` is the key, ``valid_from``,
    ``valid_to`` and the state columns. New exports are compared with the runs that still last;
    finished runs, stored in a partition per ending date, are neither read nor written. If an
    export appears or vanishes before the newest known one, or with ``rebuild`` after an export
    was ingested again, the history is built from all exports.
    """
    key, _, _, *state = schema.fieldNames()
    known: list[dt.date] = []
    if not rebuild and table_exists(spark, dates_path):
        found = read_table(spark, dates_path, T.StructType([T.StructField("seen", T.DateType())]))
        known = sorted(row[0] for row in found.collect())
    if known and known == dates:
        return read_table(spark, path, schema)
    extends = bool(known) and known == dates[: len(known)]
    change = Change(spark)
    if extends:
        last = known[-1]
        lasting = read_table(spark, path, schema).where("valid_to IS NULL")
        before = lasting.select(key, F.lit(last).alias("seen"), F.col("valid_from").alias("since"), *state)
        new = states_of(last).select(key, "seen", F.col("seen").alias("since"), *state)
        runs = state_runs(before.unionByName(new), key, state, dates[len(known) - 1 :])
        change.replace_partitions(
            runs.hint("rebalance", "valid_to"), path, "valid_to", ("valid_to=__HIVE_DEFAULT_PARTITION__",)
        )
    else:
        every = states_of(None).select(key, "seen", F.col("seen").alias("since"), *state)
        runs = state_runs(every, key, state, dates)
        change.replace_table(runs.hint("rebalance", "valid_to"), path, "valid_to")
    change.replace_table(spark.createDataFrame([(d,) for d in dates], "seen date"), dates_path)
    change.commit()
    return read_table(spark, path, schema)
