"""Structured Streaming over export files as they land.

Exports arrive as Parquet files in a landing folder, in any order and at any
time. Every query here keeps its progress in a checkpoint folder, so a stop
and restart at any point neither loses nor doubles a row:

* ingestion writes through the file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* quarantine writes each micro-batch to a folder named by its batch id with
  overwrite, so a replayed batch replaces its own earlier attempt;
* the monthly funnel stores each micro-batch's per-(month, job) sums the same way and
  merges them when read, so the result is the same however rows split across batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnel_kpi.operators.profiling import ROW_STATUS, write_split
from funnel_kpi.operators.reshape import with_filler
from funnel_kpi.plans.models import funnel_rows
from funnel_kpi.schema import DEFAULT_BRANCH, RAW_COLUMNS, RAW_SCHEMA, SNAPSHOT_COL


def export_stream(
    spark: SparkSession, source: str, base_path: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Export rows from files under ``source`` (a folder or a glob), declared schema, no inference."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).select(*RAW_COLUMNS)


def _run_to_end(writer) -> None:
    """Process every file available now, then stop (the same query can be started again later)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append arriving export rows to a table partitioned by ``snapshot_date``, exactly once."""
    _run_to_end(
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy(SNAPSHOT_COL)
        .outputMode("append")
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a streamed export table (uncommitted files are ignored)."""
    return spark.read.schema(RAW_SCHEMA).parquet(target).select(*RAW_COLUMNS)


def quarantine_stream(stream: DataFrame, checked: str, checkpoint: str) -> None:
    """Write each arriving row once, marked as accepted or quarantined with its ``bad_columns``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_split(batch, f"{checked}/batch_id={batch_id}")

    _run_to_end(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def read_checked(spark: SparkSession, checked: str, status: str) -> DataFrame:
    """Rows of :func:`quarantine_stream` whose status is ``accepted`` or ``quarantined``."""
    fields = [*RAW_SCHEMA.fields, *T.StructType.fromDDL("bad_columns string, row_status string")]
    rows = spark.read.schema(T.StructType(fields)).parquet(checked)
    return rows.where(F.col(ROW_STATUS) == status).select(*RAW_COLUMNS, "bad_columns")


def funnel_parts_stream(stream: DataFrame, parts: str, checkpoint: str) -> None:
    """Store each batch's sums per (activity month, job): wins, revenue and positive won amounts.

    All of them merge, so no state is kept between batches.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        won = F.col("is_win")
        amt = F.col("total_invoiced")
        positive_won = won & (amt > 0)
        sums = funnel_rows(batch, keep_snapshot=True).groupBy("week_date", "job_number").agg(
            F.bool_or(won).alias("won"),
            F.sum(F.when(won, amt).otherwise(F.lit(0.0))).alias("revenue"),
            F.sum(F.when(positive_won, amt)).alias("positive_sum"),
            F.count_if(positive_won).alias("positive_n"),
            F.max(SNAPSHOT_COL).alias("newest"),
        )
        sums.write.mode("overwrite").parquet(f"{parts}/batch_id={batch_id}")

    _run_to_end(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


FUNNEL_PARTS = (
    "week_date timestamp_ntz, job_number string, won boolean, revenue double, "
    "positive_sum double, positive_n long, newest date"
)


def funnel_from_parts(
    spark: SparkSession, parts: str, as_of: dt.date | None, source: str = DEFAULT_BRANCH, guard: str = "sum"
) -> DataFrame:
    """The monthly funnel merged from all batches, with the run-month filler on the result.

    Without ``as_of`` the run date is the newest export date among the streamed rows.
    """
    stored = spark.read.schema(FUNNEL_PARTS).parquet(parts)
    as_of = as_of or stored.agg(F.max("newest")).first()[0]
    state = stored.groupBy("week_date", "job_number").agg(
        F.bool_or("won").alias("won"),
        *[F.sum(c).alias(c) for c in ("revenue", "positive_sum", "positive_n")],
    )
    has_job = F.col("job_number").isNotNull()
    counts = state.groupBy("week_date").agg(
        F.lit(source).alias("source"),
        F.count("job_number").alias("jobs"),
        F.count_if(has_job & F.col("won")).alias("wins"),
        F.sum("revenue").alias("total_invoiced"),
        F.try_divide(F.sum("positive_sum"), F.sum("positive_n").cast("double")).alias("avg_total_invoiced"),
    ).select("source", "week_date", "jobs", "wins", "total_invoiced", "avg_total_invoiced")
    return with_filler(counts, as_of, guard)
