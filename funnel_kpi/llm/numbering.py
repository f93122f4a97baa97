"""Running totals and row numbers over ordered rows without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnel_kpi.llm.text import unused_name
from funnel_kpi.sources.tables import stored


def running_total(
    df: DataFrame, group: list[str], cell: Column, order: list[str], value: str, into: str
) -> DataFrame:
    """Append the sum of the whole-number column ``value`` over all earlier rows of the group.

    Rows are ordered by the whole number ``cell``, then by ``order``. Each cell is summed by
    itself and starts at the total of the cells before it, so a task holds one cell of a group
    at most. ``df`` is read twice; group columns must not hold NULL. Rows that agree in all
    ``order`` columns may swap places.
    """
    columns = [c for c in df.columns if c != into]
    own = {name: unused_name(df, name) for name in ("cell", "sum", "start", "inside")}
    key, total, start, within = own.values()
    df = df.withColumn(key, cell)
    earlier = Window.partitionBy(*group).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*group, key)
        .agg(F.sum(value).alias(total))
        .select(*group, key, F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(start))
    )
    inside = (
        Window.partitionBy(*group, key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn(within, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [*group, key])
        .select(*columns, (F.col(start) + F.col(within)).alias(into))
    )


def number_rows(spark: SparkSession, df: DataFrame, order: list[Column], into: str) -> DataFrame:
    """Append each row's place, from 0, in the order of the whole table.

    Rows are dealt into ranges of the order and numbered within their range; a range then starts
    after the rows of those before it. No task holds more than a range, and ties are cut apart
    by the later columns of ``order``. Rows equal in all of it may swap places.
    """
    part, row = unused_name(df, "range"), unused_name(df, "row in range")
    numbered = stored(
        spark,
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(part, F.spark_partition_id())
        .withColumn(row, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)),
    )
    start = 0
    starts = []  # one entry per range, as many as the session has shuffle partitions
    for number, rows in sorted(map(tuple, numbered.groupBy(part).count().collect())):
        starts.append((number, start))
        start += rows
    begins = unused_name(numbered, "start")
    ranges = spark.createDataFrame(starts, f"`{part}` int, `{begins}` long")
    return (
        numbered.join(F.broadcast(ranges), part)
        .withColumn(into, F.col(begins) + F.col(row))
        .select(*[c for c in df.columns if c != into], into)
    )
