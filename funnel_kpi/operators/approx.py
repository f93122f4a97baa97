"""Bounded-error estimates for cheap monitoring at scale.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge map-side, so a shuffle carries one small sketch per task
and group instead of the rows or their distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (errors stay well inside 5%).
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10000


def approx_distinct_jobs(rows: DataFrame, keys: list[str], flag: str = "is_win") -> DataFrame:
    """Estimated distinct jobs, and distinct jobs with a flagged row, per group."""
    return rows.groupBy(*keys).agg(
        F.approx_count_distinct("job_number", DISTINCT_RSD).cast("long").alias("approx_jobs"),
        F.approx_count_distinct(F.when(F.col(flag), F.col("job_number")), DISTINCT_RSD)
        .cast("long")
        .alias("approx_wins"),
    )


def approx_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """Exact count of non-NULL values and approximate quantiles (each an actual value) per group."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("_count"),
        F.percentile_approx(v, qs, QUANTILE_ACCURACY).alias("_q"),
    )
