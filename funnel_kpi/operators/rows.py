"""Telling repeated rows apart without moving them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every distinct row; rows equal in all their columns (NULLs too) count once.

    Rows are compared by a digest over all columns, so only ``columns`` and the digest are
    shuffled, never long notes. Two rows that differ elsewhere both stay.
    """
    values = [F.col(c) + F.lit(0.0) if kind == "double" else F.col(c) for c, kind in rows.dtypes]  # -0.0 is 0.0
    text = F.to_json(
        F.struct(*[v.alias(c) for v, c in zip(values, rows.columns)]),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    return rows.select(*columns, F.sha2(text, 256).alias("row digest")).distinct().drop("row digest")
