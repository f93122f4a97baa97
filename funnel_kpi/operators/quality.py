"""Data tests on published tables: not-null, accepted values and composite uniqueness.

Each check returns offending rows or counts as a DataFrame, so a caller can
inspect them before publishing; nothing here blocks a write. Every check is a
single aggregate over its table (plus one grouped count for uniqueness).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnel_kpi.schema import FORECAST_MODES


def _long_rows(wide: DataFrame, names: list[str], label: str, value: str, prefix: str = "_") -> DataFrame:
    """Turn one-row-per-table aggregates ``{prefix}{name}`` into one row per name."""
    return wide.select(
        *[c for c in wide.columns if not c.startswith(prefix)],
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias(label), F.col(f"{prefix}{n}").alias(value)) for n in names]
            )
        ),
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for every column, zero counts included.

    Empty text and the text ``null`` are values, not NULL. One pass over the table.
    """
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_{c}") for c in cols]).select(
        F.lit(table_name).alias("table_name"), *[f"_{c}" for c in cols]
    )
    return _long_rows(wide, cols, "column_name", "null_rows")


def accepted_values_violations(
    df: DataFrame, table_name: str, col: str = "forecast_mode", values: tuple[str, ...] = FORECAST_MODES
) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (compared exactly), with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), F.col(col), "rows")
    )


def key_text(df: DataFrame, keys: list[str]) -> Column:
    """Key parts joined with ``-``; timestamps as yyyy-MM-dd HH:mm:ss, dates as yyyy-MM-dd.

    Any NULL part makes the whole key NULL. Parts are not escaped, so
    (``a-b``, ``c``) and (``a``, ``b-c``) give the same text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for k in keys:
        t = types[k]
        if isinstance(t, T.TimestampNTZType):  # its own text, which no time zone touches
            parts.append(F.substring(F.col(k).cast("string"), 1, 19))
        elif isinstance(t, T.TimestampType):
            parts.append(F.date_format(F.col(k), "yyyy-MM-dd HH:mm:ss"))
        elif isinstance(t, T.DateType):
            parts.append(F.date_format(F.col(k), "yyyy-MM-dd"))
        else:
            parts.append(F.col(k).cast("string"))
    joined = parts[0]
    for p in parts[1:]:
        joined = F.concat(joined, F.lit("-"), p)
    return joined


def composite_key_duplicates(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key texts held by more than one row, with their row counts; rows with a NULL part are skipped."""
    return (
        df.select(key_text(df, keys).alias("key_text"))
        .where(F.col("key_text").isNotNull())
        .groupBy("key_text")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_text", "rows")
    )


def _outside(col: str, values: tuple[str, ...]) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*values)


def failing_rows(
    not_null: list[str] = (), accepted: dict[str, tuple[str, ...]] | None = None, unique: list[str] | None = None
) -> dict[str, Column]:
    """Failing rows per simple test, as aggregates to collect while a table is written.

    Takes the tests of :func:`data_tests`; uniqueness needs a grouped count and has none here.
    """
    counts = {f"not_null {c}": F.count_if(F.col(c).isNull()) for c in not_null}
    return counts | {f"accepted_values {c}": F.count_if(_outside(c, v)) for c, v in (accepted or {}).items()}


def data_tests(
    df: DataFrame,
    model: str,
    not_null: list[str] = (),
    accepted: dict[str, tuple[str, ...]] | None = None,
    unique: list[str] | None = None,
    counted: dict[str, int] | None = None,
) -> DataFrame:
    """Failure counts of one table's declared tests: ``(model, test, column_name, failures)``.

    not_null counts NULL rows; accepted_values counts distinct non-NULL values
    outside the list; unique counts joined key texts occurring more than once.
    ``counted`` holds the values of :func:`failing_rows` if they were collected while ``df`` was
    written. What they settle is not counted again: the table is read only for uniqueness and
    for the distinct values of a column that has rows outside its list.
    """
    counted = counted or {}
    tests = {("not_null", c): F.count_if(F.col(c).isNull()) for c in not_null}
    tests |= {
        ("accepted_values", c): F.count_distinct(F.when(_outside(c, values), F.col(c)))
        for c, values in (accepted or {}).items()
    }
    known = {}
    for test, c in tests:
        failing = counted.get(f"{test} {c}")
        if failing == 0 or (failing and test == "not_null"):
            known[test, c] = failing
    open_tests = {key: count for key, count in tests.items() if key not in known}
    parts = []
    if known:
        parts.append(_test_rows(df.sparkSession.range(1), {key: F.lit(n) for key, n in known.items()}))
    if open_tests:
        wide = df.agg(*[count.alias(" ".join(key)) for key, count in open_tests.items()])
        parts.append(_test_rows(wide, {key: F.col(f"`{' '.join(key)}`") for key in open_tests}))
    if unique:
        dupes = composite_key_duplicates(df, model, unique).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(_test_rows(dupes, {("unique", ",".join(unique)): F.col("failures")}))
    return reduce(DataFrame.unionByName, parts).select(F.lit(model).alias("model"), "test", "column_name", "failures")


def _test_rows(one_row: DataFrame, failures: dict[tuple[str, str], Column]) -> DataFrame:
    """One row per ``(test, column)`` with its failures, which are columns of ``one_row``."""
    rows = [
        F.struct(
            F.lit(test).alias("test"), F.lit(column).alias("column_name"), n.cast("long").alias("failures")
        )
        for (test, column), n in failures.items()
    ]
    return one_row.select(F.inline(F.array(*rows)))
