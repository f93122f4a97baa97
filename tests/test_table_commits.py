"""Stored tables survive failed and stopped runs. All job data here is made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from funnel_kpi.plans import jobs
from funnel_kpi.sources import commits
from funnel_kpi.sources import tables as S
from funnel_kpi.sources.commits import Change, TableChanged
from tests.builders import export_rows

SCHEMA_TEXT = "m string, v long"


def _land(df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/job_export.parquet")


def test_failed_rerun_keeps_the_old_table(spark, scratch):
    _land(export_rows(spark, [{"job_number": "1"}, {"job_number": "2"}]), f"{scratch}/good")
    _land(export_rows(spark, [{"job_number": "3", "date_closed": "soon"}]), f"{scratch}/bad")
    warehouse = f"{scratch}/warehouse"
    stored = jobs.clean_jobs(spark, f"{scratch}/good", warehouse)
    with pytest.raises(PySparkException):
        jobs.clean_jobs(spark, f"{scratch}/bad", warehouse)
    again = S.read_table(spark, f"{warehouse}/clean_jobs", stored.schema)
    assert sorted(r.job_number for r in again.collect()) == ["1", "2"]


def test_leftovers_of_a_stopped_write_are_no_table(spark, scratch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(f"{path}/_temporary/0")
    assert not S.table_exists(spark, path)
    Change(spark).replace_table(spark.range(9), path)  # never committed
    assert not S.table_exists(spark, path)
    S.write_table(spark.range(5), path)
    Change(spark).replace_table(spark.range(9), path)
    assert S.table_exists(spark, path)
    assert S.read_table(spark, path, spark.range(1).schema).count() == 5
    assert S.write_table(S.read_table(spark, path, spark.range(1).schema).limit(4), path).count() == 4


def _rows(spark, path, schema):
    return sorted((r.m or "", r.v) for r in S.read_table(spark, path, schema).collect())


def test_upsert_stopped_at_any_step_keeps_the_old_rows(spark, scratch, monkeypatch):
    schema = spark.createDataFrame([], SCHEMA_TEXT).schema
    path = f"{scratch}/t"
    S.write_table(spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], schema), path, "m")
    new = spark.createDataFrame([("b", 3), ("c", 4)], schema)

    def stop(*args):
        raise KeyboardInterrupt

    for step in ("_write", "commit"):  # before data is placed, and before the state is swapped
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Change, step, stop)
            S.upsert_table(spark, new, path, schema, ["m", "v"], "m")
        assert _rows(spark, path, schema) == [("a", 1), ("b", 2), ("b", 3)]
    S.upsert_table(spark, new, path, schema, ["m", "v"], "m")
    assert _rows(spark, path, schema) == [("a", 1), ("b", 2), ("b", 3), ("c", 4)]


def test_tables_of_one_change_count_together(spark, scratch, monkeypatch):
    schema = spark.createDataFrame([], SCHEMA_TEXT).schema
    paths = [f"{scratch}/one", f"{scratch}/two"]
    placed = commits._place_text

    def no_marker(spark, path, text):
        if path.endswith(".done"):
            raise KeyboardInterrupt
        placed(spark, path, text)

    for value, stopped in ((1, False), (2, True), (3, False)):
        change = Change(spark)
        for path in paths:
            change.replace_table(spark.createDataFrame([("a", value)], schema), path, "m")
        if stopped:
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(commits, "_place_text", no_marker)
                change.commit()
        else:
            change.commit()
        assert [_rows(spark, p, schema) for p in paths] == [[("a", 1 if stopped else value)]] * 2


def test_second_of_two_writers_at_once_is_refused(spark, scratch):
    changes = [Change(spark), Change(spark)]
    for k, change in enumerate(changes, 1):
        change.replace_table(spark.range(k), f"{scratch}/t")
    changes[0].commit()
    with pytest.raises(TableChanged):
        changes[1].commit()
    assert S.read_table(spark, f"{scratch}/t", spark.range(1).schema).count() == 1


def test_upsert_takes_over_a_plain_table(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA_TEXT).schema
    spark.createDataFrame([("a", 1), ("b", 2)], schema).write.partitionBy("m").parquet(f"{scratch}/t")
    S.upsert_table(spark, spark.createDataFrame([("b", 5)], schema), f"{scratch}/t", schema, ["m"], "m")
    assert _rows(spark, f"{scratch}/t", schema) == [("a", 1), ("b", 5)]


def test_upsert_keeps_stored_rows_without_partition_key(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA_TEXT).schema
    S.write_table(spark.createDataFrame([(None, 1), ("a", 2)], schema), f"{scratch}/t", "m")
    new = spark.createDataFrame([(None, 7), ("a", 3)], schema)
    S.upsert_table(spark, new, f"{scratch}/t", schema, ["m"], "m")
    rows = S.read_table(spark, f"{scratch}/t", schema).collect()
    assert sorted((r.m or "", r.v) for r in rows) == [("", 1), ("", 7), ("a", 3)]


def test_replay_takes_an_export_that_arrives_between_two_runs(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    export = spark.read.parquet(f"{source}/job_export.parquet")
    dates = sorted(r[0] for r in export.select("snapshot_date").distinct().collect())[-3:]
    for name in ("forecast_day_store", "forecast_month_store", "build_log"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    _land(export.where(F.col("snapshot_date").isin(dates[:2])), scratch)
    jobs.replay_forecast_history(spark, scratch, warehouse=f"{scratch}/w1")
    later = export.where(F.col("snapshot_date").isin(dates))
    _land(later, scratch)
    resumed = jobs.replay_forecast_history(spark, scratch, warehouse=f"{scratch}/w1")
    fresh = jobs.replay_forecast_history(spark, scratch, warehouse=f"{scratch}/w2")
    assert sorted(map(str, resumed.collect())) == sorted(map(str, fresh.collect()))
    assert resumed.where(F.col("day_forecast") == F.lit(dates[-1])).count() > 0


@pytest.mark.parametrize(
    "row",
    [
        {"date_started": "2024-01-01", "date_of_work_authorization": "soon"},
        {"date_closed": "2024-01-01", "date_started": "soon"},
        {"date_closed": "2024-01-01\n"},
        {"total_invoiced": "12\n"},
    ],
)
def test_funnel_rejects_every_unreadable_value(spark, scratch, row):
    _land(export_rows(spark, [{"job_number": "1", **row}]), scratch)
    with pytest.raises(PySparkException):
        jobs.monthly_funnel(spark, scratch, dt.date(2024, 6, 10)).collect()


def test_activity_month_rejects_an_unreadable_start(spark, scratch):
    _land(export_rows(spark, [{"date_closed": "2024-01-01", "date_started": "soon"}]), scratch)
    with pytest.raises(PySparkException):
        jobs.activity_month(spark, scratch).collect()
