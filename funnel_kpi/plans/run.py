"""Shared inputs and settings of one job run: input tables, run date, warehouse and audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from funnel_kpi.operators.snapshots import latest_snapshot
from funnel_kpi.plans import models as M
from funnel_kpi.schema import (
    BRANCH_EXPORTS,
    DEFAULT_BRANCH,
    FORECAST_DAY_SCHEMA,
    FORECAST_MONTH_SCHEMA,
    PROD_DATASET,
)
from funnel_kpi.sources import tables as S
from funnel_kpi.sources.export import newest_snapshot_date, partition_dates, read_export


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def export_table(spark: SparkSession, data_dir: str, name: str = "job_export") -> DataFrame:
    """Every snapshot of the raw export, with its declared schema."""
    return read_export(spark, table_path(data_dir, name))


def build_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_table(spark, table_path(data_dir, "build_log"), S.BUILD_LOG_SCHEMA)


def forecast_month_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_table(spark, table_path(data_dir, "forecast_month_store"), FORECAST_MONTH_SCHEMA)


def forecast_day_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_table(spark, table_path(data_dir, "forecast_day_store"), FORECAST_DAY_SCHEMA)


class Run:
    """Inputs and settings shared by the steps of one job run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date | None = None,
        branch: str = DEFAULT_BRANCH,
        warehouse: str | None = None,
        now: dt.datetime | None = None,
        export_name: str = "job_export",
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.export_path = table_path(data_dir, export_name)
        self.export = export_table(spark, data_dir, export_name)
        self._newest: dt.date | None = None
        self._as_of = as_of
        self.branch = branch
        self._warehouse = warehouse
        self.now = now or S.utc_now()
        self.counted: dict[str, dict[str, int]] = {}

    @property
    def newest(self) -> dt.date:
        """The newest export date: from partition folder names when the export is partitioned,
        else from a one-column aggregate."""
        if self._newest is None:
            listed = partition_dates(self.spark, self.export_path)
            if listed:
                self._newest = listed[-1]
            else:
                self._newest = newest_snapshot_date(self.export)
        return self._newest

    @property
    def as_of(self) -> dt.date:
        return self._as_of or self.newest

    @property
    def warehouse(self) -> str:
        if self._warehouse is None:
            self._warehouse = S.new_run_dir(self.spark, "warehouse")
        return self._warehouse

    def path(self, name: str) -> str:
        return f"{self.warehouse}/{name}"

    def latest(self) -> DataFrame:
        return latest_snapshot(self.export, self.newest)

    def clean(self) -> DataFrame:
        return M.clean_jobs(self.export, self.newest)

    def base(self) -> DataFrame:
        return M.job_base(self.clean(), self.as_of, self.branch)

    def report(self) -> DataFrame:
        return M.job_report(self.base())

    def leads(self) -> DataFrame:
        return M.lead_list(self.base())

    def funnel(self, export: DataFrame | None = None, as_of: dt.date | None = None) -> DataFrame:
        return M.monthly_funnel(
            self.export if export is None else export, as_of or self.as_of, self.branch
        )

    @classmethod
    def of_branches(
        cls, spark: SparkSession, data_dir: str, as_of: dt.date | None = None, warehouse: str | None = None
    ) -> list[Run]:
        """One run per branch over its own export; all share the warehouse."""
        warehouse = warehouse or S.new_run_dir(spark, "warehouse")
        return [
            cls(spark, data_dir, as_of, branch, warehouse, export_name=name)
            for branch, name in BRANCH_EXPORTS.items()
        ]

    def forecast(self) -> DataFrame:
        return M.run_rate_forecast(self.funnel(), self.as_of)

    def log_path(self) -> str:
        return self.path("build_log")

    def record(self, table: str, rows: int) -> None:
        """Record one build of a published table in the audit log."""
        S.record_build(
            self.spark,
            self.log_path(),
            PROD_DATASET,
            table,
            rows,
            self.now,
            seed_log=build_log_table(self.spark, self.data_dir),
        )

    def publish(self, table: str, df: DataFrame, counts: dict[str, Column] | None = None) -> DataFrame:
        """Replace ``table`` in full, record the build, return the stored table.

        Its rows, and whatever else ``counts`` asks for, are counted while they are written;
        ``counted`` keeps the counts of every published table.
        """
        stored, self.counted[table] = S.write_counted(df, self.path(table), counts or {})
        self.record(table, self.counted[table]["rows"])
        return stored
