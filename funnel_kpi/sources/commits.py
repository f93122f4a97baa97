"""Which folders make up a stored table now: manifests that are swapped in one step.

A table's folder holds data folders, each written once and never changed, and numbered manifests
that list the data folders of one state of the table. Readers take the newest manifest. Writers
put new data folders beside the old ones and then place the next manifest with a single rename,
so a stop at any point leaves either the old or the new state. Several tables change together when
their manifests name a common marker file: none of them counts until that file exists.

Data folders and manifests that no state needs any more stay until an operator of the warehouse
removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

MANIFESTS = "_manifests"
VERSION = "table_version"


class TableChanged(RuntimeError):
    """Another writer has committed to the table since this one read it."""


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own form."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, place = _at(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(place)] if fs.exists(place) else []


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _at(spark, path)
    return bool(fs.exists(place))


def _read_text(spark: SparkSession, path: str) -> str:
    fs, place = _at(spark, path)
    stream = fs.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _place_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a file visible at ``path`` with all of its text, in one step; never replace one."""
    fs, place = _at(spark, path)
    folder, name = path.rsplit("/", 1)
    _, draft = _at(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(place) or not fs.rename(draft, place):
        raise TableChanged(f"{path} was written meanwhile; run the job again")


def _numbers(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(n) for n in entries(spark, f"{table}/{MANIFESTS}") if n.isdigit())


def current_state(spark: SparkSession, table: str) -> tuple[int, list[str] | None]:
    """Number of the newest manifest there is, and the data folders of the newest that counts.

    Folders are relative to the table; None if the table has no committed state.
    """
    numbers = _numbers(spark, table)
    for number in reversed(numbers):
        manifest = json.loads(_read_text(spark, f"{table}/{MANIFESTS}/{number:09d}"))
        if manifest["marker"] is None or exists(spark, manifest["marker"]):
            return numbers[-1], manifest["folders"]
    return (numbers[-1] if numbers else 0), None


class Change:
    """New states of one or more tables, written beside the old ones and committed together."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.states: dict[str, tuple[int, list[str]]] = {}

    def _write(self, df: DataFrame, table: str, partition_by: str | None) -> list[str]:
        folder = f"{VERSION}=v{uuid.uuid4().hex}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{table}/{folder}")
        if not partition_by:
            return [folder]
        names = entries(self.spark, f"{table}/{folder}")
        return [f"{folder}/{name}" for name in names if name.startswith(f"{partition_by}=")]

    def replace_table(self, df: DataFrame, table: str, partition_by: str | None = None) -> None:
        """All rows of ``table`` are replaced by ``df``, which may read the table itself."""
        number, _ = current_state(self.spark, table)
        self.states[table] = (number, self._write(df, table, partition_by))

    def replace_partitions(
        self, df: DataFrame, table: str, partition_by: str, emptied: tuple[str, ...] = ()
    ) -> None:
        """Partitions that ``df`` has rows in are replaced, ``emptied`` ones go, all others stay.

        ``emptied`` names partition folders such as ``month=2024-05-01``. The data of other
        partitions is neither read nor written.
        """
        number, folders = current_state(self.spark, table)
        kept = {folder.rsplit("/", 1)[-1]: folder for folder in folders or []}
        if any(not name.startswith(f"{partition_by}=") for name in kept):
            raise ValueError(f"{table} is not stored in partitions by {partition_by}")
        for name in emptied:
            kept.pop(name, None)
        kept |= {f.rsplit("/", 1)[-1]: f for f in self._write(df, table, partition_by)}
        self.states[table] = (number, sorted(kept.values()))

    def commit(self) -> None:
        """Make all new states the current ones in a single step."""
        marker = None
        if len(self.states) > 1:
            marker = f"{min(self.states)}/{MANIFESTS}/{uuid.uuid4().hex}.done"
        for table, (number, folders) in self.states.items():
            manifest = json.dumps({"folders": folders, "marker": marker}, indent=0)
            _place_text(self.spark, f"{table}/{MANIFESTS}/{number + 1:09d}", manifest)
        if marker:
            _place_text(self.spark, marker, "")
