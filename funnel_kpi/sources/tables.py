"""Table sinks: full replacement, keyed upsert and the build audit log.

Tables are folders addressed by path, so the same code runs on a local disk, HDFS or an
object store. Every write adds data beside the stored one and becomes the table's state in one
step (see :mod:`funnel_kpi.sources.commits`): a run that fails or stops leaves the table as it
was, and a result may read the table it replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnel_kpi.sources.commits import MANIFESTS, VERSION, Change, current_state, entries

# Schema of the audit log: one row per built table.
BUILD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), True),
        T.StructField("table", T.StringType(), True),
        T.StructField("last_build", T.TimestampType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("diff_last_run", T.LongType(), True),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep lineage cuts and their own scratch tables there, never on a
    machine-local disk. The session must name it.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by the cluster"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed table, or a plain one written by other means, is stored at ``path``."""
    return current_state(spark, path)[1] is not None or _is_plain(spark, path)


def _is_plain(spark: SparkSession, path: str) -> bool:
    """True for a folder or file of data without manifests; hidden leftovers are no table."""
    names = entries(spark, path)
    return MANIFESTS not in names and any(
        n[0] not in "._" and not n.startswith(f"{VERSION}=") for n in names
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, columns in schema order."""
    _, folders = current_state(spark, path)
    if folders is None:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return _read_folders(spark, path, folders, schema)


def read_prepared(change: Change, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``change`` will give the table at ``path`` once it is committed."""
    return _read_folders(change.spark, path, change.states[path][1], schema)


def _read_folders(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    places = [f"{path}/{folder}" for folder in folders]
    return spark.read.schema(schema).option("basePath", path).parquet(*places).select(*schema.fieldNames())


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared storage and read it back.

    This cuts the lineage, so a lost executor costs at most its running tasks, and tells Spark
    the table's size in bytes, from which it chooses how to join it.
    """
    path = new_run_dir(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace a table in full (never append) and return its stored rows.

    The new rows are visible only once they are complete, so ``df`` may read the table itself.
    """
    change = Change(df.sparkSession)
    change.replace_table(df, path, partition_by)
    change.commit()
    return read_table(df.sparkSession, path, df.schema)


def write_counted(df: DataFrame, path: str, counts: dict[str, Column]) -> tuple[DataFrame, dict[str, int]]:
    """:func:`write_table`, and aggregates of the rows collected while they are written.

    ``counts`` names aggregates that count rows (none of them distinct); ``rows`` is always
    added. The counts are taken in the tasks that write, where Spark counts every part of the
    table once however often a task is run again.
    """
    counts = {"rows": F.count(F.lit(1)), **counts}
    seen = Observation()
    stored = write_table(df.observe(seen, *[c.alias(name) for name, c in counts.items()]), path)
    # Spark leaves the counts out where it knows beforehand that there are no rows.
    return stored, {name: seen.get.get(name) or 0 for name in counts}


def upsert_rows(target: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed upsert with plain equality: NULL key parts never match.

    Every target row whose key equals a new row's key takes that new row's
    values (a key stored twice stays twice), new rows whose key is not stored are
    added, and every other target row is kept unchanged. New keys must be unique.
    """
    if target is None:
        return new
    cols = new.columns
    new_keys = new.select(*keys).distinct()
    kept = target.join(new_keys, keys, "left_anti").select(*cols)
    replaced = target.select(*keys).join(new, keys, "inner").select(*cols)
    added = new.join(target.select(*keys).distinct(), keys, "left_anti").select(*cols)
    return kept.unionByName(replaced).unionByName(added)


def prepare_upsert(
    change: Change, new: DataFrame, path: str, schema: T.StructType, keys: list[str], partition_by: str
) -> None:
    """Add to ``change`` the upsert of ``new`` into the partitioned table at ``path``.

    Only partitions that receive new rows are read and written anew. The partition column is part
    of the key, so an upsert never moves a row between partitions. A plain table written by other
    means is copied in full the first time.
    """
    if partition_by not in keys:
        raise ValueError("the partition column must be part of the key")
    spark = change.spark
    # The new rows are computed once and kept in the shared folder for every step below.
    new = new.select(*schema.fieldNames()).checkpoint(eager=True)
    if new.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count():
        raise ValueError("new rows repeat a key; an upsert needs unique new keys")
    _, folders = current_state(spark, path)
    in_partitions = folders is not None and all(
        f.rsplit("/", 1)[-1].startswith(f"{partition_by}=") for f in folders
    )
    if not in_partitions:
        target = read_table(spark, path, schema) if table_exists(spark, path) else None
        change.replace_table(upsert_rows(target, new, keys), path, partition_by)
        return
    touched = new.select(F.col(partition_by).alias("_touched")).distinct()
    target = read_table(spark, path, schema)
    in_scope = target.join(touched, F.col(partition_by).eqNullSafe(F.col("_touched")), "left_semi")
    change.replace_partitions(upsert_rows(in_scope, new, keys), path, partition_by)


def upsert_table(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    schema: T.StructType,
    keys: list[str],
    partition_by: str,
) -> None:
    """Upsert ``new`` into the partitioned table at ``path``; create it on the first run.

    See :func:`prepare_upsert`. A stop at any point leaves the table with all or none of the new
    rows, and rerunning with the same rows leaves it unchanged.
    """
    change = Change(spark)
    prepare_upsert(change, new, path, schema, keys, partition_by)
    change.commit()


def audit_build(
    log: DataFrame, dataset: str, table: str, rows: int, now: dt.datetime
) -> DataFrame:
    """The audit log after one build of ``dataset.table`` holding ``rows`` rows.

    Log rows with exactly that dataset and table (case-sensitive) take the new
    row count and build time, and ``diff_last_run`` = previous rows minus new rows,
    so growth is negative. When no such row exists one is added with a zero
    difference. Every other row, duplicates included, stays as it is.
    """
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    n = F.lit(int(rows)).cast("long")
    now_lit = F.lit(now).cast("timestamp")
    is_target = (F.col("dataset") == F.lit(dataset)) & (F.col("table") == F.lit(table))
    marked = log.withColumn("_hit", F.coalesce(is_target, F.lit(False)))
    updated = marked.select(
        "dataset",
        "table",
        F.when(F.col("_hit"), now_lit).otherwise(F.col("last_build")).alias("last_build"),
        F.when(F.col("_hit"), n).otherwise(F.col("rows")).alias("rows"),
        F.when(F.col("_hit"), F.col("rows") - n)
        .otherwise(F.col("diff_last_run"))
        .alias("diff_last_run"),
    )
    inserted = (
        marked.agg(F.count_if("_hit").alias("hits"))
        .where(F.col("hits") == 0)
        .select(
            F.lit(dataset).alias("dataset"),
            F.lit(table).alias("table"),
            now_lit.alias("last_build"),
            n.alias("rows"),
            F.lit(0).cast("long").alias("diff_last_run"),
        )
    )
    return updated.unionByName(inserted)


def stored_log(spark: SparkSession, log_path: str, seed_log: DataFrame | None = None) -> DataFrame:
    """The audit log at ``log_path``; if none is stored yet, ``seed_log`` or an empty log."""
    if table_exists(spark, log_path):
        return read_table(spark, log_path, BUILD_LOG_SCHEMA)
    if seed_log is not None:
        return seed_log.select(*BUILD_LOG_SCHEMA.fieldNames())
    return spark.createDataFrame([], BUILD_LOG_SCHEMA)


def record_build(
    spark: SparkSession,
    log_path: str,
    dataset: str,
    table: str,
    rows: DataFrame | int,
    now: dt.datetime,
    seed_log: DataFrame | None = None,
) -> None:
    """Apply :func:`audit_build` to the log stored at ``log_path``, see :func:`stored_log`."""
    log = stored_log(spark, log_path, seed_log)
    if isinstance(rows, DataFrame):
        rows = rows.count()
    write_table(audit_build(log, dataset, table, rows, now).coalesce(1), log_path)


def utc_now() -> dt.datetime:
    """The build clock, read once per run, in UTC."""
    return dt.datetime.now(dt.timezone.utc)
