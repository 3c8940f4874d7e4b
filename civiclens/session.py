"""Session helpers: UTC time, a shared checkpoint folder and sensible defaults."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Incident times are naive local times and forum times are epoch instants; both are
    only correct when no daylight-saving shift is applied while parsing or extracting
    calendar parts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "civiclens", checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None) -> SparkSession:
    """A session configured for these jobs: UTC, AQE with skew handling, no UI.

    ``checkpoint_dir`` names the shared folder for materialized intermediates; on a
    cluster it is normally given by the cluster's own ``spark.checkpoint.dir``. ``warehouse_dir``
    is where named output tables go, by default ``spark-warehouse`` in the working folder.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names in ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a private folder. On a cluster the
    setting is required, because executors can't read each other's local disks.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[[^,\]]*(,\s*\d+)?\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="civiclens-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one materialization."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


# Folders that materialize() wrote in this process, by the DataFrame that reads them.
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def materialize(df: DataFrame, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint root and read it back.

    This cuts the lineage of iterative or reused results, so a lost executor re-reads
    the written table instead of recomputing every upstream stage. ``discard`` deletes the
    table once nothing reads it any more.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[back] = path
    return back


def is_materialized(df: DataFrame) -> bool:
    """Whether ``df`` reads a table that ``materialize`` wrote in this process."""
    return df in _WRITTEN


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` wrote in this process; others are left alone."""
    for df in tables:
        path = _WRITTEN.pop(df, None)
        if path is not None:
            spark = df.sparkSession
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
