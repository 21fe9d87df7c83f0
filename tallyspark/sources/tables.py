"""Access to the Parquet tables that the jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def scratch_dir(spark: SparkSession) -> str | None:
    """The shared folder the session names for checkpoints, or None when it names none.

    Jobs that cut lineage or keep intermediate tables write below this folder so that every
    executor of a cluster can reach what they wrote.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # older sessions have no getter
        found = None
    return found or None


def ensure_scratch_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when none is named.

    On a cluster the folder must be shared by all executors, so a missing setting is an error
    there rather than a silent fall-back to a machine-local folder.
    """
    found = scratch_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    folder = tempfile.mkdtemp(prefix="tallyspark-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the scratch folder for one run of a job."""
    import uuid

    base = ensure_scratch_dir(spark)
    return base.rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """Write Parquet partitioned by ``column``, with few files per partition value.

    The ``rebalance`` hint clusters rows by the partition column so each value is written by few
    tasks, while adaptive execution still splits a value that holds a large share of the rows
    and merges small ones, so the write needs no knowledge of the value distribution.
    """
    df.hint("rebalance", column).write.mode(mode).partitionBy(column).parquet(path)
