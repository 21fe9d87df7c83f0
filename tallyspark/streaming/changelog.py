"""A result table kept as a change log: one folder of rows per micro-batch.

A batch writes the new values of the keys it changed into ``<table>/_full=false/_batch=<id>``, replacing
that folder if the batch runs again. The current value of a key is its row from the latest batch,
found with a grouped ``max_by`` (partial aggregation, one shuffle). Every so many batches the current
value of every key goes into ``<table>/_full=true/_batch=<id>``, and readers skip all older folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

BATCH, FULL = "_batch", "_full"
#: Batches after which the whole state is written.
COMPACT_EVERY = 50


def _folder(table_path: str, full: bool, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{FULL}={str(full).lower()}/{BATCH}={int(batch_id)}"


def write_batch(
    changes: DataFrame, batch_id: int, table_path: str, keys: Sequence[str] = (), compact_every: int = COMPACT_EVERY
) -> None:
    """Store one batch's changed rows, replacing an earlier attempt of the same batch.

    With ``keys`` the log is compacted at every ``compact_every``-th batch; without, it keeps all rows.
    """
    changes.write.mode("overwrite").parquet(_folder(table_path, False, batch_id))
    if keys and (batch_id + 1) % compact_every == 0:
        # An earlier attempt of this very state must not be read while it is replaced.
        older = (F.col(BATCH) < batch_id) | ~F.col(FULL)
        state = read_current(changes.sparkSession, table_path, keys, changes.schema, older)
        state.write.mode("overwrite").parquet(_folder(table_path, True, batch_id))


def read_current(
    spark: SparkSession,
    table_path: str,
    keys: Sequence[str],
    schema: StructType | None = None,
    where: Column | None = None,
) -> DataFrame:
    """One row per key: the values written by the latest batch that changed it.

    With ``schema`` (the columns a batch writes) the log is read without inferring its schema,
    which also works while every batch so far has written no rows.
    """
    if schema is None:
        log = spark.read.parquet(table_path)
    else:
        folders = [StructField(FULL, BooleanType()), StructField(BATCH, IntegerType())]
        log = spark.read.schema(StructType([*schema.fields, *folders])).parquet(table_path)
    log = log.withColumn(FULL, F.col(FULL).cast("boolean"))
    log = log if where is None else log.where(where)
    # A single value from folder names, by which the scan leaves older folders out.
    start = log.where(FULL).select(F.coalesce(F.max(BATCH), F.lit(-1))).scalar()
    log = log.where(F.col(BATCH) >= start)
    values = [c for c in log.columns if c not in (*keys, BATCH, FULL)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
