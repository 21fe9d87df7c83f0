"""A Parquet table kept current by key: merges append only the rows that change.

The table holds every version of a row that a merge has picked; readers pick one for each key again.
So a merge writes in proportion to its changes, never touches a stored file, and may be repeated after
a failure: rows that are stored already are not written again. ``compact_keyed_table`` writes the
current rows alone, for when old versions have piled up.

``pick`` keeps one row for each key, the same whatever the order of the rows and however often some
are repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Pick = Callable[[DataFrame], DataFrame]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a keyed table has been written at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def read_keyed_table(spark: SparkSession, path: str, pick: Pick) -> DataFrame:
    """The current row of every key."""
    return pick(spark.read.parquet(path))


def merge_by_key(incoming: DataFrame, path: str, key: str, pick: Pick) -> None:
    """Merge rows into the table at ``path``, creating it if there is none."""
    spark = incoming.sparkSession
    if not table_exists(spark, path):
        pick(incoming).select(*incoming.columns).write.parquet(path)
        return
    # Picking first leaves one row for each key, which the search for stored versions and the comparison
    # share.
    best = pick(incoming).select(*incoming.columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = spark.read.schema(incoming.schema).parquet(path).join(best.select(key), key, "left_semi")
        stored = stored.select(*incoming.columns)
        changed = pick(stored.unionByName(best)).select(*incoming.columns).exceptAll(pick(stored).select(*incoming.columns))
        changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
        if changed.limit(1).count():
            changed.write.mode("append").parquet(path)
        changed.unpersist()
    finally:
        best.unpersist()


def compact_keyed_table(spark: SparkSession, path: str, output_path: str, pick: Pick) -> None:
    """Write the current rows to a new table, which merges and readers can use from then on."""
    read_keyed_table(spark, path, pick).write.parquet(output_path)
