"""Stacking inputs that arrive as several shards (folders per quarter, per year, ...)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.delimited import read_delivery, require_columns


def shared_columns(frames: Sequence[DataFrame]) -> list[str]:
    """Columns present in every frame, in the first frame's order."""
    first = frames[0].columns
    return [c for c in first if all(c in f.columns for f in frames[1:])]


def stack_by_name(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Union by column name; columns absent from a frame are filled with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def stack_shared_columns(
    frames: Sequence[tuple[str, DataFrame]], required: Sequence[str] = ()
) -> DataFrame:
    """Keep the columns that all shards share and stack them by name.

    Fails, naming the shard and the column, when a required column is absent from any shard.
    """
    for name, frame in frames:
        require_columns(frame.columns, required, name)
    common = shared_columns([f for _, f in frames])
    return stack_by_name([f.select(*common) for _, f in frames], allow_missing=False)


def read_csv_shards(
    spark: SparkSession, folders: Sequence[str], sep: str = ",", quote: str | None = None
) -> list[tuple[str, DataFrame]]:
    """Each folder of delimited files, every file read by its own header and every column as text.

    A row with more fields than its header has its whole text in ``surplus``.
    """
    return [(folder, read_delivery(spark, folder, sep=sep, quote=quote)) for folder in folders]


def load_connector_shards(
    spark: SparkSession,
    fmt: str,
    tables: Sequence[str],
    options: Mapping[str, str] | None = None,
    table_option: str | None = None,
) -> DataFrame:
    """Read one shard per table through any data source format and stack them by name.

    A table is a path, or the value of ``table_option`` for sources that name their tables in an
    option, such as ``dbtable``. Columns that only some tables have are null in the others.
    """
    reader = [spark.read.format(fmt).options(**(options or {})) for _ in tables]
    if table_option is None:
        return stack_by_name([r.load(table) for r, table in zip(reader, tables, strict=True)])
    return stack_by_name([r.option(table_option, table).load() for r, table in zip(reader, tables, strict=True)])


def with_declared_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Exactly the columns of ``types``, in their order and of their types; absent ones are null."""
    return df.select([(F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
