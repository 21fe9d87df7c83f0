"""Streaming versions of the word count, commercial share, fleet counts and catalogue merge.

All jobs run with ``trigger(availableNow=True)``: they process what the source folder holds,
in as many micro-batches as ``max_files_per_trigger`` makes, record their progress in
``checkpoint_path`` and stop. Started again with the same checkpoint, a job continues with the
files it has not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyspark.functions.durations import duration_seconds
from tallyspark.operators import broadcast as B
from tallyspark.operators import shows as S
from tallyspark.operators import text as T
from tallyspark.sources.keyed_table import merge_by_key, read_keyed_table, table_exists
from tallyspark.streaming.changelog import read_current, write_batch


def _source(spark: SparkSession, source_path: str, max_files_per_trigger: int | None) -> DataFrame:
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_path)


def _run(stream: DataFrame, checkpoint_path: str, handle, output_mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def word_count_stream(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running word counts of streamed prose lines; returns the current counts."""
    counts = T.word_frequency(T.tokens(_source(spark, source_path, max_files_per_trigger)))
    _run(counts, checkpoint_path, lambda df, batch_id: write_batch(df, batch_id, table_path, ["word"]))
    return read_current(spark, table_path, ["word"], counts.schema)


def commercial_ratio_stream(
    spark: SparkSession, source_path: str, identifiers: DataFrame, classes: DataFrame,
    table_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running commercial share per primary call sign of streamed log rows.

    Log rows meet the (static) class codes in the stream; running sums are kept per service in
    the state store; each batch joins its changed services to their primary call signs.
    """
    logs = _source(spark, source_path, max_files_per_trigger)
    codes = B.class_codes(classes).select("ProgramClassID", "ProgramClassCD")
    flagged = logs.join(codes, "ProgramClassID", "left").select(
        "LogServiceID",
        duration_seconds("Duration").alias("d"),
        F.col("ProgramClassCD").isin(list(B.COMMERCIAL_CODES)).alias("commercial"),
    )
    per_service = flagged.groupBy("LogServiceID").agg(
        F.sum(F.when(F.col("commercial"), F.col("d")).otherwise(F.lit(0))).alias("c"),
        F.sum("d").alias("t"),
    )
    primary = B.primary_call_signs(identifiers)

    def handle(batch: DataFrame, batch_id: int) -> None:
        comm = F.coalesce("c", F.lit(0)).cast("long")
        total = F.coalesce("t", F.lit(0)).cast("long")
        rows = batch.join(primary, "LogServiceID").select(
            "LogIdentifierID",
            comm.alias("duration_commercial"),
            total.alias("duration_total"),
            F.when(total != 0, comm / total).cast("double").alias("commercial_ratio"),
        )
        write_batch(rows, batch_id, table_path, ["LogIdentifierID"])

    _run(per_service, checkpoint_path, handle)
    schema = StructType(
        [
            StructField("LogIdentifierID", StringType()),
            StructField("duration_commercial", LongType()),
            StructField("duration_total", LongType()),
            StructField("commercial_ratio", DoubleType()),
        ]
    )
    return read_current(spark, table_path, ["LogIdentifierID"], schema)


def drive_failure_stream_counts(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running drive-days and failures per (date, model) of streamed drive-day rows.

    Repeats are dropped by key (date, serial_number) against the state store, so a copy that
    arrives in a later batch is still recognised; late dates simply update their group again.
    Rows of any lateness count, so the state keeps every key it has seen; a state store on disk
    (RocksDB) holds it beyond memory.
    """
    days = _source(spark, source_path, max_files_per_trigger).select("date", "serial_number", "model", "failure")
    counts = days.dropDuplicates(["date", "serial_number"]).groupBy("date", "model").agg(
        F.count(F.lit(1)).alias("drive_days"), F.count_if(F.col("failure") == 1).alias("failures")
    )
    _run(counts, checkpoint_path, lambda df, batch_id: write_batch(df, batch_id, table_path, ["date", "model"]))
    return read_current(spark, table_path, ["date", "model"], counts.schema)


def show_catalog_upsert_stream(
    spark: SparkSession, source_path: str, shows: DataFrame | None, catalog_path: str,
    quarantine_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge streamed feed documents into the catalogue table, newest version winning.

    ``shows`` seeds the catalogue when it does not exist yet. Each batch quarantines its misfits
    and merges its fitting documents by id; the merge picks the same winner whatever the order
    of arrival, so a late older version never replaces a newer one and a replayed batch
    changes nothing.
    """
    if shows is not None and not table_exists(spark, catalog_path):
        merge_by_key(S.catalog_rows(shows), catalog_path, "id", S.newest_per_id)
    updates = _source(spark, source_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = S.parsed_feed(batch).persist()
        write_batch(S.misfit_documents(parsed), batch_id, quarantine_path)
        merge_by_key(S.document_rows(S.fitting_documents(parsed)), catalog_path, "id", S.newest_per_id)
        parsed.unpersist()

    _run(updates, checkpoint_path, handle, output_mode="append")
    return read_keyed_table(spark, catalog_path, S.newest_per_id).select(*S.CATALOG_COLUMNS)
