"""JSON documents of any kind: one to a file, with dates in a sender's own form, or by a saved schema."""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Opening a document's file takes about as long as reading so many bytes. With Spark's 4 MB, a task
#: would get some 30 documents.
OPENING_BYTES = 1 << 16


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """file_name and body of every file of a folder that keeps each document in a file of its own.

    The name has no folders. Empty files have an empty body, and files that aren't UTF-8 a null one.
    Spark packs many small files into a task and never splits one.
    """
    # What opening a file counts for is a setting of the session, so the reader has one of its own.
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.openCostInBytes", OPENING_BYTES)
    files = reader.read.format("binaryFile").load(path)
    read = files.select("path", F.try_validate_utf8(F.col("content").cast("string")).alias("body"))
    # The reader leaves empty files out, though it lists them. Their names, URIs without line feeds, come as
    # one text: fetched one by one, they would take longer than reading the files.
    names = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles())
    listed = [(unquote(file).replace("file:///", "file:/"),) for file in names.split("\n") if file]
    empty = spark.createDataFrame(listed, "path string").join(files.select("path"), "path", "left_anti")
    every = empty.withColumn("body", F.lit("")).unionByName(read)
    return every.select(F.substring_index("path", "/", -1).alias("file_name"), "body")


def read_dated_documents(
    spark: SparkSession, path: str, schema: StructType | str, date_format: str, timestamp_format: str
) -> DataFrame:
    """JSON documents, one a line, whose dates and timestamps follow the given patterns.

    Declare times of day as ``timestamp_ntz``, so that they don't depend on a time zone. A document that
    doesn't fit, such as a date in another form, fails the job: a pattern that is wrong for the sender
    could otherwise empty a column or swap days and months unseen.
    """
    reader = spark.read.schema(schema).options(
        mode="FAILFAST", dateFormat=date_format, timestampFormat=timestamp_format, timestampNTZFormat=timestamp_format
    )
    return reader.json(path)


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Write a description of a schema to a folder of its own; what was there is replaced."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def saved_schema(spark: SparkSession, path: str) -> StructType:
    """The schema that a description was saved of."""
    return StructType.fromJson(json.loads(spark.read.text(path, wholetext=True).first()["value"]))
