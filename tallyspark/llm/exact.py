"""Exact duplicates by progressive refinement: length, then a hash of the start, then of it all.

Only texts that share their length and the hash of their start with another text are read whole.
All columns but the text travel in narrow rows, and every group is counted before it is shuffled,
so a text that makes up a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.texts import sent_if_small
from tallyspark.sources.tables import ensure_scratch_dir

START_CHARS = 256


def exact_duplicates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The documents without their text, with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest key stays; null counts as empty text. Rows that repeat
    a key and its text are all kept or all dropped. A group without any key keeps all its rows.
    Input columns with the names of the results are replaced.
    """
    ensure_scratch_dir(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text, "keep_id", "group_size", "kept")]
    content = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        F.struct(*others).alias("row"),
        content.alias("content"),
        F.octet_length(content).alias("bytes"),
        F.xxhash64(F.substring(content, 1, START_CHARS)).alias("start"),
    )
    lengths = sent_if_small(sized.groupBy("bytes").count().where("count > 1").select("bytes").checkpoint())
    starts = (
        sized.select("bytes", "start")
        .join(lengths, "bytes", "left_semi")
        .groupBy("bytes", "start")
        .count()
        .where("count > 1")
        .select("bytes", "start", F.lit(True).alias("shared"))
        .checkpoint()  # joined as a table of its own, so that large groups can be split
    )
    hashed = (
        sized.join(starts, ["bytes", "start"], "left")
        .select("row", F.when(F.col("shared"), F.sha2("content", 256)).alias("digest"))
        .checkpoint()
    )
    single = hashed.where("digest is null").select(
        "row.*", F.col(f"row.{key}").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    groups = (
        hashed.where("digest is not null")
        .groupBy("digest")
        .agg(F.max(f"row.{key}").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .checkpoint()
    )
    grouped = hashed.join(groups, "digest").select("row.*", "keep_id", "group_size")
    return single.unionByName(grouped).withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))
