"""Words, hash draws and labelled samples shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words of a text with A-Z in lower case; other letters keep their case."""
    return text.encode("utf-8").lower().split() if text else []


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def crc_remainder(key: Column, modulus: int) -> Column:
    """CRC-32 of the key written as text, modulo ``modulus``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


def hash_draw(key: Column, seed: int) -> Column:
    """A repeatable draw from [0, 1) for each key."""
    return F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def send_few_texts(spark: SparkSession, most: int = 500) -> None:
    """Let Spark pass at most ``most`` rows at once to Python workers, from here on in this session.

    Spark's 10,000 rows are meant for numbers. As many whole texts take hundreds of megabytes, which
    workers keep after the task. A lower setting of the session stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= most:
        spark.conf.set(setting, most)


def slices(batches: Iterator[pd.Series], rows: int = 512) -> Iterator[pd.Series]:
    """The batches cut smaller, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def sent_if_small(table: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has few enough of them."""
    return F.broadcast(table) if table.count() <= most_rows else table


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    per_label: int,
    most_labels: int = 256,
    most_bytes: int = 200_000,
) -> pd.DataFrame:
    """Texts and labels to fit a classifier on, as a pandas frame with columns text and label.

    The sample is bounded whatever the input: about ``per_label`` rows (never over twice as many)
    of each of the ``most_labels`` most frequent labels, without texts over ``most_bytes``. Rows
    are drawn by a hash of their key, so reruns draw the same ones. Rows with a null label or an
    empty text are no examples, and equal texts with equal labels count once.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where(
        F.col("label").isNotNull() & F.col("key").isNotNull()
    )
    sizes = known.groupBy("label").count().orderBy(F.desc("count"), "label").limit(most_labels).collect()
    if not sizes:
        return pd.DataFrame({"text": [], "label": []})
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("label") == row["label"], min(1.0, per_label / row["count"])).otherwise(share)
    drawn = known.where(hash_draw(F.col("key"), 17) < share).limit(2 * per_label * len(sizes))
    found = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .where(F.octet_length("text").between(1, most_bytes))
        .join(F.broadcast(drawn), "key")  # at most 2 * per_label * most_labels keys
        .select("text", "label")
        .toPandas()
    )
    return found.drop_duplicates().sort_values(["label", "text"], ignore_index=True)
