"""From raw documents to a mixed, tokenized training corpus.

``run`` applies the stages in order. Each works on all that the one before kept, written as Parquet
below the shared folder that the session names in ``spark.checkpoint.dir``, so that a lost executor
costs a stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, language, lines, mixing, simhash
from tallyspark.llm.queries import read_byte_vocabulary
from tallyspark.llm.texts import word_count
from tallyspark.sources.tables import load_table, new_work_dir


def _packed(docs: DataFrame, *needed: Column | str) -> DataFrame:
    """The columns that an operator needs beside the whole row, whose other names thus can't clash."""
    return docs.select(*needed, F.struct("*").alias("_own"))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear: those without letters or between languages go."""
    model = language.learn_languages(docs, "doc_id", "text", "lang")
    found = language.identify_language(_packed(docs, "text"), "text", model)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & ~F.col("ambiguous")).select("_own.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that an earlier document has, up to variable fields, out of the later ones."""
    shorter = lines.drop_repeated_lines(_packed(docs, "doc_id", "text"), "doc_id", "text")
    return shorter.select(F.col("_own").withField("text", F.col("text")).alias("_own")).select("_own.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group whose fingerprints differ in three bits or fewer, the first in order.

    Rows are numbered and stored first, so that repeated rows and rows without a doc_id can be told
    apart, also after a lost executor.
    """
    path = new_work_dir(spark, "numbered")
    _packed(docs, F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select("row", "_own.text"), "row", "text", shingle=3, radius=3)
    return rows.join(groups.where("row <> component_id"), "row", "left_anti").select("_own.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents until their sources have the wanted shares of the words."""
    sized = _packed(docs, "doc_id", "source", word_count(F.col("text")).alias("_words"))
    return mixing.mix(sized, "doc_id", "source", F.col("_words")).select("_own.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token ids of every text, checked by decoding them again."""
    return bpe.encode_and_check(docs, "text", read_byte_vocabulary())


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized corpus made from the table ``documents`` of a folder."""
    docs = load_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
