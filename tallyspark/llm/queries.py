"""The corpus operators applied to the tables of a folder, with production settings.

Every query takes the session and a folder of Parquet tables and reads the whole of its table. Those
that learn from labels leave out the rows that a CRC-32 of the key holds back, and mark them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    bpe,
    chat,
    class_model,
    exact,
    language,
    lines,
    mixing,
    negatives,
    quality,
    search,
    simhash,
    toxicity,
    vectors,
)
from tallyspark.llm.texts import crc_remainder, word_count
from tallyspark.sources.tables import load_table

#: The folder of the tokenizer files is named by this environment variable unless it is passed.
TOKENIZER_VARIABLE = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def _documents(spark: SparkSession, tables_dir: str, modulus: int = 0, held: int = -1) -> DataFrame:
    docs = load_table(spark, tables_dir, "documents")
    return docs.withColumn("held_out", crc_remainder(F.col("doc_id"), modulus) == held) if modulus else docs


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of every document to be of good quality, learned from two thirds of the labels."""
    docs = _documents(spark, tables_dir, 3, 1)
    labels = load_table(spark, tables_dir, "labels").where(crc_remainder(F.col("doc_id"), 3) != 1)
    model = quality.learn_quality(docs, labels, "doc_id", "text", "quality")
    scored = quality.score_quality(docs.select("doc_id", "held_out", "text"), "text", model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that gives its sources 5, 2 and 1 parts in turn."""
    sized = _documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    counted = mixing.with_copies(sized, "doc_id", "source", F.col("size"))
    return counted.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = _documents(spark, tables_dir, 4, 2)
    model = language.learn_languages(docs.where("not held_out"), "doc_id", "text", "lang")
    found = language.identify_language(docs.select("doc_id", "held_out", "text"), "text", model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of every document to be toxic, with the offending spans."""
    docs = _documents(spark, tables_dir, 3, 1)
    labels = load_table(spark, tables_dir, "labels").where(crc_remainder(F.col("doc_id"), 3) != 1)
    model = toxicity.learn_toxicity(docs, labels, "doc_id", "text", "toxic")
    found = toxicity.tag_toxicity(docs.select("doc_id", "held_out", "text"), "text", model)
    return found.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_spans"
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which of them stays."""
    docs = _documents(spark, tables_dir).select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )
    found = exact.exact_duplicates(docs, "doc_id", "text")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def read_byte_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """The byte-level vocabulary in a folder of tokenizer files."""
    return bpe.read_vocabulary(os.path.join(tokenizer_dir or os.environ[TOKENIZER_VARIABLE], RANKS_FILE))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    vocabulary = read_byte_vocabulary(tokenizer_dir)
    encoded = bpe.encode(_documents(spark, tables_dir).select("doc_id", "text"), "text", vocabulary)
    decoded = bpe.decode(encoded.select("doc_id", "n_tokens", "token_ids"), "token_ids", vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template an earlier document has."""
    found = lines.drop_repeated_lines(_documents(spark, tables_dir).select("doc_id", "text"), "doc_id", "text")
    return found.select("doc_id", "dropped_lines", "text")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies: documents linked by fingerprints that differ in three bits or fewer."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), "doc_id", "text", shingle=3, radius=3)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by word counts and by the class model of six sevenths of them."""
    docs = _documents(spark, tables_dir, 7, 2)
    model = class_model.learn_class_model(docs.where("not held_out"), "text")
    scored = class_model.score_texts(docs.select("doc_id", "held_out", "text"), "text", model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, and how many links each has."""
    return vectors.near_vectors(load_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", least=0.9)


def labelled_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector, for each of its five nearest of the same label."""
    return negatives.hard_negatives(vectors, "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that rank highest for the text of each benchmark item."""
    items = load_table(spark, tables_dir, "benchmark")
    return search.ranked_search(_documents(spark, tables_dir), "doc_id", "text", items, "item_id", "text", n=20)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Number of turns and digests of every conversation, read back from its formatted text."""
    formatted = chat.format_conversations(conversations, "conv_id", "turn", "role", "text")
    return chat.conversation_digests(formatted, "conv_id")
