"""Word frequency jobs over prose lines (one row per line, text in ``value``).

Tokenizing is a projection, an ``explode`` and a filter inside one code-generated stage; all
counting goes through grouped aggregates with map-side partial aggregation, so a very common
word does not gather its occurrences into one task before they are summed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import WORD_ALPHABET, clean_piece, split_pieces

# Words removed by the filtered word count.
STOP_WORDS: tuple[str, ...] = ("is", "not", "the", "if")
# Initials counted as vowels; the other letters a-z are consonants.
VOWELS: tuple[str, ...] = ("a", "e", "i", "o", "u")


def line_tokens(lines: DataFrame, column: str = "value", alphabet: str = WORD_ALPHABET,
                keep: Iterable[str] = ("line_id", "book_id")) -> DataFrame:
    """One row per kept word: the ``keep`` columns, ``position`` (piece number from 1) and word."""
    keep = list(keep)
    pieces = lines.select(*keep, F.posexplode(split_pieces(column)).alias("pos", "piece"))
    return pieces.select(
        *keep,
        (F.col("pos") + 1).alias("position"),
        clean_piece(F.col("piece"), alphabet).alias("word"),
    ).where(F.col("word") != "")


def tokens(lines: DataFrame, column: str = "value", alphabet: str = WORD_ALPHABET,
           keep: Iterable[str] = ()) -> DataFrame:
    """One row per word occurrence (column ``word``), with the ``keep`` columns."""
    keep = list(keep)
    pieces = lines.select(*keep, F.explode(split_pieces(column)).alias("piece"))
    return pieces.select(*keep, clean_piece(F.col("piece"), alphabet).alias("word")).where(
        F.col("word") != ""
    )


def word_frequency(words: DataFrame) -> DataFrame:
    """word and count (bigint) of each distinct word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties by word in code-point order (a top-k)."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)


def words_seen_once(counts: DataFrame) -> DataFrame:
    """Words whose count is exactly one."""
    return counts.where(F.col("count") == 1)


def filter_words(words: DataFrame, stop_words: Iterable[str] = STOP_WORDS, min_length: int = 4) -> DataFrame:
    """Drop listed words and words shorter than ``min_length`` characters."""
    return words.where(~F.col("word").isin(list(stop_words)) & (F.length("word") >= min_length))


def initial_counts(words: DataFrame) -> DataFrame:
    """Occurrences per initial (first character of the word)."""
    return words.groupBy(F.substring("word", 1, 1).alias("initial")).agg(
        F.count(F.lit(1)).alias("count")
    )


def top_initials(words: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most common initials, ties by initial."""
    return initial_counts(words).orderBy(F.col("count").desc(), F.col("initial").asc()).limit(n)


def initials_by_class(words: DataFrame, vowels: Iterable[str] = VOWELS) -> DataFrame:
    """Occurrences per initial within vowels and consonants, plus a '*' total row per class.

    Initials outside a-z (the apostrophe) belong to neither class. Both total rows are always
    present, with 0 for a class without words.
    """
    vowels = list(vowels)
    per_initial = (
        initial_counts(words)
        .where(F.col("initial").rlike("^[a-z]$"))
        .withColumn(
            "letter_class", F.when(F.col("initial").isin(vowels), "vowel").otherwise("consonant")
        )
    )
    classes = words.sparkSession.createDataFrame([("vowel",), ("consonant",)], "letter_class string")
    totals = classes.join(
        per_initial.groupBy("letter_class").agg(F.sum("count").alias("count")), "letter_class", "left"
    ).select("letter_class", F.lit("*").alias("initial"), F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    return per_initial.select("letter_class", "initial", "count").unionByName(totals)


def words_per_book(words: DataFrame) -> DataFrame:
    """Per (book_id, word): count in the book and its share of the word's total count.

    The word totals are a second aggregate of the per-book counts joined back on the word. A
    window partitioned by word would put every book's row for a very common word into one
    task; the join leaves adaptive execution free to split such a skewed partition.
    """
    per_book = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("count"))
    totals = per_book.groupBy("word").agg(F.sum("count").alias("total"))
    return per_book.join(totals, "word").select(
        "book_id", "word", "count", (F.col("count") / F.col("total")).cast("double").alias("book_share")
    )


def distinct_words(words: DataFrame, key: str = "book_id") -> DataFrame:
    """Vocabulary size per ``key``: distinct words, counted exactly in two aggregates.

    (key, word) pairs are de-duplicated with map-side partial aggregation and then counted, so
    a large book spreads over many tasks; the count is exact, which a sketch cannot promise for
    small books.
    """
    return words.select(key, "word").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("distinct_words"))


def book_line_profile(lines: DataFrame) -> DataFrame:
    """Per book: lines, blank lines (spaces and tabs only), characters, longest line, line range."""
    length = F.char_length("value")
    return lines.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").rlike("^[ \t]*$")).alias("blank_lines"),
        F.sum(length).cast("long").alias("chars"),
        F.max(length).cast("int").alias("max_line_chars"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def top_word_pairs(lines: DataFrame, n: int = 10) -> DataFrame:
    """Per book, the ``n`` most frequent pairs of adjacent kept words within a line.

    Adjacent means consecutive among a line's kept words (empty pieces between them do not
    break a pair). Pairs are made inside each line's own array, so only they are shuffled; the
    per-book limit is a row number filtered to ``n``, which Spark also applies to each map
    partition before the shuffle.
    """
    kept = F.filter(F.transform(split_pieces("value"), lambda p: clean_piece(p)), lambda w: w != "")
    words = lines.select("book_id", kept.alias("words"))
    following = F.slice("words", F.lit(2), F.size("words"))
    beside = F.zip_with("words", following, lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    pairs = words.where(F.size("words") > 1).select("book_id", F.inline(beside))
    counts = pairs.where(F.col("second").isNotNull()).groupBy("book_id", "first", "second").agg(
        F.count(F.lit(1)).alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("book_id").orderBy(F.col("count").desc(), F.col("first"), F.col("second"))
    )
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "book_id", F.col("rank").cast("int").alias("rank"), "first", "second", "count"
    )


def distinctive_words(words: DataFrame, n: int = 10) -> DataFrame:
    """Per book, the ``n`` words with the highest count x ln(books / books with the word).

    Scores are rounded to six decimals, ties go by the word, and words of every book are left out.
    Counts per book are made once; the number of books that hold a word is counted from them and
    joined back, so a very common word is one row a book, however often it occurs.
    """
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("count"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    number = words.select(F.count_distinct("book_id").alias("n"))
    scored = counts.join(holding, "word").withColumn(
        "score", F.round(F.col("count") * F.ln(number.scalar() / F.col("books")), 6)
    )
    best = F.row_number().over(Window.partitionBy("book_id").orderBy(F.desc("score"), "word"))
    return scored.where(F.col("books") < number.scalar()).withColumn("rank", best).where(F.col("rank") <= n).select(
        "book_id", F.col("rank").cast("int").alias("rank"), "word", "count", "books", "score"
    )
