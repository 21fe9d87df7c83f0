"""Queries over prose lines (``novel_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import LETTERS_ONLY
from tallyspark.operators import text as T
from tallyspark.sources.delimited import write_single_file
from tallyspark.sources.tables import load_table
from tallyspark.sources.text import read_lines


def _words(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return T.tokens(load_table(spark, tables_dir, "novel_lines"), **kw)


def word_count_report_job(spark: SparkSession, lines_path: str, output_path: str) -> DataFrame:
    """Count every word of the text files at ``lines_path``; write one CSV, most frequent first.

    Returns the counts read back from the written file.
    """
    counts = T.word_frequency(T.tokens(read_lines(spark, lines_path)))
    write_single_file(counts, output_path, order=[F.col("count").desc(), F.col("word").asc()])
    return spark.read.schema("word string, count bigint").option("header", "true").csv(output_path)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    return T.top_words(T.word_frequency(_words(spark, tables_dir)))


def rare_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that occur exactly once in the whole corpus."""
    return T.words_seen_once(T.word_frequency(_words(spark, tables_dir)))


def filtered_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of letter-only words without stop words and words of three letters or fewer."""
    return T.word_frequency(T.filter_words(_words(spark, tables_dir, alphabet=LETTERS_ONLY)))


def top_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most common initials, weighted by occurrences."""
    return T.top_initials(_words(spark, tables_dir))


def initials_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences by initial within vowels and consonants, with class totals."""
    return T.initials_by_class(_words(spark, tables_dir))


def words_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per book and each book's share of each word."""
    return T.words_per_book(_words(spark, tables_dir, keep=["book_id"]))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cleaned word with its line, book and piece position."""
    return T.line_tokens(load_table(spark, tables_dir, "novel_lines"))


def book_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: lines, blank lines, characters and the longest line."""
    return T.book_line_profile(load_table(spark, tables_dir, "novel_lines"))


def approx_distinct_words_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size of each book (counted exactly)."""
    return T.distinct_words(_words(spark, tables_dir, keep=["book_id"]))


def distinctive_words_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each book that are frequent there and in few other books."""
    return T.distinctive_words(_words(spark, tables_dir, keep=["book_id"]))


def top_word_pairs_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent adjacent word pairs of each book."""
    return T.top_word_pairs(load_table(spark, tables_dir, "novel_lines"))


# --- SQL statements of the same results, for DuckDB over the tables as views -------------

LINE_TOKENS_SQL = """
WITH pieces AS (
    SELECT line_id, book_id, generate_subscripts(p, 1) AS position, unnest(p) AS piece
    FROM (SELECT line_id, book_id, string_split(value, ' ') AS p FROM novel_lines)
)
SELECT line_id, book_id, CAST(position AS INTEGER) AS position, word
FROM (SELECT line_id, book_id, position, regexp_extract(lower(piece), '^[a-z'']*', 0) AS word FROM pieces)
WHERE word <> ''
"""

LETTER_TOKENS_SQL = """
SELECT word FROM (
    SELECT regexp_extract(lower(unnest(string_split(value, ' '))), '^[a-z]*', 0) AS word FROM novel_lines
) WHERE word <> ''
"""

WORD_COUNTS_SQL = f"SELECT word, CAST(COUNT(*) AS BIGINT) AS count FROM ({LINE_TOKENS_SQL}) GROUP BY word"

TOP_WORDS_SQL = WORD_COUNTS_SQL + " ORDER BY count DESC, word ASC LIMIT 20"

RARE_WORDS_SQL = f"SELECT * FROM ({WORD_COUNTS_SQL}) WHERE count = 1"

FILTERED_WORD_COUNTS_SQL = f"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS count FROM ({LETTER_TOKENS_SQL})
WHERE word NOT IN ('is', 'not', 'the', 'if') AND length(word) > 3 GROUP BY word
"""

TOP_INITIALS_SQL = f"""
SELECT substr(word, 1, 1) AS initial, CAST(COUNT(*) AS BIGINT) AS count FROM ({LINE_TOKENS_SQL})
GROUP BY 1 ORDER BY count DESC, initial ASC LIMIT 5
"""

INITIALS_BY_CLASS_SQL = f"""
WITH i AS (
    SELECT CASE WHEN substr(word, 1, 1) IN ('a', 'e', 'i', 'o', 'u') THEN 'vowel' ELSE 'consonant' END AS letter_class,
        substr(word, 1, 1) AS initial, COUNT(*) AS count
    FROM ({LINE_TOKENS_SQL}) WHERE substr(word, 1, 1) <> '''' GROUP BY 1, 2
)
SELECT letter_class, initial, CAST(count AS BIGINT) AS count FROM i
UNION ALL
SELECT c.letter_class, '*', CAST(COALESCE(SUM(i.count), 0) AS BIGINT)
FROM (VALUES ('vowel'), ('consonant')) c(letter_class) LEFT JOIN i ON i.letter_class = c.letter_class
GROUP BY c.letter_class
"""

WORDS_PER_BOOK_SQL = f"""
WITH b AS (SELECT book_id, word, COUNT(*) AS count FROM ({LINE_TOKENS_SQL}) GROUP BY 1, 2)
SELECT book_id, word, CAST(count AS BIGINT) AS count, count / SUM(count) OVER (PARTITION BY word) AS book_share FROM b
"""

BOOK_LINE_PROFILE_SQL = """
SELECT book_id, CAST(COUNT(*) AS BIGINT) AS lines,
    CAST(COUNT(*) FILTER (WHERE regexp_matches(value, '^[ \t]*$')) AS BIGINT) AS blank_lines,
    CAST(SUM(length(value)) AS BIGINT) AS chars, CAST(MAX(length(value)) AS INTEGER) AS max_line_chars,
    MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no
FROM novel_lines GROUP BY book_id
"""

DISTINCT_WORDS_PER_BOOK_SQL = f"""
SELECT book_id, CAST(COUNT(DISTINCT word) AS BIGINT) AS distinct_words FROM ({LINE_TOKENS_SQL}) GROUP BY book_id
"""

TOP_WORD_PAIRS_PER_BOOK_SQL = f"""
WITH t AS ({LINE_TOKENS_SQL}),
p AS (
    SELECT book_id, word AS first, LEAD(word) OVER (PARTITION BY line_id ORDER BY position) AS second FROM t
), c AS (
    SELECT book_id, first, second, COUNT(*) AS count FROM p WHERE second IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY book_id ORDER BY count DESC, first, second) AS rank FROM c
)
SELECT book_id, CAST(rank AS INTEGER) AS rank, first, second, CAST(count AS BIGINT) AS count FROM r WHERE rank <= 10
"""

DISTINCTIVE_WORDS_PER_BOOK_SQL = f"""
WITH b AS (SELECT book_id, word, COUNT(*) AS count FROM ({LINE_TOKENS_SQL}) GROUP BY 1, 2),
h AS (
    SELECT *, COUNT(*) OVER (PARTITION BY word) AS books, (SELECT COUNT(DISTINCT book_id) FROM b) AS n FROM b
),
s AS (SELECT *, round(count * ln(n / books), 6) AS score FROM h WHERE books < n)
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, count, books, score
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS rank FROM s) WHERE rank <= 10
"""
