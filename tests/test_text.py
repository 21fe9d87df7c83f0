"""Tokenizing and word counts on invented lines with the awkward cases of real prose."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.functions.text import LETTERS_ONLY
from tallyspark.operators import text as T

LINES = [
    (1, 10, 1, "The  well-known (abc été don't’s 'quoted' The"),
    (2, 10, 2, ""),
    (3, 10, 3, "\tTabbed start, UPPER case; 42 apples"),
    (4, 11, 1, "   "),
    (5, 11, 2, "'Tis the end. Über the the"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "line_id long, book_id long, line_no int, value string")


def brute_tokens(alphabet=r"a-z'"):
    out = []
    for line_id, book_id, _, value in LINES:
        for pos, piece in enumerate(value.split(" "), start=1):
            word = re.match(rf"[{alphabet}]*", piece.lower()).group(0)
            if word:
                out.append((line_id, book_id, pos, word))
    return out


def test_line_tokens_match_rule(spark):
    got = sorted(tuple(r) for r in T.line_tokens(lines_df(spark)).collect())
    assert got == sorted(brute_tokens())
    words = [t[3] for t in got]
    assert "well" in words and "don't" in words and "'quoted'" in words
    assert "été" not in words and "(abc" not in words and "tabbed" not in words


def test_word_frequency_and_reports(spark):
    counts = T.word_frequency(T.tokens(lines_df(spark)))
    expected = Counter(t[3] for t in brute_tokens())
    assert {r["word"]: r["count"] for r in counts.collect()} == dict(expected)
    top = [tuple(r) for r in T.top_words(counts, 3).collect()]
    assert top == sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    once = {r["word"] for r in T.words_seen_once(counts).collect()}
    assert once == {w for w, c in expected.items() if c == 1}


def test_filtered_counts_use_letters_only(spark):
    words = T.filter_words(T.tokens(lines_df(spark), alphabet=LETTERS_ONLY))
    got = {r["word"]: r["count"] for r in T.word_frequency(words).collect()}
    expected = Counter(
        t[3] for t in brute_tokens("a-z") if t[3] not in ("is", "not", "the", "if") and len(t[3]) > 3
    )
    assert got == dict(expected)
    assert "don" not in got


def test_initials_by_class_has_both_totals(spark):
    only_consonants = spark.createDataFrame([(1, 1, 1, "'tis brr")], "line_id long, book_id long, line_no int, value string")
    got = sorted(tuple(r) for r in T.initials_by_class(T.tokens(only_consonants)).collect())
    assert got == [("consonant", "*", 1), ("consonant", "b", 1), ("vowel", "*", 0)]


def test_top_initials_counts_apostrophe(spark):
    got = {r["initial"]: r["count"] for r in T.top_initials(T.tokens(lines_df(spark)), 10).collect()}
    assert got["'"] == 2 and got["t"] == Counter(t[3][0] for t in brute_tokens())["t"]


def test_words_per_book_shares(spark):
    got = {(r["book_id"], r["word"]): (r["count"], r["book_share"])
           for r in T.words_per_book(T.tokens(lines_df(spark), keep=["book_id"])).collect()}
    assert got[(10, "the")] == (2, 0.4) and got[(11, "the")] == (3, 0.6)


def test_book_profile(spark):
    got = {r["book_id"]: tuple(r)[1:] for r in T.book_line_profile(lines_df(spark)).collect()}
    assert got[11] == (2, 1, 3 + len(LINES[4][3]), len(LINES[4][3]), 1, 2)
    assert got[10][1] == 1


def test_approx_distinct_is_close(spark):
    rows = [(i, i % 3, 1, " ".join(f"w{j}x" .replace("0", "a").replace("1", "b") for j in range(i, i + 5))) for i in range(400)]
    df = spark.createDataFrame(rows, "line_id long, book_id long, line_no int, value string")
    words = T.tokens(df, keep=["book_id"])
    exact = {r["book_id"]: r["n"] for r in words.groupBy("book_id").agg(F.countDistinct("word").alias("n")).collect()}
    approx = {r["book_id"]: r["distinct_words"] for r in T.distinct_words(words).collect()}
    for book, n in exact.items():
        assert abs(approx[book] - n) <= 0.05 * n


def test_top_word_pairs_skip_empty_pieces(spark):
    df = spark.createDataFrame([(1, 5, 1, "a  b (x a b"), (2, 5, 2, "a b"), (3, 6, 1, "solo")],
                               "line_id long, book_id long, line_no int, value string")
    got = [tuple(r) for r in T.top_word_pairs(df, 2).collect()]
    assert got == [(5, 1, "a", "b", 3), (5, 2, "b", "a", 1)]
