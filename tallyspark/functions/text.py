"""Tokenizing of prose lines.

A line is split on single space characters (doubled spaces give empty pieces), each piece is
lower-cased and cut to its leading run of characters from an alphabet, and empty results are
dropped. A piece that starts with any other character -- a quote, a tab, a digit, an accented
letter -- keeps nothing, and ``well-known`` becomes ``well``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default alphabet: ASCII letters and the ASCII apostrophe.
WORD_ALPHABET = "a-z'"
# Letters only: the apostrophe ends a word.
LETTERS_ONLY = "a-z"


def split_pieces(line: Column | str) -> Column:
    """Array of the pieces of a line between single spaces, empty pieces included."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, " ", -1)


def clean_piece(piece: Column, alphabet: str = WORD_ALPHABET) -> Column:
    """Lower-case the piece and keep its leading run of ``alphabet`` characters."""
    return F.regexp_extract(F.lower(piece), f"^[{alphabet}]*", 0)
