"""Byte-level BPE in two tiers, with packed token ids, and the way back to bytes.

Texts are split into pieces by a pattern. A piece that is a token of the vocabulary is found with
one look into a minimal perfect hash table; any other is merged from its bytes, always the pair of
lowest rank first, with a heap over a linked list of the parts. Token ids are packed as little-endian
unsigned 32-bit numbers, the form in which training data is mapped into memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pickle import loads
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyspark.llm.texts import send_few_texts, slices

#: Pieces: English contractions, letters, digits or symbols with the space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers, some 100 MB at most.
MOST_REMEMBERED = 1 << 19
#: Longer pieces are not remembered, so that the memory for pieces is bounded.
LONGEST_REMEMBERED = 64
#: Up to so many bytes, looking through all pairs for the lowest rank is faster than a heap.
SHORT = 64
NO_RANK = 1 << 32


class PerfectHash:
    """A minimal perfect hash over byte strings: n keys fill n slots, found without a probe.

    Keys fall into small buckets; each bucket, largest first, gets the first displacement that sends
    all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // 3)
        hashes = [xxh3_64_intdigest(k) for k in keys]
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, h in enumerate(hashes):
            members[h % self.buckets].append(i)
        self.shift = [0] * self.buckets
        self.slots: list[int] = [-1] * self.size
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            own, shift = members[bucket], 0
            while own:
                places = {self._place(hashes[i], shift) for i in own}
                if len(places) == len(own) and all(self.slots[p] < 0 for p in places):
                    for i in own:
                        self.slots[self._place(hashes[i], shift)] = i
                    break
                shift += 1
            self.shift[bucket] = shift
        self.keys = [keys[i] for i in self.slots]

    def _place(self, h: int, shift: int) -> int:
        return ((h >> 20) * (2 * shift + 1) + (h >> 40) * shift) % 0xFFFFFFFFFFC5 % self.size

    def slot(self, key: bytes) -> int:
        """The slot of a key, -1 for a string that is not a key."""
        if not self.size:
            return -1
        h = xxh3_64_intdigest(key)
        place = self._place(h, self.shift[h % self.buckets])
        return place if self.keys[place] == key else -1


def merged_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As ``merged``, in time that grows with the square of the length."""
    rank_of = ranks.get
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [rank_of(piece[i : i + 2], NO_RANK) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < NO_RANK:
        i = pairs.index(lowest)
        del pairs[i]
        parts[i] = part = parts[i] + parts.pop(i + 1)
        if i:
            pairs[i - 1] = rank_of(parts[i - 1] + part, NO_RANK)
        if i < len(pairs):
            pairs[i] = rank_of(part + parts[i + 1], NO_RANK)
    return [ranks[part] for part in parts]


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece, merging the pair of lowest rank first, the leftmost among equals."""
    end = len(piece)
    after, before = list(range(1, end + 2)), list(range(-1, end))
    rank_of = ranks.get
    pair = [rank_of(piece[i : i + 2]) for i in range(end - 1)] + [None, None]
    heap = [(rank, i) for i, rank in enumerate(pair) if rank is not None]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        if pair[i] != rank:
            continue  # one of the two parts has been merged since
        gone = after[i]
        pair[gone] = None
        middle = after[i] = after[gone]
        before[middle] = i
        pair[i] = rank = rank_of(piece[i : after[middle]]) if middle < end else None
        if rank is not None:
            heappush(heap, (rank, i))
        if i:
            left = before[i]
            pair[left] = rank = rank_of(piece[left:middle])
            if rank is not None:
                heappush(heap, (rank, left))
    ids, i = [], 0
    while i < end:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Vocabulary:
    """Tokens and their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.whole = PerfectHash(list(ranks))
        self.packed = [ranks[k].to_bytes(4, "little") for k in self.whole.keys]
        self.pieces = Pieces(self)

    def __reduce__(self):  # the pieces stay behind
        return _unpickled, (self.ranks, self.pattern, self.whole, self.packed)

    def encode_piece(self, piece: bytes) -> bytes:
        slot = self.whole.slot(piece)
        if slot >= 0:
            return self.packed[slot]
        ids = (merged_short if len(piece) <= SHORT else merged)(piece, self.ranks)
        return pack(f"<{len(ids)}I", *ids)

    def token_table(self) -> list[bytes]:
        table = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            table[rank] = token
        return table


def _unpickled(ranks, pattern, whole, packed) -> Vocabulary:
    made = Vocabulary.__new__(Vocabulary)
    made.ranks, made.pattern, made.whole, made.packed = ranks, pattern, whole, packed
    made.pieces = Pieces(made)
    return made


class Pieces(dict):
    """Packed ids of the pieces met so far; starts anew when full."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = self.vocabulary.encode_piece(piece.encode("utf-8"))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a local file of ranks: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)


def content_of(packed: bytes | None, table: list[bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(table.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def encode(docs: DataFrame, text: str, vocabulary: Vocabulary) -> DataFrame:
    """The documents with ``token_ids`` (packed) and ``n_tokens``; null texts have no tokens.

    Special tokens are ordinary text. Input columns with the names of the results are replaced.
    """
    return _encode(docs, text, vocabulary, check=False)


def encode_and_check(docs: DataFrame, text: str, vocabulary: Vocabulary) -> DataFrame:
    """As ``encode``, with ``round_trip``: whether the tokens decode to the very bytes of the text.

    The worker that encodes a text also decodes it, so no second set of workers is needed.
    """
    return _encode(docs, text, vocabulary, check=True)


def _encode(docs: DataFrame, text: str, vocabulary: Vocabulary, check: bool) -> DataFrame:
    send_few_texts(docs.sparkSession)
    # As large as the vocabulary file. A worker keeps its copy, and the pieces met, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast({"pickled": cloudpickle.dumps(vocabulary)})

    @F.pandas_udf("token_ids binary, round_trip boolean")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held = shared.value
        if "pickled" in held:
            held["vocabulary"] = loads(held.pop("pickled"))
        known = held["vocabulary"].pieces
        split = regex.compile(held["vocabulary"].pattern).findall
        table = held["vocabulary"].token_table() if check else []
        for texts in slices(batches):
            ids = [b"".join(map(known.__getitem__, split(t))) if t else b"" for t in texts]
            whole = [content_of(i, table) == (t or "").encode("utf-8") for i, t in zip(ids, texts, strict=True)] if check else None
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "round_trip": whole})

    results = ["token_ids", "n_tokens", *(["round_trip"] if check else [])]
    others = [c for c in docs.columns if c not in results]
    found = docs.withColumn("_tokens", tokens(F.col(text))).select(*others, "_tokens.*")
    return found.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).select(*others, *results)


def decode(encoded: DataFrame, token_ids: str, vocabulary: Vocabulary) -> DataFrame:
    """The rows with ``decoded``, the bytes that packed token ids stand for; null ids give none."""
    send_few_texts(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.token_table())

    @F.pandas_udf("binary")
    def content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in slices(batches):
            yield pd.Series([content_of(p, shared.value) for p in packed], dtype=object)

    return encoded.withColumn("decoded", content(F.col(token_ids)))
