"""Text likelihood under a class-based bigram model with Brown's exchange clustering.

A text's log probability is that of its steps from word class to word class, and of each word within
its class. Word counts cover every training document and live in a table that grows with the corpus.
The most frequent words travel to the tasks with their counts; all others are looked up by a join.

Classes start from units: the most common words one by one, the others by their ending. Exchange
clustering moves units between classes as long as that makes the class bigrams more likely. Then
every word is counted beside the classes before it, and sweeps over these counts move each word to
the class that follows them best. A word that others follow still counts by the class of its unit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyspark.llm.texts import words_of
from tallyspark.sources.tables import ensure_scratch_dir, new_work_dir

#: Ends every text and starts the first step; no word can contain a line feed.
END = b"\n"
COMMON, ENDINGS = 384, 127
UNITS = COMMON + ENDINGS + 1
CLASSES = 48
#: Words whose counts every task holds, about 2 MB. Only the others take part in the join.
FREQUENT = 1 << 17
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 1 << 19
MOST_REMEMBERED = 1 << 19
#: Steps between words that a task gathers before it counts them.
STEPS_AT_ONCE = 1 << 20
#: How often all words are given to their best classes.
WORD_SWEEPS = 4


def word_key(word: bytes) -> int:
    h = xxh64_intdigest(word)
    return h - (1 << 64) if h >> 63 else h


def ending(word: bytes) -> int:
    return crc32(word[-3:]) % ENDINGS


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(word, n, ending) for every distinct word of the texts and for their ends."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(found: Counter) -> pd.DataFrame:
            return pd.DataFrame({"word": [word_key(w) for w in found], "n": list(found.values()), "ending": [ending(w) for w in found]})

        found: Counter = Counter()
        for batch in batches:
            for t in batch["text"]:
                found.update(words_of(t))
                found[END] += 1
                if len(found) > COUNTED_AT_ONCE:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    texts = docs.select(F.col(text).alias("text"))
    counted = texts.mapInPandas(count, "word long, n long, ending int")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending"))


def frequent_words(counts: DataFrame) -> DataFrame:
    """The words above the lowest count that no more than FREQUENT words reach.

    Counts are taken in steps of an eighth of a power of two, so finding the limit needs a few
    hundred numbers, not a sorted list from every task.
    """
    step = F.floor(F.log2("n") * 8)
    sizes = {row["step"]: row["count"] for row in counts.groupBy(step.alias("step")).count().collect()}
    above, least = 0, None
    for at in sorted(sizes, reverse=True):
        above += sizes[at]
        if above > FREQUENT:
            break
        least = at
    return counts.where(step >= least) if least is not None else counts.limit(0)


@dataclass
class Words:
    """Frequent words, sorted by key, with their counts, units and, once known, classes."""

    keys: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    classes: np.ndarray | None = None


class Places(dict):
    """Place of a word among the frequent ones, or -1 - ending; starts anew when full."""

    def __init__(self, words: Words):
        self.words = words
        self.by_key = {key: at for at, key in enumerate(words.keys.tolist())}

    def __missing__(self, word: bytes) -> int:
        at = self.by_key.get(word_key(word))
        if at is None:
            at = -1 - ending(word)
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[word] = at
        return at

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places and units of a text's words."""
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        units = COMMON - 1 - places
        units[places >= 0] = self.words.units[places[places >= 0]]
        return places, units


def count_steps(docs: DataFrame, text: str, words: Words) -> np.ndarray:
    """How often each unit follows each other one, over all texts; UNITS squared numbers at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, steps = Places(words), np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            found = [np.array([UNITS - 1])]
            for t in batch["text"]:
                found += [known.of(words_of(t))[1], found[0]]
            units = np.concatenate(found)
            steps += np.bincount(units[:-1] * UNITS + units[1:], minlength=len(steps))
        at = np.flatnonzero(steps)
        yield pd.DataFrame({"step": at, "n": steps[at]})

    texts = docs.select(F.col(text).alias("text"))
    total = texts.mapInPandas(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toPandas()
    steps = np.zeros(UNITS * UNITS)
    steps[total["step"].to_numpy(np.int64)] = total["n"].to_numpy(float)
    return steps.reshape(UNITS, UNITS)


def exchange_classes(steps: np.ndarray, classes: int = CLASSES, sweeps: int = 10) -> np.ndarray:
    """The class of each unit; the last unit, the end of texts, has the last class to itself."""
    gain = lambda x: x * np.log(np.maximum(x, 1))
    units = len(steps) - 1
    order = np.argsort(-(steps.sum(0) + steps.sum(1))[:units], kind="stable")
    own = np.full(units + 1, classes - 1)
    own[order] = np.arange(units) % (classes - 1)
    member = np.eye(classes)[own]
    table = member.T @ steps @ member
    for _ in range(sweeps):
        moved = False
        for u in order:
            here, alone = own[u], steps[u, u]
            member[u] = 0
            after, before = steps[u] @ member, steps[:, u] @ member
            table[here] -= after
            table[:, here] -= before
            table[here, here] -= alone
            rows, columns = table.sum(1), table.sum(0)
            right, down = gain(table + after) - gain(table), gain(table + before[:, None]) - gain(table)
            corner = np.diag(table)
            better = right.sum(1) - np.diag(right) + down.sum(0) - np.diag(down)
            better += gain(corner + after + before + alone) - gain(corner)
            better -= gain(rows + after.sum() + alone) - gain(rows) + gain(columns + before.sum() + alone) - gain(columns)
            best = int(np.argmax(better[:-1]))
            if better[best] <= better[here] + 1e-6:
                best = here
            moved |= best != here
            own[u] = best
            member[u, best] = 1
            table[best] += after
            table[:, best] += before
            table[best, best] += alone
        if not moved:
            break
    return own


def count_beside(docs: DataFrame, text: str, words: Words, classes: np.ndarray) -> DataFrame:
    """(word, ``beside``): how often each word follows each class, as numbers n * CLASSES + class."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(keys: list[np.ndarray], before: list[np.ndarray]) -> pd.DataFrame:
            found = pd.DataFrame({"word": np.concatenate(keys), "before": np.concatenate(before)})
            return found.groupby(["word", "before"], sort=False).size().reset_index(name="n")

        known, keys, before, held = Places(words), [], [], 0
        for batch in batches:
            for t in batch["text"]:
                own = words_of(t)
                places, units = known.of(own)
                found = np.full(len(own) + 1, word_key(END))
                found[:-1][places >= 0] = words.keys[places[places >= 0]]
                rare = np.flatnonzero(places < 0)
                found[rare] = [word_key(own[i]) for i in rare]
                keys.append(found)
                before.append(np.concatenate([classes[-1:], classes[units]]).astype(np.int32))
                held += len(found)
                if held > STEPS_AT_ONCE:
                    yield rows(keys, before)
                    keys, before, held = [], [], 0
        if keys:
            yield rows(keys, before)

    steps = docs.select(F.col(text).alias("text")).mapInPandas(count, "word long, before int, n long")
    return (
        steps.repartition("word").groupBy("word", "before").agg(F.sum("n").alias("n"))
        .groupBy("word").agg(F.collect_list(F.col("n") * CLASSES + F.col("before")).alias("beside"))
    )


def best_classes(starts: np.ndarray, before: np.ndarray, n: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class whose words follow the classes ``before`` most as each word does; the last is for ends.

    The counts of a word begin at its place in ``starts``; ``table`` counts class (column) after class.
    """
    likely = np.log((table[:, :-1] + 1e-3) / (table[:, :-1].sum(0) + 1e-3 * CLASSES))
    return np.add.reduceat(likely[before] * n[:, None], starts).argmax(1)


def assign_words(beside: DataFrame, table: np.ndarray) -> DataFrame:
    """(word, n, class, beside) with every word in its best class, and the end of texts in the last."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(1)
            packed = lists.flatten().to_numpy()
            starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
            n, before = packed // CLASSES, packed % CLASSES
            found = best_classes(starts, before, n, table)
            found[batch.column(0).to_numpy() == word_key(END)] = CLASSES - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.add.reduceat(n, starts)), pa.array(found.astype(np.int32)), lists],
                ["word", "n", "class", "beside"],
            )

    return beside.mapInArrow(assign, "word long, n long, class int, beside array<long>")


def class_table(assigned: DataFrame) -> np.ndarray:
    """How often words of each class (column) follow each class."""
    steps = assigned.select("class", F.explode("beside").alias("packed")).groupBy(
        "class", (F.col("packed") % CLASSES).alias("before")
    ).agg(F.sum(F.floor(F.col("packed") / CLASSES)).alias("n"))
    table = np.zeros((CLASSES, CLASSES))
    for row in steps.collect():  # CLASSES squared rows at most
        table[row["before"], row["class"]] = row["n"]
    return table


@dataclass
class ClassModel:
    counts: DataFrame  # word, n, class: all words of the training texts
    tokens: int
    distinct: int
    words: Words
    classes: np.ndarray  # by unit, for the word before and for words not met in training
    steps: np.ndarray  # log10 chance of a class (column) after another (row)
    room: np.ndarray  # log10 of words plus distinct words plus one, by class


def learn_class_model(docs: DataFrame, text: str) -> ClassModel:
    """Learn from all texts of ``docs``; null texts count as empty, and no texts give an even model."""
    ensure_scratch_dir(docs.sparkSession)
    counts = count_words(docs, text).checkpoint()
    top = frequent_words(counts).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    units = COMMON + top["ending"].to_numpy(np.int64)
    is_end = top["word"].to_numpy() == word_key(END)
    common = np.flatnonzero(~is_end)[:COMMON]
    n = top["n"].to_numpy(np.int64)
    units[common] = np.arange(len(common))
    units[is_end] = UNITS - 1
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    order = np.argsort(top["word"].to_numpy(np.int64))
    words = Words(top["word"].to_numpy(np.int64)[order], n[order], units[order])
    between = count_steps(docs, text, words)
    classes = exchange_classes(between)
    member = np.eye(CLASSES)[classes]
    table = member.T @ between @ member
    folder = new_work_dir(docs.sparkSession, "words")
    count_beside(docs, text, words, classes).write.parquet(f"{folder}/beside")
    beside = docs.sparkSession.read.parquet(f"{folder}/beside")
    for _ in range(WORD_SWEEPS - 1):
        table = class_table(assign_words(beside, table))
    assign_words(beside, table).write.parquet(f"{folder}/classes")
    assigned = docs.sparkSession.read.parquet(f"{folder}/classes")
    table = class_table(assigned)
    counts = assigned.select("word", "n", "class")
    own = frequent_words(counts).toPandas().sort_values("word")
    words.classes = own["class"].to_numpy(np.int64)
    sizes = np.zeros(CLASSES)  # words and distinct words by class
    for kind, total, kinds in counts.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[kind] = total + kinds
    overall = (table.sum(0) + 1) / (table.sum() + CLASSES)
    steps = np.log10((table + 5 * overall) / (table.sum(1, keepdims=True) + 5))
    room = np.log10(sizes + 1)
    return ClassModel(counts, int(totals[0]), int(totals[1]), words, classes, steps, room)


def score_texts(docs: DataFrame, text: str, model: ClassModel) -> DataFrame:
    """The documents without their text, with these columns, which replace input columns of their name:

    ``n_tokens`` words and one end, ``n_known`` of them met in training, ``train_tokens``,
    ``base_score`` (log10 probability by add-one word counts alone), ``score`` (log10 probability by
    the class model) and ``perplexity`` by the class model. Null texts count as empty.
    """
    ensure_scratch_dir(docs.sparkSession)
    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
    words, classes, steps, room = model.words, model.classes, model.steps, model.room
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(words))  # FREQUENT words at most

    follow = steps - np.where(np.arange(CLASSES) < CLASSES - 1, room, 0)  # an end is sure within its class

    @F.pandas_udf("tokens long, known long, seen double, path double, rare array<long>, steps array<int>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held = cloudpickle.loads(shared.value)
        places_of, logs, last = Places(held), np.log10(held.counts + 1.0), np.array([classes[-1]])
        for texts in batches:
            rows = []
            for t in texts:
                own = [*words_of(t), END]
                places, units = places_of.of(own)
                often = places[places >= 0]
                kinds = classes[units]
                kinds[-1] = classes[-1]
                before = np.concatenate([last, kinds[:-1]])
                kinds[:-1][places[:-1] >= 0] = held.classes[places[:-1][places[:-1] >= 0]]
                path = follow[before, kinds].sum()
                seen = logs[often].sum()
                others = np.flatnonzero(places < 0)
                rare = [word_key(own[i]) for i in others]
                end = logs[places[-1]] if places[-1] >= 0 else 0.0
                rows.append((len(own), len(often), seen, path - end, rare, before[others] * CLASSES + kinds[others]))
            yield pd.DataFrame(rows, columns=["tokens", "known", "seen", "path", "rare", "steps"])

    others = [c for c in docs.columns if c != text and c not in results]
    rows = (
        docs.select(F.struct(F.lit(0), *others).alias("_own"), read(F.col(text)).alias("_read"))
        .select("_own", "_read.*", F.monotonically_increasing_id().alias("_row"))
        .checkpoint()  # row numbers hold from here on
    )
    chance = F.lit(follow.ravel().tolist())
    own_step = F.col("step") - F.col("step") % CLASSES + F.col("class")  # the word's class, not its ending's
    found = (
        rows.select("_row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("steps").alias("step"))))
        .join(model.counts, "word")
        .groupBy("_row")
        .agg(
            F.sum(F.log10(F.col("n") + 1.0)).alias("rare_seen"),
            F.sum(chance[own_step] - chance[F.col("step")]).alias("rare_path"),
            F.count(F.lit(1)).alias("rare_known"),
        )
    )
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    base = seen - F.col("tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    score = seen + F.col("path") + F.coalesce("rare_path", F.lit(0.0))
    return rows.join(found, "_row", "left").select(
        *[F.col("_own")[c].alias(c) for c in others],
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("tokens")).alias("perplexity"),
    )
