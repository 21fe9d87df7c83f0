"""Conversations formatted by a chat template, with marks on what a model learns to write.

Turns are dealt out in ranges of (conversation, turn) and sorted within them, and each is formatted by
itself. So a conversation of any length is spread over as many tasks as its turns fill. It comes out as
one row, or as several parts in order if it is very long or lies across two ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.templates import Controls, compile_template
from tallyspark.llm.texts import send_few_texts

#: Control strings and template of the production format.
TURN, SAYS, END = "<turn>", "<says>", "</turn>"
CONTROLS = Controls(TURN, SAYS, END)
TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role | escape }}" + SAYS
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    + "{% else %}{{ message.text | escape }}{% endif %}" + END + "\n{% endfor %}"
)

#: Characters after which a conversation goes on in another part.
PART_CHARS = 1_000_000
_START, _TURN, _STOP = 0, 1, 2
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _batched(rows: Iterable[dict], schema: pa.Schema, most: int = 200) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row.values() if isinstance(value, str))
        if len(held) == most or chars > 4 * PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _parts(rows: Iterator[dict], source: str, controls: Controls) -> Iterator[dict]:
    """Formatted parts of conversations from their sorted turns."""
    template = compile_template(source, controls)
    number = TaskContext.get().partitionId() << 32  # ranges follow each other, and so do their numbers
    part, pieces = None, []

    def close() -> dict:
        return part | {"formatted": "".join(pieces)}

    for row in rows:
        starts = row["phase"] == _START
        if part is None or starts or part["chars"] > PART_CHARS:
            if part is not None:
                yield close()
            number += 1
            pieces = []
            part = {"key": row["key"], "part": number, "starts": starts, "stops": False, "turns": 0, "chars": 0, "learned": []}
        if row["phase"] == _TURN:
            text, learned = template.format({"role": row["role"], "text": row["text"]})
            at = part["chars"]
            part["learned"] += [{"start": at + start, "stop": at + stop} for start, stop in learned]
            part["turns"] += 1
        else:
            text = template.before if starts else template.after
            part["stops"] = not starts
        pieces.append(text)
        part["chars"] += len(text)
    if part is not None:
        yield close()


def format_conversations(
    turns: DataFrame,
    key: str,
    turn: str,
    role: str,
    text: str,
    template: str = TEMPLATE,
    controls: Controls = CONTROLS,
) -> DataFrame:
    """(key, part, starts, stops, turns, chars, learned, formatted): each conversation by a template.

    A conversation is one row that both ``starts`` and ``stops``, or several whose ``part`` numbers give
    their order. ``learned`` holds the (start, stop) places in ``formatted`` of what a model learns.

    Turns go by ``turn``, null first, then by role and by a hash of the text. Null roles and texts
    are empty, repeated rows are turns of their own, and rows with a null key are one conversation.
    A turn is never cut, however long. An empty table gives no rows. Further columns are ignored.
    """
    send_few_texts(turns.sparkSession)
    own = turns.select(
        F.col(key).alias("key"), F.lit(_TURN).alias("phase"), F.col(turn).alias("turn"),
        F.col(role).alias("role"), F.xxhash64(text).alias("tie"), F.col(text).alias("text"),
    )
    ends = own.select("key").distinct().withColumn("phase", F.explode(F.array(F.lit(_START), F.lit(_STOP))))
    order = ["key", "phase", "turn", "role", "tie"]
    dealt = own.unionByName(ends, allowMissingColumns=True).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = dealt.schema["key"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([
            ("key", first.schema.field("key").type), ("part", pa.int64()), ("starts", pa.bool_()), ("stops", pa.bool_()),
            ("turns", pa.int64()), ("chars", pa.int64()), ("learned", _SPANS), ("formatted", pa.string()),
        ])
        rows = _rows(b for group in ([first], batches) for b in group)
        yield from _batched(_parts(rows, template, controls), schema)

    out = (
        f"key {kind}, part long, starts boolean, stops boolean, turns long, chars long, "
        "learned array<struct<start: long, stop: long>>, formatted string"
    )
    return dealt.mapInArrow(write, out).withColumnRenamed("key", key)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a production-format text."""
    found = CONTROLS.split(formatted)
    roles = [text for mark, text in found if mark == TURN]
    return list(zip(roles, [text for mark, text in found if mark == SAYS], strict=True))


def learned_text(formatted: str, learned: list[dict]) -> str:
    """All that a model learns of a text, as it was before formatting."""
    return "".join(CONTROLS.unescape(formatted[span["start"] : span["stop"]]) for span in learned)


def _digest_parts(rows: Iterator[dict]) -> Iterator[dict]:
    """Digests of whole conversations; of parts, the texts that the digest goes over."""
    for row in rows:
        said = "".join(f"{role}\n{text}\n" for role, text in read_turns(row["formatted"]))
        learned = learned_text(row["formatted"], row["learned"])
        whole = row["starts"] and row["stops"]
        yield {
            "key": row["key"], "part": row["part"], "whole": whole, "turns": row["turns"], "chars": row["chars"],
            "loss_chars": len(learned), "said": _sha256(said) if whole else said,
            "learned": _sha256(learned) if whole else learned,
        }


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _join_parts(rows: Iterator[dict]) -> Iterator[dict]:
    """One digest for each conversation from its parts in order, one part at a time."""
    found, said, learned = None, hashlib.sha256(), hashlib.sha256()

    def close() -> dict:
        return found | {"said": said.hexdigest(), "learned": learned.hexdigest()}

    for row in rows:
        if found is not None and (row["whole"] or row["key"] != found["key"]):
            yield close()
            found = None
        if row["whole"]:
            yield row
            continue
        if found is None:
            found, said, learned = row | {"turns": 0, "chars": 0, "loss_chars": 0}, hashlib.sha256(), hashlib.sha256()
        for count in ("turns", "chars", "loss_chars"):
            found[count] += row[count]
        said.update(row["said"].encode("utf-8"))
        learned.update(row["learned"].encode("utf-8"))
    if found is not None:
        yield close()


def conversation_digests(formatted: DataFrame, key: str) -> DataFrame:
    """(key, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from the output.

    Takes conversations in the production format. The first digest is over role, line feed, text and
    line feed of every turn, the second over all that a model learns. Only parts of conversations
    are moved with their texts; a digest over several has to read them one after the other.
    """
    kind = formatted.schema[key].dataType.simpleString()

    def mapped(step, rows: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = next(batches, None)
            if first is None:
                return
            counts = [(name, pa.int64()) for name in ("turns", "chars", "loss_chars")]
            schema = pa.schema([
                ("key", first.schema.field("key").type), ("part", pa.int64()), ("whole", pa.bool_()), *counts,
                ("said", pa.string()), ("learned", pa.string()),
            ])
            yield from _batched(step(_rows(b for group in ([first], batches) for b in group)), schema)

        out = f"key {kind}, part long, whole boolean, turns long, chars long, loss_chars long, said string, learned string"
        return rows.mapInArrow(run, out)

    parts = mapped(_digest_parts, formatted.withColumnRenamed(key, "key"))
    joined = mapped(_join_parts, parts.repartition("key").sortWithinPartitions("key", "part"))
    return joined.select(
        F.col("key").alias(key), F.col("turns").alias("n_turns"), F.col("said").alias("turns_sha256"), "loss_chars",
        F.col("learned").alias("loss_sha256"), F.col("chars").alias("formatted_chars"),
    )
