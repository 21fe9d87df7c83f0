"""JSON objects taken apart without changing the text of their values."""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = re.compile(r"[ \t\n\r]*")


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


# Numbers stay texts: of a member only its place matters.
_DECODER = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_no_json)


def _after_space(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def object_members(text: str | None) -> dict[str, str] | None:
    """Name and JSON text of each member of an object; None if the text isn't one complete object.

    The value texts are as written, with their spaces and digits. Of a repeated name the last counts.
    """
    found: dict[str, str] = {}
    try:
        at = _after_space(text, 0)
        if text[at] != "{":
            return None
        at = _after_space(text, at + 1)
        while text[at] != "}" or found:
            if text[at] != '"':
                return None
            name, at = scanstring(text, at + 1, True)
            at = _after_space(text, at)
            if text[at] != ":":
                return None
            start = _after_space(text, at + 1)
            _, end = _DECODER.scan_once(text, start)
            found[name] = text[start:end]
            at = _after_space(text, end)
            if text[at] == "}":
                break
            if text[at] != ",":
                return None
            at = _after_space(text, at + 1)
        return found if _after_space(text, at + 1) == len(text) else None
    except (TypeError, ValueError, StopIteration, IndexError, RecursionError):
        return None


def storable(text: str) -> str:
    """The text with half surrogate pairs, which UTF-8 cannot hold, as replacement characters."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if not text.isascii() else text


def plain_value(value: str) -> str | None:
    """The content of a JSON text, null for JSON's null, and the text of any other value."""
    if value == "null":
        return None
    return storable(scanstring(value, 1, True)[0]) if value.startswith('"') else value


def member_text(body: Column | str, name: str) -> Column:
    """Struct of ``is_object`` and ``text``, the JSON text of one member, null when absent."""

    def take(bodies: pd.Series) -> pd.DataFrame:
        members = [object_members(body) for body in bodies]
        return pd.DataFrame({
            "is_object": [found is not None for found in members],
            "text": pd.Series([(found or {}).get(name) for found in members], dtype=object),
        })

    return F.pandas_udf(take, "is_object boolean, text string")(body)


def members_or_text(body: Column | str) -> Column:
    """Array of (name, value) structs for the members of an object; see ``plain_value``.

    A text that isn't one complete object gives one struct of a null name and the whole text.
    """

    def take(bodies: pd.Series) -> pd.Series:
        def one(body: str | None) -> list[dict]:
            if body is None:
                return []
            found = object_members(body)
            if found is None:
                return [{"name": None, "value": body}]
            return [{"name": storable(name), "value": plain_value(value)} for name, value in found.items()]

        return pd.Series([one(body) for body in bodies], dtype=object)

    return F.pandas_udf(take, "array<struct<name: string, value: string>>")(body)
