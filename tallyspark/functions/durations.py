"""Parsing of ``HH:MM:SS...`` duration text into whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters 1-2, 4-5 and 7-8 must be ASCII digits; 3 and 6 may be any character and
# anything after the eighth is ignored.
_DURATION_SHAPE = r"(?s)^[0-9]{2}.[0-9]{2}.[0-9]{2}"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_valid(text: Column | str) -> Column:
    """True when the text has two-digit hours, minutes and seconds at characters 1-2, 4-5, 7-8."""
    t = _as_col(text)
    return F.coalesce(t.rlike(_DURATION_SHAPE), F.lit(False))


def duration_seconds(text: Column | str) -> Column:
    """3600 h + 60 m + s as an int, or null when the text is null or malformed.

    There is no range check: ``24:00:00`` gives 86400.
    """
    t = _as_col(text)
    h = F.substring(t, 1, 2).try_cast("int")
    m = F.substring(t, 4, 2).try_cast("int")
    s = F.substring(t, 7, 2).try_cast("int")
    return F.when(duration_valid(t), h * 3600 + m * 60 + s).cast("int")
