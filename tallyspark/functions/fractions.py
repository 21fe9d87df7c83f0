"""Fractions stored as ``array<bigint>`` [numerator, denominator].

A fraction is valid when the array is non-null, has exactly two elements and neither is null.
Validity, the quotient and sign handling are Column expressions; the greatest common divisor,
which Spark has no function for, is an Arrow-batched pandas UDF over whole column batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

VALIDITY_CLASSES = ("null", "wrong_length", "null_element", "zero_denominator", "negative_denominator", "ok")


def _arr(frac: Column | str) -> Column:
    return F.col(frac) if isinstance(frac, str) else frac


def numerator(frac: Column | str) -> Column:
    return F.get(_arr(frac), 0)


def denominator(frac: Column | str) -> Column:
    return F.get(_arr(frac), 1)


def is_well_formed(frac: Column | str) -> Column:
    """Non-null array of exactly two non-null elements."""
    a = _arr(frac)
    return F.coalesce(
        (F.size(a) == 2) & numerator(a).isNotNull() & denominator(a).isNotNull(), F.lit(False)
    )


def is_usable(frac: Column | str) -> Column:
    """Well formed with a non-zero denominator."""
    return is_well_formed(frac) & (F.coalesce(denominator(frac), F.lit(0)) != 0)


def validity_class(frac: Column | str) -> Column:
    """One of null, wrong_length, null_element, zero_denominator, negative_denominator, ok."""
    a = _arr(frac)
    return (
        F.when(a.isNull(), "null")
        .when(F.size(a) != 2, "wrong_length")
        .when(numerator(a).isNull() | denominator(a).isNull(), "null_element")
        .when(denominator(a) == 0, "zero_denominator")
        .when(denominator(a) < 0, "negative_denominator")
        .otherwise("ok")
    )


def gcd(a: Column, b: Column) -> Column:
    """Greatest common divisor of two non-null bigint columns, batch by batch (gcd(0, b) = |b|).

    The batch function is defined here, not at module level, so that it is shipped to the
    Python workers by value and they need not import this package.
    """

    def gcd_batches(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        import numpy as np  # loaded once per task, before the batch loop

        for x, y in batches:
            yield pd.Series(np.gcd(x.to_numpy(dtype="int64"), y.to_numpy(dtype="int64")))

    return pandas_udf(gcd_batches, "bigint")(a, b)


def to_double(frac: Column | str) -> Column:
    """n / d as a double; null when the fraction is not usable."""
    return F.when(is_usable(frac), numerator(frac).cast("double") / denominator(frac).cast("double"))


def reduced(frac: Column | str) -> tuple[Column, Column]:
    """(num, den) in lowest terms with den > 0; nulls when the fraction is not usable.

    Unusable rows reach the gcd as 0 / 1 so that the UDF always sees plain int64 batches.
    """
    ok = is_usable(frac)
    n = F.when(ok, numerator(frac)).otherwise(F.lit(0))
    d = F.when(ok, denominator(frac)).otherwise(F.lit(1))
    g = gcd(n, d)
    # Integer division keeps values beyond 2^53 exact; what 64 bits can't hold becomes null.
    top, bottom = F.call_function("div", n, g), F.call_function("div", d, g)
    positive = [F.when(bottom < 0, F.try_subtract(F.lit(0).cast("bigint"), x)).otherwise(x) for x in (top, bottom)]
    return F.when(ok, positive[0]), F.when(ok, positive[1])
