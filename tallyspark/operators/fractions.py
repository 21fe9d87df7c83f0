"""Exact arithmetic on stored fractions."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyspark.functions import fractions as FR

_PARTIAL_SCHEMA = "batch_id bigint, fractions bigint, unusable bigint, num string, den string"


def reduce_fractions(fractions: DataFrame) -> DataFrame:
    """frac_id with num / den in lowest terms (sign on the numerator), null when unusable."""
    num, den = FR.reduced("frac")
    return fractions.select("frac_id", num.alias("num"), den.alias("den"))


def fractions_to_double(fractions: DataFrame) -> DataFrame:
    """frac_id with the fraction's value as a double, null when unusable."""
    return fractions.select("frac_id", FR.to_double("frac").alias("value"))


def validity_report(fractions: DataFrame) -> DataFrame:
    """Rows per validity class, for the classes that occur."""
    return fractions.groupBy(FR.validity_class("frac").alias("class")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _partial_sums_fn():
    """The per-partition summing function, built here so it reaches the workers by value."""

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Exact per-batch sums of one input partition, as decimal text of Python integers."""
        from fractions import Fraction

        acc: dict[int, list] = {}
        for pdf in batches:
            for batch_id, ok, n, d in zip(pdf["batch_id"], pdf["ok"], pdf["n"], pdf["d"]):
                entry = acc.setdefault(int(batch_id), [0, 0, Fraction(0)])
                entry[0] += 1
                if ok:
                    entry[2] += Fraction(int(n), int(d))
                else:
                    entry[1] += 1
        if acc:
            yield pd.DataFrame(
                {
                    "batch_id": list(acc.keys()),
                    "fractions": [v[0] for v in acc.values()],
                    "unusable": [v[1] for v in acc.values()],
                    "num": [str(v[2].numerator) for v in acc.values()],
                    "den": [str(v[2].denominator) for v in acc.values()],
                }
            )

    return partial_sums


def _combine_fn():
    """The batch-combining function, built here so it reaches the workers by value."""

    def combine_batch(nums: pd.Series, dens: pd.Series, unusable: pd.Series) -> pd.DataFrame:
        """Add the partial sums of each batch exactly; null for batches with an unusable fraction.

        Fails when a sum does not fit in 64-bit integers.
        """
        from fractions import Fraction

        lo, hi = -(2**63), 2**63 - 1
        out_n, out_d = [], []
        for ns, ds, bad in zip(nums, dens, unusable):
            if bad:
                out_n.append(None)
                out_d.append(None)
                continue
            total = sum((Fraction(int(a), int(b)) for a, b in zip(ns, ds)), Fraction(0))
            if not (lo <= total.numerator <= hi and total.denominator <= hi):
                raise ArithmeticError(f"fraction sum {total} does not fit in 64-bit integers")
            out_n.append(total.numerator)
            out_d.append(total.denominator)
        return pd.DataFrame({"num": pd.array(out_n, dtype="Int64"), "den": pd.array(out_d, dtype="Int64")})

    return combine_batch


def batch_sums(fractions: DataFrame) -> DataFrame:
    """Exact sum of each batch's fractions in lowest terms, null when any one is unusable.

    Each input partition first adds up its own rows per batch with Python integers
    (``mapInPandas``), so the shuffle carries at most one partial sum per batch and
    partition, however many rows a batch has. The partial sums of a batch are then added in
    one Arrow-batched UDF call.
    """
    prepared = fractions.select(
        "batch_id",
        FR.is_usable("frac").alias("ok"),
        F.when(FR.is_usable("frac"), FR.numerator("frac")).otherwise(F.lit(0)).alias("n"),
        F.when(FR.is_usable("frac"), FR.denominator("frac")).otherwise(F.lit(1)).alias("d"),
    )
    partial = prepared.mapInPandas(_partial_sums_fn(), _PARTIAL_SCHEMA)
    per_batch = partial.groupBy("batch_id").agg(
        F.sum("fractions").alias("fractions"),
        F.sum("unusable").alias("unusable"),
        F.collect_list("num").alias("nums"),
        F.collect_list("den").alias("dens"),
    )
    combine = pandas_udf(_combine_fn(), "struct<num:bigint, den:bigint>")
    return per_batch.withColumn("total", combine("nums", "dens", F.col("unusable") > 0)).select(
        "batch_id", "fractions", F.col("total.num").alias("num"), F.col("total.den").alias("den")
    )
