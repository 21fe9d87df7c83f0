"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _plain(v):
    """The value with rows, lists and maps as tuples."""
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return tuple(_plain(x) for x in v) if isinstance(v, (list, tuple)) else v


def _rough(v) -> str:
    """Text to sort by: equal for numbers that agree in five digits, save at a rounding edge."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.4e}"
    return str(tuple(_rough(x) for x in v)) if isinstance(v, tuple) else str(v)


def same(a, b) -> bool:
    """Equal, fractional numbers up to a relative 1e-9."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)) and b is not True and b is not False:
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(tables_dir, sql)
    assert [n.lower() for n in s_names] == [n.lower() for n in d_names], (s_names, d_names)
    left, right = [_plain(r) for r in s_rows], [_plain(r) for r in d_rows]
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    if not ordered:
        # Fractions come last, so that rows with the same keys lie in the same place.
        fractional = {i for r in left + right for i, v in enumerate(r) if isinstance(v, float)}
        order = sorted(range(len(s_names)), key=lambda i: i in fractional)
        left, right = (sorted(rows, key=lambda r: [_rough(r[i]) for i in order]) for rows in (left, right))
    wrong = [(a, b) for a, b in zip(left, right, strict=True) if not same(a, b)]
    assert not wrong, f"{len(wrong)} of {len(left)} rows differ: {wrong[:5]}"
