"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, folder: str, sql: str, columns: list[str] | None = None) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows and columns."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    if columns is not None:
        assert got_cols == columns
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
            f"unexpected {extra}; missing {missing}"
        )
