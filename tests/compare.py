"""Comparison helpers: rows of a Spark DataFrame against rows of a SQL statement.

Rows are compared as multisets. Decimals compare by value, timestamps as UTC instants and
doubles to a relative tolerance; columns named in ``loose`` may differ by one unit in
their last decimal place (used for averages whose rounding is free).
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from starmart.sources.schemas import SOURCE_NAMES


class SqlTables:
    """A DuckDB connection with the raw tables of one folder registered as views."""

    def __init__(self, folder: str, names: tuple[str, ...] = SOURCE_NAMES):
        self.folder = folder
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for name in names:
            self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")

    def rows(self, sql: str) -> tuple[list[str], list[tuple]]:
        cur = self.con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, sql_tables: SqlTables, sql: str, loose: tuple[str, ...] = ()) -> int:
    """Assert that ``df`` and ``sql`` return the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_tables.rows(sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    loose_idx = [i for i, c in enumerate(s_cols) if c in loose]

    def key(row):
        return tuple(None if i in loose_idx else _norm(v) for i, v in enumerate(row))

    s_count = Counter(key(r) for r in s_rows)
    d_count = Counter(key(r) for r in d_rows)
    only_s = s_count - d_count
    only_d = d_count - s_count
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} rows only in SQL, e.g. {list(only_d)[:3]}"
    )
    if loose_idx:
        _assert_loose(s_rows, d_rows, loose_idx)
    return len(s_rows)


def _assert_loose(s_rows, d_rows, loose_idx):
    def strict(row):
        return tuple(_norm(v) for i, v in enumerate(row) if i not in loose_idx)

    by_key: dict[tuple, list] = {}
    for r in d_rows:
        by_key.setdefault(strict(r), []).append(r)
    for r in s_rows:
        candidates = by_key[strict(r)]
        expected = candidates[0]
        for i in loose_idx:
            a, b = r[i], expected[i]
            if a is None or b is None:
                assert a is None and b is None, f"column {i}: {a} vs {b}"
            else:
                assert abs(Decimal(str(a)) - Decimal(str(b))) <= Decimal("0.000001"), f"column {i}: {a} vs {b}"
