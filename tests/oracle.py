"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def assert_matches_sql(df, data_dir: str, sql: str) -> int:
    """Assert equal column names and equal rows (as a multiset); return the row count."""
    names, expected = duck_rows(data_dir, sql)
    assert df.columns == names, f"columns differ: {df.columns} != {names}"
    got = as_bag(df.collect())
    want = as_bag(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
    return sum(want.values())
