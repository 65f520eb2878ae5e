"""Compare a Spark result with DuckDB SQL over the same raw Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from screenlens.sources.schemas import RAW_TABLES


def data_dir(scale: str) -> str:
    """The folder of one scale (e.g. 'sf0.01' or 'odd') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in (*RAW_TABLES, "title_awards"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (list(df.columns), cols)
    a, b = normalize(got), normalize(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(expected)}; "
            f"only in duckdb {missing}; only in spark {extra}"
        )
