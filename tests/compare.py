"""Helpers to compare a job's DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from ratecard.schema import ALL_TABLES


def data_dir(scale: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(v):
    """A comparable form of one value: decimals by value, floats rounded."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return decimal.Decimal(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(cols: list[str], rows: list[tuple], order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(normal(r[i]) for i in idx) for r in rows)


def diff(df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when the job's rows equal the SQL rows as a multiset, else a report."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(folder, sql)
    if sorted(scols) != sorted(dcols):
        return f"columns differ: {scols} vs {dcols}"
    a, b = as_multiset(scols, srows, scols), as_multiset(dcols, drows, scols)
    if a == b:
        return None
    only_job = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return f"{sum((a - b).values())} rows only in job {only_job}; {sum((b - a).values())} only in SQL {only_sql}"
