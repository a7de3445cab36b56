"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in res.fetchall())


def spark_rows(df):
    return df.columns, Counter(tuple(norm(x) for x in r) for r in df.collect())


def assert_same(df, folder: str, sql: str):
    cols, expected = duck_rows(folder, sql)
    got_cols, got = spark_rows(df)
    assert got_cols == cols
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
