"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LANDED_TABLES = ("admission_feed", "hl7_messages", "mask_policy", "mask_policy_next", "staffed_beds", "discharge_records")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect()]


def sql_rows(con, sql: str, drop=()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    return [names[i] for i in keep], [tuple(canon(r[i]) for i in keep) for r in cur.fetchall()]


def assert_same(df, con, sql: str, drop=()):
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = sql_rows(con, sql, drop)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    only_spark = list((s - d).elements())[:5]
    only_sql = list((d - s).elements())[:5]
    assert not only_spark and not only_sql, (
        f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_spark}; only in SQL: {only_sql}"
    )
    return len(s_rows)
