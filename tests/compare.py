"""Row-multiset comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "click_log",
    "topic_messages",
    "start_offsets",
    "product_catalog",
    "referrer_catalog",
    "served_batch_counts",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, data_dir: str, sql: str, ordered: bool = False) -> list[str]:
    """Problems found (empty when the results agree)."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(data_dir, sql)
    problems = []
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        problems.append(f"columns differ: {s_names} vs {d_names}")
    s_norm = [tuple(_norm(x) for x in r) for r in s_rows]
    d_norm = [tuple(_norm(x) for x in r) for r in d_rows]
    if ordered:
        if s_norm != d_norm:
            problems.append("ordered rows differ")
    else:
        s_c, d_c = Counter(s_norm), Counter(d_norm)
        if s_c != d_c:
            only_s = list((s_c - d_c).elements())[:5]
            only_d = list((d_c - s_c).elements())[:5]
            problems.append(
                f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; only spark {only_s}; only duckdb {only_d}"
            )
    return problems
