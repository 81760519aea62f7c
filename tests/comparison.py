"""Order-insensitive comparison of a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "deal_stages",
    "deal_pipelines",
    "crm_deals",
    "crm_contacts",
    "crm_companies",
    "raw_deals",
    "raw_deal_updates",
    "property_catalog",
    "gl_lines",
    "gl_products",
    "gl_customers",
    "subsidiaries",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, t + ".parquet")
        if not os.path.exists(path):
            continue
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 5)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 5)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def diff(spark_df, con, sql: str) -> str | None:
    """None when both results hold the same columns and the same multiset of rows, else a message."""
    cols, expected = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = spark_rows(spark_df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:5]
    missing = list((b - a).elements())[:5]
    return f"rows differ: spark {len(got)} vs sql {len(expected)}; only spark {extra}; only sql {missing}"
