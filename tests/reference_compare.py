"""Compare a Spark job's rows with its DuckDB reference SQL (shared by tests)."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ["ticket_feed", "status_updates", "interactions", "mail_messages", "portal_users", "agents",
              "signup_requests", "category_tree", "product_catalog", "sla_policies", "lexicon", "holidays", "ticket_patches", "locations"]


def duckdb_rows(sql: str, raw_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(raw_dir, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))


def compare(spark_df, sql: str, raw_dir: str) -> tuple[bool, str]:
    cols, ref = duckdb_rows(sql, raw_dir)
    got = spark_df.select(*cols).collect() if set(cols) <= set(spark_df.columns) else None
    if got is None:
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = normalised(got), normalised(ref)
    if same_rows(a, b):
        return True, f"{len(a)} rows"
    only_spark = [x for x, y in zip(a, b) if not _same(x, y)][:3]
    only_sql = [y for x, y in zip(a, b) if not _same(x, y)][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; spark-only {only_spark}; sql-only {only_sql}"
