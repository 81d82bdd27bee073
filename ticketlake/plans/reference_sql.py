"""Reference SQL (DuckDB dialect) stating what each query returns.

``ticket_chain.sql`` derives the ticket-grain tables from the raw tables as
CTEs; each ``<query>.sql`` beside it is the final SELECT of one query. The
SQL is an independent statement of the rules, used to test the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
CHAIN = "ticket_chain"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql") and n[:-4] != CHAIN)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for one query over the raw tables as views."""
    chain = "\n".join(line for line in _read(CHAIN).splitlines() if not line.startswith("--"))
    return "WITH RECURSIVE " + chain.strip() + "\n" + _read(name)
