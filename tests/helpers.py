"""Shared test helpers: DuckDB over the same input tables, and an exact,
order-insensitive comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["invoice_lines", "invoice_updates", "category_rules", "segment_codes"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, Decimal)):
        return ("num", float(v)) if isinstance(v, Decimal) and v != int(v) else ("num", int(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(r) for r in df.select(*cols).collect()]


def assert_same(df, sql: str, folder: str, drop=()):
    """The Spark result equals the DuckDB result: same columns in the same
    order and the same multiset of rows, values compared exactly."""
    scols, srows = spark_rows(df, drop)
    dcols, drows = duckdb_rows(sql, folder)
    dkeep = [i for i, c in enumerate(dcols) if c not in drop]
    dcols = [dcols[i] for i in dkeep]
    drows = [tuple(r[i] for i in dkeep) for r in drows]
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: {len(srows)} vs {len(drows)}"
    a, b = canonical(srows), canonical(drows)
    if a != b:
        diffs = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first differences: {diffs}")
