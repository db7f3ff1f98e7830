"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["capacity_extract", "workspace_extract", "item_extract", "usage_extract", "storage_extract",
          "billing_lines", "billing_responses", "meter_pages", "meter_overrides"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a statement over views named after the landing tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((0 if v is None else 2, str(v)))
    return tuple(out)


def row_differences(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9,
                    limit: int = 5) -> list:
    """Differences between two multisets of rows; floats compare with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    diffs = []
    for x, y in zip(a, b):
        for i, (vx, vy) in enumerate(zip(x, y)):
            if isinstance(vx, float) and isinstance(vy, (float, int)) and not isinstance(vy, bool):
                if not math.isclose(vx, float(vy), rel_tol=rel, abs_tol=abs_tol):
                    diffs.append((i, vx, vy, x))
            elif vx != vy:
                diffs.append((i, vx, vy, x))
        if len(diffs) >= limit:
            break
    return diffs


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
