"""Compare a Spark DataFrame with rows from DuckDB as multisets, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "farm_produce",
    "master_item_list",
    "farmer_list",
    "share_list",
    "share_rotation",
    "weekly_share_lists",
    "share_numbers",
    "sales_only",
    "offer_sheet_export",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def differences(spark_rows, duck_rows, columns, limit: int = 5) -> list[str]:
    """Human-readable differences between two row lists (order ignored); empty when they match."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            out.append(f"spark {dict(zip(columns, ra))}\n   sql {dict(zip(columns, rb))}")
            if len(out) >= limit:
                break
    return out


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and the result of ``sql``, matched by column name."""
    rel = con.sql(sql)
    names = list(rel.columns)
    if sorted(names) != sorted(df.columns):
        return [f"columns differ: spark {df.columns} sql {names}"]
    duck_rows = rel.fetchall()
    spark_rows = [tuple(r[c] for c in names) for r in df.select(*names).collect()]
    return differences(spark_rows, duck_rows, names)
