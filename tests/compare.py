"""Helpers to compare a Spark result with a DuckDB result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ["patient", "patient_race", "visit", "visit_dx", "social_history", "charge_txn", "med_order",
              "med_order_link", "lab_order", "lab_component", "problem", "code_map"]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.12g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _pair_close(missing: Counter, extra: Counter) -> bool:
    """Rows left over after exact matching agree up to floating-point rounding."""
    left = sorted(missing.elements(), key=repr)
    right = sorted(extra.elements(), key=repr)
    if len(left) != len(right):
        return False
    remaining = list(right)
    for row in left:
        match = next((r for r in remaining if len(r) == len(row) and all(_close(a, b) for a, b in zip(row, r))), None)
        if match is None:
            return False
        remaining.remove(match)
    return True


def assert_same_rows(spark_df, sql: str, source_dir: str) -> None:
    cols, expected = duckdb_rows(sql, source_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(expected)
    missing = want - got
    extra = got - want
    if missing and _pair_close(missing, extra):
        return
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}")
