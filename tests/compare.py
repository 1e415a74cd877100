"""Run a DuckDB reference query over the raw tables and compare result bags."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

from tests.oracle_cases import RAW_TABLES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int | None):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if digits is not None else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def bag(rows, digits: int | None = None) -> collections.Counter:
    return collections.Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, sql_rows, digits: int | None = None) -> str:
    a, b = bag(spark_rows, digits), bag(sql_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
