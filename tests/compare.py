"""Helpers to compare a Spark result with DuckDB rows as multisets."""

from __future__ import annotations

import datetime
import math

import duckdb


def duck_rows(base_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows_, limit: int = 5) -> None:
    a, b = normalise(spark_rows), normalise(duck_rows_)
    if a == b:
        return
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    raise AssertionError(f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; "
                         f"only in duckdb: {only_b}")
