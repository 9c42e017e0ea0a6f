"""Comparing a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb

TABLES = ("view_records", "like_records", "catalog_lines", "api_requests", "window_log", "window_batches")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _exact(row: tuple) -> tuple:
    """The row without its fractions."""
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(a: tuple, b: tuple) -> bool:
    return all(not isinstance(x, float) or isinstance(y, float) and math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-300)
               for x, y in zip(a, b))


def diff(spark_rows: list[tuple], sql_rows: list[tuple]) -> tuple[Counter, Counter]:
    """Rows of one side without a partner on the other.

    Partners agree in everything but the last digits of doubles, which depend on
    the order in which a sum was taken.
    """
    a, b = Counter(spark_rows), Counter(sql_rows)
    extra, missing = a - b, b - a
    waiting = defaultdict(list)
    for row in missing.elements():
        waiting[_exact(row)].append(row)
    for row in list(extra.elements()):
        partner = next((other for other in waiting[_exact(row)] if _close(row, other)), None)
        if partner is not None:
            waiting[_exact(row)].remove(partner)
            extra[row] -= 1
            missing[partner] -= 1
    return +extra, +missing
