"""Comparing query results as multisets of rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["plug_messages", "gateway_events", "plug_rooms", "plug_devices", "registry_requests",
          "state_log_lines", "training_rows"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (list, tuple)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    if hasattr(value, "__float__") and not isinstance(value, (int, float, bool, str)):
        return float(value)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(_cell(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str]) -> None:
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    left, right = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _same(x, y), f"row {i} column {c}: {x!r} != {y!r}\n  {a}\n  {b}"


def compare_with_sql(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert that a Spark result and a DuckDB statement give the same rows."""
    columns = spark_df.columns
    actual = rows_of(spark_df.collect())
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in columns], (rel.columns, columns)
    expected = rows_of(rel.fetchall())
    assert_same_rows(actual, expected, columns)
    return len(actual)
