"""Row comparison helpers for the tests: DuckDB views over a table folder and bag or sequence equality."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("orders_table", "legacy_users", "card_details", "store_details", "products", "date_times")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``source_dir`` as views under their own names."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False, places: int = 6) -> None:
    """Rows equal as bags (or sequences when ``ordered``), floats compared at ``places`` decimals."""
    a, b = normalized(spark_rows, places), normalized(sql_rows, places)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i}: {x} != {y}"
