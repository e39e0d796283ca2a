"""Run reference SQL in DuckDB over the same Parquet files and compare."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

SOURCE_VIEWS = ("shop_categories", "shop_customers", "shop_products", "shop_order_lines", "shop_dump_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_VIEWS:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(location: str, sql: str) -> list[tuple]:
    return [tuple(r) for r in duck(location).sql(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual, expected, ordered: bool = False) -> tuple[bool, str]:
    a, e = normalise(actual), normalise(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    if a == e:
        return True, ""
    extra = [r for r in a if r not in e][:5]
    missing = [r for r in e if r not in a][:5]
    return False, f"{len(a)} vs {len(e)} rows; unexpected {extra}; missing {missing}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


__all__ = ["Decimal", "data_dir", "duck", "duck_rows", "same_rows", "spark_rows"]
