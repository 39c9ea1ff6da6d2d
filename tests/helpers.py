"""Comparison helpers: order-insensitive equality of Spark and DuckDB results."""

import datetime

import duckdb


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[str]:
    return sorted(repr(tuple(normalize(v) for v in r)) for r in records)


def duck_over(tables_dir: str, names=("order_feed", "order_item_feed")):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in names:
        con.execute(f"create view {name} as select * from read_parquet('{tables_dir}/{name}.parquet')")
    return con


def duck_over_frames(frames: dict):
    """DuckDB connection with each pandas DataFrame registered under its name."""
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con
