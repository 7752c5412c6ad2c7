"""Helpers for comparing DataFrame results with DuckDB results as multisets."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import pandas as pd

from souk.plans import (
    backlog, baskets, builds, business, complaints, conditions, dashboard, eda, estimates, explore, monthly_load, payments, perf, persons, places, quarantine,
    staging, staging_checks, star, star_checks, validation, views,
)
from souk.sources import raw
from souk.streaming import jobs as streams

RAW_NAMES = (
    "shop_orders", "order_items", "order_payments", "order_reviews", "shoppers", "products", "sellers",
    "geolocation", "category_translation",
)
MODULES = (staging, staging_checks, star, star_checks, conditions, views, business, eda, explore, validation, perf, estimates, builds,
           streams, raw, backlog, baskets, complaints, dashboard, monthly_load, payments, persons, places, quarantine)


def report_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (bool, int, float, decimal.Decimal)):
        return round(float(v), 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, name: str) -> None:
    assert list(spark_pdf.columns) == list(sql_pdf.columns), name
    a, b = rows(spark_pdf), rows(sql_pdf)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{name}: {len(a)} vs {len(b)} rows; only plan: {only_a}; only sql: {only_b}")
