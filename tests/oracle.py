"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from chainstar.jobs import cleaning, star

RAW_TABLES = ("products", "suppliers", "purchase_orders", "inventory_status", "delivery_incidents")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def star_duck(spark, root: str) -> duckdb.DuckDBPyConnection:
    """The raw tables and those of the star, as the library builds them."""
    con = duck(root)
    for module, names in (
            (cleaning, ("clean_products", "clean_suppliers", "clean_purchase_orders", "clean_inventory_status",
                        "dedup_delivery_incidents")),
            (star, ("typed_purchase_orders", "dim_products", "dim_suppliers", "dim_date", "fact_supply_chain"))):
        for name in names:
            con.register(f"{name}_rows", getattr(module, name)(spark, root).toArrow())
            con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(spark_df):
    return [tuple(_norm(v) for v in r) for r in spark_df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, columns: bool = True):
    """Multiset equality of rows (doubles to 9 places, decimals by value)."""
    got = sorted(rows_of(spark_df), key=_key)
    rel = con.sql(sql)
    if columns:
        assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    want = sorted(duck_rows(con, sql), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
