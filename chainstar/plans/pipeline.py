"""Whole-pipeline plans: build and store the star, refresh it, summarise it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainstar.functions.dates import date_from_text
from chainstar.functions.keys import surrogate_key
from chainstar.operators import audits
from chainstar.operators.dimensions import calendar, dim_date, dim_products, dim_suppliers
from chainstar.operators.fact import product_lookup, product_prices
from chainstar.plans import reports
from chainstar.plans.cleaning import (
    Cleaned,
    clean_inventory,
    clean_products,
    clean_suppliers,
    dedup,
)
from chainstar.plans.star import (
    FactInputs,
    Star,
    arrange_fact,
    fact_lines,
    fact_row_count,
    finish_fact,
    lines_from_sources,
    order_details,
    store_fact,
)
from chainstar.sources import layout
from chainstar.sources.raw import Sources
from chainstar.sources.schemas import RAW_SCHEMAS
from chainstar.sources.snapshots import snapshot
from chainstar.sources.storage import remove_own_dir, write_parquet

CLEAN_TABLES = ("clean_products", "clean_suppliers", "clean_purchase_orders",
                "clean_inventory_status")
STAR_TABLES = ("dim_products", "dim_suppliers", "dim_date", "fact_supply_chain")


def snapshot_tables(sources: Sources, snapshot_root: str) -> DataFrame:
    """Snapshot every raw table that has no snapshot yet under ``snapshot_root``.

    Returns, per table, its current rows and the rows of its snapshot."""
    out = None
    for name in RAW_SCHEMAS:
        src = sources.table(name)
        snap = snapshot(src, f"{snapshot_root}/{name}")
        row = src.agg(F.lit(name).alias("table_name"),
                      F.count(F.lit(1)).alias("source_rows")).withColumn(
            "snapshot_rows", snap.agg(F.count(F.lit(1))).scalar())
        out = row if out is None else out.unionByName(row)
    return out


@dataclass(frozen=True)
class StoredStar:
    root: str
    cleaned: Cleaned
    star: Star
    tables: dict


def build_star_schema(spark: SparkSession, sources: Sources, out_root: str) -> StoredStar:
    """Run the whole job and store every table under ``out_root``.

    Order: raw snapshots, the cleaned products, suppliers and stock, then the
    cleaned orders with everything that the fact needs of other tables. These
    are stored once as a working table, already in the fact's order; the cleaned
    orders and the fact are written from it without moving rows again, and it
    is removed. Then follow the dimensions and the audits. Raw inputs are only
    read. Orders and stock are stored by month and sorted by key.
    """
    snapshot_tables(sources, f"{out_root}/snapshots").collect()
    # Orders and stock are checked against the stored products and suppliers, so
    # these are deduplicated once.
    products = write_parquet(clean_products(sources.products), f"{out_root}/clean_products")
    suppliers = write_parquet(clean_suppliers(sources.suppliers), f"{out_root}/clean_suppliers")
    inventory = layout.write_layout(
        clean_inventory(sources.inventory_status, products), f"{out_root}/clean_inventory_status",
        sort=("product_id", "snapshot_date"), date_col=date_from_text("snapshot_date"),
    ).drop(layout.PERIOD)
    incidents = layout.write_sorted(dedup(sources, "delivery_incidents"),
                                    f"{out_root}/dedup_delivery_incidents", sort=("order_id",))
    details = order_details(dedup(sources, "purchase_orders"), FactInputs(
        product_lookup=product_lookup(product_prices(products), inventory), dedup_suppliers=suppliers,
        dedup_incidents=incidents, raw_products=products, raw_suppliers=suppliers))
    working = f"{out_root}/order_details"
    details = write_parquet(layout.arrange(details, (surrogate_key("product_id"), "order_id"),
                                           date_col="order_date").drop(layout.PERIOD), working)
    orders = layout.with_period(details.select(*RAW_SCHEMAS["purchase_orders"].names), "order_date")
    orders = layout.write_arranged(
        orders.sortWithinPartitions(layout.PERIOD, "product_id", "supplier_id", "order_id"),
        f"{out_root}/clean_purchase_orders").drop(layout.PERIOD)
    fact = layout.with_period(finish_fact(fact_lines(details)))
    fact = layout.write_arranged(fact.sortWithinPartitions(layout.PERIOD, "product_sk", "order_id"),
                                 f"{out_root}/fact_supply_chain")
    remove_own_dir(spark, working)
    cleaned_stored = Cleaned(products=products, suppliers=suppliers, orders=orders,
                             inventory=inventory, incidents=incidents)
    stored = {"clean_products": products, "clean_suppliers": suppliers, "clean_purchase_orders": orders,
              "clean_inventory_status": inventory, "fact_supply_chain": fact}
    for name, df in (("dim_products", dim_products(products)), ("dim_suppliers", dim_suppliers(suppliers)),
                     ("dim_date", dim_date(orders))):
        stored[name] = write_parquet(df, f"{out_root}/{name}")
    fact = stored["fact_supply_chain"].drop(layout.PERIOD)
    stored_star = Star(fact=fact, dim_products=stored["dim_products"],
                       dim_suppliers=stored["dim_suppliers"], dim_date=stored["dim_date"],
                       calendar_covers_fact=True)
    write_parquet(fact_row_count(fact), f"{out_root}/audits/fact_row_count")
    write_parquet(audits.orphan_audit(spark, fact, stored_star.dim_products,
                                      stored_star.dim_suppliers, stored_star.dim_date),
                  f"{out_root}/audits/orphan_audit")
    return StoredStar(root=out_root, cleaned=cleaned_stored, star=stored_star, tables=stored)


def written_table_counts(spark: SparkSession, stored: StoredStar) -> DataFrame:
    rows = [stored.tables[name].agg(F.lit(name).alias("table_name"),
                                    F.count(F.lit(1)).alias("row_count"))
            for name in CLEAN_TABLES + STAR_TABLES]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def store_star(star: Star, path: str) -> None:
    """Store the fact by month and the three dimensions under ``path``."""
    target = f"{path}/fact_supply_chain"
    fact = layout.write_layout(star.fact, target) if star.fact_lines is None else store_fact(star.fact_lines, target)
    write_parquet(star.dim_products, f"{path}/dim_products")
    write_parquet(star.dim_suppliers, f"{path}/dim_suppliers")
    write_parquet(calendar(fact, "date_sk"), f"{path}/dim_date")


def open_star(spark: SparkSession, path: str) -> Star:
    """Open the star that ``store_star`` or ``build_star_schema`` left under ``path``.

    Its fact keeps the month column, so reports with calendar slicers read only
    the months they need.
    """
    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}")

    # The month is text; Spark would infer a type from the folder names.
    found = stored("fact_supply_chain").schema
    schema = StructType([f for f in found if f.name != layout.PERIOD]).add(layout.PERIOD, "string")
    return Star(fact=layout.read_layout(spark, f"{path}/fact_supply_chain", schema),
                dim_products=stored("dim_products"), dim_suppliers=stored("dim_suppliers"),
                dim_date=stored("dim_date"), calendar_covers_fact=True)


def refresh_window(end: dt.date, days: int = 90) -> tuple[dt.date, dt.date]:
    """The ``days`` days ending at ``end``, widened to whole months."""
    start = end - dt.timedelta(days=days - 1)
    first = start.replace(day=1)
    nxt = (end.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def months_between(first: dt.date, last: dt.date) -> list[str]:
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d.strftime("%Y-%m"))
        d = (d + dt.timedelta(days=32)).replace(day=1)
    return out


def refresh_fact(spark: SparkSession, sources: Sources, table_path: str, end: dt.date,
                 days: int = 90) -> DataFrame:
    """Rebuild the month partitions of the stored fact that cover the last
    ``days`` days up to ``end`` from the full sources; older months stay as
    stored.

    Deduplication runs over the full sources before the date filter, so a
    late copy of an old order cannot enter the window. Window months left
    without rows are removed.

    Only window months change: late orders of older months and changed
    product prices reach the stored fact through a full rebuild.
    """
    months = months_between(*refresh_window(end, days))
    rows = arrange_fact(lines_from_sources(sources, months))
    layout.overwrite_months(spark, rows, table_path, months)
    return layout.read_layout(spark, table_path, rows.schema)


def aggregate_table(star: Star, path: str) -> DataFrame:
    """Store the additive parts by month, product category and supplier country."""
    return write_parquet(reports.aggregate_parts(star), path)
