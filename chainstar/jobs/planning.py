"""Planning jobs: prices at ordering time, safety stock, freight, and removed rows."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.functions.dates import date_from_text
from chainstar.operators import dimensions as dims
from chainstar.operators.prices import with_prices_in_force
from chainstar.operators.quarantine import KEPT, REASON, quarantine
from chainstar.plans import planning
from chainstar.plans.cleaning import clean_orders, clean_products, clean_suppliers, dedup
from chainstar.plans.star import typed_orders_with_prices
from chainstar.sources import layout
from chainstar.sources.raw import Sources, load_sources, read_price_list
from chainstar.sources.schemas import AMOUNT
from chainstar.sources.storage import new_run_dir


def order_time_financials(spark: SparkSession, root: str) -> DataFrame:
    """Store every order with its cost, revenue and profit at the prices in force on its date.

    Orders of products without a revision by then take the catalogue's amounts and have
    no ``price_date``. Later revisions and catalogue changes don't alter the others.
    """
    sources = load_sources(spark, root)
    dates = sources.purchase_orders.select(date_from_text("order_date").alias("order_date"))
    priced = with_prices_in_force(typed_orders_with_prices(sources), read_price_list(spark, root), dates)
    listed, quantity = F.col("price_date").isNotNull(), F.col("quantity_ordered")
    priced = priced.withColumns({
        "unit_cost": F.when(listed, F.col("listed_cost")).otherwise(F.col("_unit_cost")),
        "unit_price": F.when(listed, F.col("listed_price")).otherwise(F.col("_unit_price"))})
    cost, revenue = ((quantity * F.col(c)).cast(AMOUNT) for c in ("unit_cost", "unit_price"))
    stored = layout.write_layout(priced.select(
        "order_id", "order_date", "price_date", "unit_cost", "unit_price",
        cost.alias("cost_of_goods_sold"), revenue.alias("gross_expected_revenue"),
        (revenue - cost).cast(AMOUNT).alias("gross_projected_profit")),
        new_run_dir(spark, "priced-orders"), sort=("order_id",), date_col="order_date")
    return stored.drop("order_date", layout.PERIOD)


def _typed_orders(sources: Sources) -> DataFrame:
    return dims.typed_orders(clean_orders(
        sources.purchase_orders, dedup(sources, "products"), dedup(sources, "suppliers"),
        raw_products=sources.products, raw_suppliers=sources.suppliers))


def safety_stock_plan(spark: SparkSession, root: str) -> DataFrame:
    """Safety stock each ordered product needs, and the capital tied up or missing."""
    sources = load_sources(spark, root)
    return planning.safety_stock_plan(_typed_orders(sources), clean_products(sources.products),
                                      new_run_dir(spark, "safety-stock"))


def freight_savings_by_lane(spark: SparkSession, root: str) -> DataFrame:
    """Per lane and carrier, what the cheapest carrier that is as punctual would save."""
    sources = load_sources(spark, root)
    return planning.freight_savings_by_lane(_typed_orders(sources), clean_suppliers(sources.suppliers))


def quarantine_removed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store every raw row that cleaning removes, and list them with their reasons."""
    removed = quarantine(load_sources(spark, root), new_run_dir(spark, "quarantine"))
    return functools.reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), "ingest_seq", REASON, KEPT)
        for table, rows in removed.items()])
