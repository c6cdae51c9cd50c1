"""Star-schema jobs: typed views, dimensions, fact steps, the fact and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.functions import measures as M
from chainstar.functions.keys import surrogate_key
from chainstar.jobs.cleaning import (
    clean_inventory_df,
    clean_orders_df,
    clean_products_df,
    clean_suppliers_df,
    dedup_delivery_incidents,
)
from chainstar.operators import audits
from chainstar.operators import dimensions as dims
from chainstar.operators import fact as facts
from chainstar.plans import star as star_plan
from chainstar.sources.raw import load_sources
from chainstar.sources.schemas import RAW_KEYS
from chainstar.sources.storage import new_run_dir, write_parquet


def star(spark: SparkSession, root: str) -> star_plan.Star:
    """The lazy star (fact and dimensions) over the raw tables."""
    return star_plan.build_star(load_sources(spark, root))


def fact(spark: SparkSession, root: str) -> DataFrame:
    """The 32-column fact as a lazy plan (not stored)."""
    return star_plan.fact_from_sources(load_sources(spark, root))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Hashed key of every cleaned product and supplier id."""
    products = clean_products_df(spark, root).select(
        F.lit("product").alias("entity"), F.col("product_id").alias("id"))
    suppliers = clean_suppliers_df(spark, root).select(
        F.lit("supplier").alias("entity"), F.col("supplier_id").alias("id"))
    return products.unionByName(suppliers).withColumn("sk", surrogate_key("id"))


def typed_products(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned products with product and supplier surrogate keys."""
    return dims.typed_products(clean_products_df(spark, root))


def typed_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned suppliers with their surrogate key and on-time rate."""
    return dims.typed_suppliers(clean_suppliers_df(spark, root))


def typed_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders that have an order date, with both surrogate keys."""
    return dims.typed_orders(clean_orders_df(spark, root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: cleaned attributes, surrogate key, price tier, margin category."""
    return dims.dim_products(clean_products_df(spark, root))


def dim_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Supplier dimension: cleaned attributes, surrogate key, risk category, tier."""
    return dims.dim_suppliers(clean_suppliers_df(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension from the first to the last cleaned order date."""
    return dims.dim_date(clean_orders_df(spark, root))


def _priced_orders(spark: SparkSession, root: str) -> DataFrame:
    return star_plan.typed_orders_with_prices(load_sources(spark, root))


def fact_financials(spark: SparkSession, root: str) -> DataFrame:
    """Per typed order: cost of goods, expected revenue and projected profit."""
    return (facts.with_financials(_priced_orders(spark, root))
            .select("order_id", "product_sk", "cost_of_goods_sold", "gross_expected_revenue",
                    "gross_projected_profit"))


def fact_fulfillment(spark: SparkSession, root: str) -> DataFrame:
    """Per typed order: warehouse backlog and perfect-fulfilment shortfall."""
    return (facts.with_fulfillment(typed_purchase_orders(spark, root))
            .select("order_id", "warehouse_backlog_volume", "net_perfect_fulfillment_volume"))


def fact_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Per typed order: actual and contractual transit days."""
    return (facts.with_lead_times(typed_purchase_orders(spark, root))
            .select("order_id", "actual_transit_duration_days",
                    "contractual_transit_duration_days"))


def fact_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per typed order: on-time, damage and customs-disruption flags."""
    return (facts.with_flags(typed_purchase_orders(spark, root))
            .select("order_id", "binary_is_on_time", "binary_contains_damage",
                    "binary_customs_disrupted"))


def fact_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders with the same-day stock snapshot of their product (zeros when none)."""
    return (facts.with_inventory(typed_purchase_orders(spark, root), clean_inventory_df(spark, root))
            .select("order_id", "snapshot_stock_on_hand", "snapshot_stock_allocated",
                    "snapshot_stock_in_transit", "snapshot_max_capacity",
                    "snapshot_days_of_supply"))


def fact_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders with every incident attached (defaults when none)."""
    return (facts.with_incidents(typed_purchase_orders(spark, root),
                                 dedup_delivery_incidents(spark, root))
            .select("order_id", "incident_id", "disruption_financial_loss",
                    "disruption_severity_index", "disruption_root_cause"))


def fact_supply_chain(spark: SparkSession, root: str) -> DataFrame:
    """Write the 32-column fact and return it read back."""
    return write_parquet(fact(spark, root), new_run_dir(spark, "fact_supply_chain"))


def fact_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of fact rows, fanned-out rows included."""
    return star_plan.fact_row_count(fact(spark, root))


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose product, supplier or date key has no dimension row."""
    s = star(spark, root)
    return audits.orphan_audit(spark, s.fact, s.dim_products, s.dim_suppliers, s.dim_date)


def grain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys, repeated keys and excess rows of each raw table and the fact."""
    src = load_sources(spark, root)
    tables = {name: (src.table(name), keys) for name, keys in RAW_KEYS.items()}
    tables["fact_supply_chain"] = (star_plan.fact_from_sources(src), ["order_id"])
    return audits.grain_audit(tables)


def fact_fanout_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that occupy more than one fact row, with the matches that multiply them."""
    out = audits.fanout_orders(typed_purchase_orders(spark, root),
                               dedup_delivery_incidents(spark, root),
                               clean_inventory_df(spark, root))
    return out.filter(F.col("fact_rows") > 1)


def _measure(spark: SparkSession, root: str, name: str) -> DataFrame:
    parts = fact(spark, root).agg(*M.part_aggregations())
    return parts.select(M.finish(name))


def total_quantity_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Units ordered over the whole fact."""
    return _measure(spark, root, "total_quantity_ordered")


def total_units_damaged(spark: SparkSession, root: str) -> DataFrame:
    """Units damaged over the whole fact."""
    return _measure(spark, root, "total_units_damaged")


def total_supply_chain_cost(spark: SparkSession, root: str) -> DataFrame:
    """Shipping plus cost of goods over the whole fact."""
    return _measure(spark, root, "total_supply_chain_cost")


def total_expected_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Ordered units at list price over the whole fact."""
    return _measure(spark, root, "total_expected_revenue")


def gross_margin_pct(spark: SparkSession, root: str) -> DataFrame:
    """Margin on expected revenue after shipping and cost of goods, as a fraction."""
    return _measure(spark, root, "gross_margin_pct")


def on_time_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of all fact rows delivered on time."""
    return _measure(spark, root, "on_time_delivery_rate")


def logistics_defect_rate(spark: SparkSession, root: str) -> DataFrame:
    """Damaged units over ordered units."""
    return _measure(spark, root, "logistics_defect_rate")


def perfect_order_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of fact rows on time and undamaged."""
    return _measure(spark, root, "perfect_order_rate")


def _supplier_measure(spark: SparkSession, root: str, name: str) -> DataFrame:
    risk = dim_suppliers(spark, root).agg(M.risk_index_aggregation())
    return risk.select(M.finish_supplier(name))


def supply_chain_risk_index(spark: SparkSession, root: str) -> DataFrame:
    """Mean supplier risk score / 100 over the supplier dimension."""
    return _supplier_measure(spark, root, "supply_chain_risk_index")


def supply_chain_safety_status(spark: SparkSession, root: str) -> DataFrame:
    """Traffic-light status of the risk index."""
    return _supplier_measure(spark, root, "supply_chain_safety_status")
