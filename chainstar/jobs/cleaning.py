"""Cleaning jobs over the raw tables stored under ``root``.

Each job takes a session and the folder holding the five raw Parquet tables
and returns a DataFrame. Jobs named ``clean_*`` also store their table under
the session's shared folder and return it read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainstar.operators import integrity, repair, standardize
from chainstar.operators.dedup import keep_first
from chainstar.operators.impute import impute_median
from chainstar.plans import cleaning
from chainstar.sources.raw import read_raw
from chainstar.sources.schemas import RAW_KEYS
from chainstar.sources.storage import new_run_dir, write_parquet


def _dedup(spark: SparkSession, root: str, table: str) -> DataFrame:
    return keep_first(read_raw(spark, root, table), RAW_KEYS[table])


def dedup_products(spark: SparkSession, root: str) -> DataFrame:
    """First-loaded row per product id."""
    return _dedup(spark, root, "products")


def dedup_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """First-loaded row per supplier id."""
    return _dedup(spark, root, "suppliers")


def dedup_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """First-loaded row per order id; NULL ids are one group."""
    return _dedup(spark, root, "purchase_orders")


def dedup_inventory_status(spark: SparkSession, root: str) -> DataFrame:
    """First-loaded row per raw (snapshot date text, product id) pair."""
    return _dedup(spark, root, "inventory_status")


def dedup_delivery_incidents(spark: SparkSession, root: str) -> DataFrame:
    """First-loaded row per incident id."""
    return _dedup(spark, root, "delivery_incidents")


def standardize_products(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated products with trimmed names, lower-case categories and storage, upper-case brands; NULL storage becomes 'ambient'."""
    return standardize.standardize_products(dedup_products(spark, root))


def standardize_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated suppliers with trimmed names, lower-case category and contract status, upper-case country and terms, title-case city; NULL terms become 'NET 30'."""
    return standardize.standardize_suppliers(dedup_suppliers(spark, root))


def standardize_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated orders with lower-case status, mode and customs, upper-case carrier; NULL customs becomes 'not_applicable'."""
    return standardize.standardize_orders(dedup_purchase_orders(spark, root))


def repair_product_numerics(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated products with invalid cost, price, lead time and weight replaced by their defaults."""
    return repair.repair_product_numerics(dedup_products(spark, root))


def repair_supplier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated suppliers with out-of-range rating and risk replaced and a missing on-time rate set to 0.85."""
    return repair.repair_supplier_metrics(dedup_suppliers(spark, root))


def repair_inventory_levels(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated snapshots with negative or missing stock levels set to 0."""
    return repair.repair_inventory_levels(dedup_inventory_status(spark, root))


def blank_dates_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Order, promised and actual date texts with '' turned into NULL."""
    return (repair.blank_to_null(dedup_purchase_orders(spark, root))
            .select("order_id", *repair.ORDER_DATE_COLUMNS, "ingest_seq"))


def repair_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """The three order dates typed and repaired in one guarded pass."""
    return (repair.type_and_repair_orders(dedup_purchase_orders(spark, root))
            .select("order_id", *repair.ORDER_DATE_COLUMNS))


def fill_order_measures(spark: SparkSession, root: str) -> DataFrame:
    """Damaged quantity and shipping cost after the guarded zero fill."""
    return (repair.type_and_repair_orders(dedup_purchase_orders(spark, root))
            .select("order_id", "quantity_damaged", "shipping_cost"))


def impute_lead_time_variance(spark: SparkSession, root: str) -> DataFrame:
    """Supplier lead-time variance with gaps filled by the median of the deduplicated suppliers."""
    return (impute_median(dedup_suppliers(spark, root), "lead_time_variance_days")
            .select("supplier_id", "lead_time_variance_days"))


def impute_min_order_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Supplier minimum order quantity with gaps filled by 100."""
    return (repair.impute_min_order_quantity(dedup_suppliers(spark, root))
            .select("supplier_id", "minimum_order_quantity"))


def drop_orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated orders minus those with an unknown product or supplier (NOT IN rules)."""
    return cleaning.remove_order_orphans(dedup_purchase_orders(spark, root),
                                         dedup_products(spark, root),
                                         dedup_suppliers(spark, root),
                                         raw_products=read_raw(spark, root, "products"),
                                         raw_suppliers=read_raw(spark, root, "suppliers"))


def drop_orphan_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated snapshots minus those of unknown products (NOT IN rules)."""
    return integrity.drop_orphans(dedup_inventory_status(spark, root),
                                  dedup_products(spark, root), "product_id",
                                  parent_keys_unique=True,
                                  stats_from=read_raw(spark, root, "products"),
                                  spread_by=("ingest_seq",))


def clean_products_df(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned products as a lazy plan (not stored)."""
    return cleaning.clean_products(read_raw(spark, root, "products"))


def clean_suppliers_df(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned suppliers as a lazy plan (not stored)."""
    return cleaning.clean_suppliers(read_raw(spark, root, "suppliers"))


def clean_orders_df(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders as a lazy plan (not stored)."""
    return cleaning.clean_orders(read_raw(spark, root, "purchase_orders"),
                                 dedup_products(spark, root), dedup_suppliers(spark, root),
                                 raw_products=read_raw(spark, root, "products"),
                                 raw_suppliers=read_raw(spark, root, "suppliers"))


def clean_inventory_df(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned stock snapshots as a lazy plan (not stored)."""
    return cleaning.clean_inventory(read_raw(spark, root, "inventory_status"),
                                    dedup_products(spark, root),
                                    raw_products=read_raw(spark, root, "products"))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned product table and return it."""
    return write_parquet(clean_products_df(spark, root), new_run_dir(spark, "clean_products"))


def clean_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned supplier table and return it."""
    return write_parquet(clean_suppliers_df(spark, root), new_run_dir(spark, "clean_suppliers"))


def clean_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned order table and return it."""
    return write_parquet(clean_orders_df(spark, root), new_run_dir(spark, "clean_purchase_orders"))


def clean_inventory_status(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned stock-snapshot table and return it."""
    return write_parquet(clean_inventory_df(spark, root),
                         new_run_dir(spark, "clean_inventory_status"))


def active_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders still open (neither delivered nor cancelled)."""
    return (integrity.active_orders(clean_orders_df(spark, root))
            .select("order_id", "product_id", "supplier_id", "order_date", "order_status"))
