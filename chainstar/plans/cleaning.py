"""Cleaning plans: raw tables -> cleaned tables.

Order matters in three places and is kept here: the supplier median sees
deduplicated suppliers, orphan checks compare against deduplicated parents,
and every order repair reads the values from before the repair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chainstar.operators.dedup import keep_first
from chainstar.operators.impute import impute_median
from chainstar.operators.integrity import drop_orphans
from chainstar.operators.repair import (
    impute_min_order_quantity,
    repair_inventory_levels,
    repair_product_numerics,
    repair_supplier_metrics,
    type_and_repair_orders,
)
from chainstar.operators.standardize import (
    standardize_orders,
    standardize_products,
    standardize_suppliers,
)
from chainstar.sources.raw import Sources
from chainstar.sources.schemas import RAW_KEYS


def dedup(sources: Sources, table: str) -> DataFrame:
    """First-loaded row per declared key of a raw table."""
    return keep_first(sources.table(table), RAW_KEYS[table])


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Deduplicated, text standardised, numbers repaired. One row per product id."""
    return (keep_first(raw_products, RAW_KEYS["products"])
            .transform(standardize_products)
            .transform(repair_product_numerics))


def clean_suppliers(raw_suppliers: DataFrame) -> DataFrame:
    """Deduplicated, standardised, repaired; variance imputed with the median of
    the deduplicated suppliers and a missing minimum order quantity set to 100."""
    return (keep_first(raw_suppliers, RAW_KEYS["suppliers"])
            .transform(standardize_suppliers)
            .transform(repair_supplier_metrics)
            .transform(lambda df: impute_median(df, "lead_time_variance_days"))
            .transform(impute_min_order_quantity))


def remove_order_orphans(orders: DataFrame, dedup_products: DataFrame,
                         dedup_suppliers: DataFrame, carry: Sequence[str] = (),
                         raw_products: DataFrame | None = None,
                         raw_suppliers: DataFrame | None = None) -> DataFrame:
    """NOT IN removal against products, then against suppliers.

    With ``carry``, ``dedup_products`` must be keyed by product id and its
    ``carry`` columns land on the surviving orders. The raw tables, when
    given, answer the parent's emptiness and NULL-key questions.
    """
    kept = drop_orphans(orders, dedup_products, "product_id", parent_keys_unique=True,
                        carry=carry, stats_from=raw_products, spread_by=("ingest_seq",))
    return drop_orphans(kept, dedup_suppliers, "supplier_id", parent_keys_unique=True,
                        stats_from=raw_suppliers, spread_by=("ingest_seq",))


def clean_orders(raw_orders: DataFrame, dedup_products: DataFrame,
                 dedup_suppliers: DataFrame, raw_products: DataFrame | None = None,
                 raw_suppliers: DataFrame | None = None) -> DataFrame:
    """Deduplicated, standardised, dates typed and repaired, guarded fills
    applied, orphans removed. Orders without an order date stay."""
    orders = (keep_first(raw_orders, RAW_KEYS["purchase_orders"])
              .transform(standardize_orders)
              .transform(type_and_repair_orders))
    return remove_order_orphans(orders, dedup_products, dedup_suppliers,
                                raw_products=raw_products, raw_suppliers=raw_suppliers)


def clean_inventory(raw_inventory: DataFrame, dedup_products: DataFrame,
                    raw_products: DataFrame | None = None) -> DataFrame:
    """Deduplicated on the raw (date text, product id) pair, stock repaired,
    unknown products removed. Dates stay text: one day may have two spellings."""
    snaps = (keep_first(raw_inventory, RAW_KEYS["inventory_status"])
             .transform(repair_inventory_levels))
    return drop_orphans(snaps, dedup_products, "product_id", parent_keys_unique=True,
                        stats_from=raw_products, spread_by=("ingest_seq",))


@dataclass(frozen=True)
class Cleaned:
    """The cleaned tables plus the deduplicated incidents."""

    products: DataFrame
    suppliers: DataFrame
    orders: DataFrame
    inventory: DataFrame
    incidents: DataFrame


def clean_all(sources: Sources) -> Cleaned:
    products = dedup(sources, "products")
    suppliers = dedup(sources, "suppliers")
    return Cleaned(
        products=clean_products(sources.products),
        suppliers=clean_suppliers(sources.suppliers),
        orders=clean_orders(sources.purchase_orders, products, suppliers,
                            raw_products=sources.products, raw_suppliers=sources.suppliers),
        inventory=clean_inventory(sources.inventory_status, products,
                                  raw_products=sources.products),
        incidents=dedup(sources, "delivery_incidents"),
    )
