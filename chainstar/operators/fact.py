"""Fact derivations: each step adds one family of columns to typed orders.

The fact grain is order x incident x same-day stock snapshot: incidents are
deduplicated by incident id but attached by order id, and a day spelled two
ways in the stock table matches twice, so an order yields
max(1, incidents) x max(1, snapshots) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.functions.dates import date_from_text
from chainstar.operators.joins import SPREAD_KEY, spread_match, spread_null_key
from chainstar.sources.schemas import AMOUNT

FACT_COLUMNS = (
    "order_id", "product_sk", "supplier_sk", "date_sk", "promised_delivery_date",
    "actual_delivery_date", "quantity_ordered", "quantity_received", "quantity_damaged",
    "shipping_cost", "order_status", "shipping_mode", "carrier_name", "customs_clearance_status",
    "cost_of_goods_sold", "gross_expected_revenue", "gross_projected_profit",
    "warehouse_backlog_volume", "net_perfect_fulfillment_volume",
    "actual_transit_duration_days", "contractual_transit_duration_days",
    "binary_is_on_time", "binary_contains_damage", "binary_customs_disrupted",
    "snapshot_stock_on_hand", "snapshot_stock_allocated", "snapshot_stock_in_transit",
    "snapshot_max_capacity", "snapshot_days_of_supply",
    "disruption_financial_loss", "disruption_severity_index", "disruption_root_cause",
)

CUSTOMS_DISRUPTED = ("delayed", "pending_inspection")
NO_INCIDENT_SEVERITY = "no_incident"
NO_INCIDENT_CAUSE = "compliant"

PRICE_COLUMNS = ("_unit_cost", "_unit_price")
"""Product cost and price carried onto orders by the product join."""

STOCK, INCIDENTS = "_stock", "_incidents"
"""An order's stock snapshots of its day and its incidents, as arrays."""


def product_prices(products: DataFrame) -> DataFrame:
    """Cleaned product prices keyed by product id, ready to be carried onto orders."""
    return products.select("product_id",
                           F.col("unit_cost").alias("_unit_cost"),
                           F.col("unit_price").alias("_unit_price"))


def financial_columns() -> dict:
    qty = F.col("quantity_ordered")
    cost, price = F.col("_unit_cost"), F.col("_unit_price")
    return {
        "cost_of_goods_sold": (qty * cost).cast(AMOUNT),
        "gross_expected_revenue": (qty * price).cast(AMOUNT),
        "gross_projected_profit": (qty * (price - cost)).cast(AMOUNT),
    }


def with_financials(orders: DataFrame) -> DataFrame:
    """Amounts on the *ordered* quantity at the product's cost and price.

    Expects ``_unit_cost``/``_unit_price`` (NULL when the product is unknown).
    Shipping is not part of the projected profit.
    """
    return orders.withColumns(financial_columns())



def with_fulfillment(orders: DataFrame) -> DataFrame:
    """Backlog is ordered - received (NULL if either is). The net volume is a
    shortfall: ordered - received - damaged with missing parts read as 0, so a
    perfect order gives 0 and it may be negative."""
    return orders.withColumns(fulfillment_columns())


def fulfillment_columns() -> dict:
    ordered, received, damaged = (F.col("quantity_ordered"), F.col("quantity_received"),
                                  F.col("quantity_damaged"))
    return {
        "warehouse_backlog_volume": ordered - received,
        "net_perfect_fulfillment_volume":
            ordered - F.coalesce(received, F.lit(0)) - F.coalesce(damaged, F.lit(0)),
    }



def lead_time_columns() -> dict:
    return {
        "actual_transit_duration_days": F.datediff("actual_delivery_date", "order_date"),
        "contractual_transit_duration_days": F.datediff("promised_delivery_date", "order_date"),
    }


def with_lead_times(orders: DataFrame) -> DataFrame:
    """Days from the order date to the delivery dates; NULL without an end date."""
    return orders.withColumns(lead_time_columns())



def with_flags(orders: DataFrame) -> DataFrame:
    """On time is NULL unless both delivery dates are known; damage and
    customs flags are always 0 or 1."""
    return orders.withColumns(flag_columns())


def flag_columns() -> dict:
    return {
        "binary_is_on_time":
            (F.col("actual_delivery_date") <= F.col("promised_delivery_date")).cast("int"),
        "binary_contains_damage":
            (F.coalesce(F.col("quantity_damaged"), F.lit(0)) > 0).cast("int"),
        "binary_customs_disrupted":
            F.coalesce(F.col("customs_clearance_status").isin(*CUSTOMS_DISRUPTED),
                       F.lit(False)).cast("int"),
    }



def snapshot_matches(clean_inventory: DataFrame) -> DataFrame:
    """Stock rows keyed by product id and calendar date (time part dropped)."""
    return clean_inventory.select(
        F.col("product_id").alias("_snap_product_id"),
        date_from_text("snapshot_date").alias("_snap_date"),
        "stock_on_hand", "stock_allocated", "stock_in_transit",
        "maximum_capacity_stock", "days_of_supply_remaining")


def with_inventory(orders: DataFrame, clean_inventory: DataFrame) -> DataFrame:
    """Attach the product's snapshot of exactly the order date (not as-of).

    A left equi-join on (product id, date): the two-part key spreads a hot
    product's orders over its days, so no single reducer sees all of them,
    and orders without a product id are spread too (they cannot match).
    Unmatched or NULL stock values become 0.
    """
    snaps = snapshot_matches(clean_inventory)
    spread = spread_null_key(orders, "product_id", salt=("order_id",))
    joined = spread.join(
        snaps,
        spread_match(spread, snaps, "product_id", "_snap_product_id")
        & (spread["order_date"] == snaps["_snap_date"]),
        "left")
    return finish_inventory(joined.drop("_snap_product_id", "_snap_date", SPREAD_KEY))


def finish_inventory(df: DataFrame) -> DataFrame:
    zero = F.lit(0)
    return df.withColumns({
        "snapshot_stock_on_hand": F.coalesce(F.col("stock_on_hand"), zero),
        "snapshot_stock_allocated": F.coalesce(F.col("stock_allocated"), zero),
        "snapshot_stock_in_transit": F.coalesce(F.col("stock_in_transit"), zero),
        "snapshot_max_capacity": F.coalesce(F.col("maximum_capacity_stock"), zero),
        "snapshot_days_of_supply": F.coalesce(F.col("days_of_supply_remaining"),
                                              F.lit(0).cast("decimal(18,4)")),
    }).drop("stock_on_hand", "stock_allocated", "stock_in_transit", "maximum_capacity_stock",
            "days_of_supply_remaining")


def product_lookup(prices: DataFrame, clean_inventory: DataFrame) -> DataFrame:
    """Per product id its cost, its price and a map from day to that day's stock snapshots.

    Orders find all of it in one join, so they are moved once for their product. A map
    holds one entry per day, however many orders or products there are. Stock of an
    unknown product, which cleaning leaves only if no product counts as unknown, is kept.
    """
    keys = ["_snap_product_id", "_snap_date"]
    snaps = snapshot_matches(clean_inventory).dropna(subset=keys)
    days = snaps.groupBy(*keys).agg(
        F.collect_list(F.struct(*[c for c in snaps.columns if c not in keys])).alias("_snaps"))
    stock = days.groupBy("_snap_product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_snap_date", "_snaps"))).alias(STOCK))
    return (prices.join(stock, prices["product_id"] == stock["_snap_product_id"], "full")
            .select(F.coalesce("product_id", "_snap_product_id").alias("product_id"), *PRICE_COLUMNS, STOCK))


def incidents_by_order(dedup_incidents: DataFrame) -> DataFrame:
    """One row per order id with all its incidents."""
    return (incident_matches(dedup_incidents).dropna(subset=["_inc_order_id"]).groupBy("_inc_order_id")
            .agg(F.collect_list(F.struct("financial_loss_amount", "impact_level", "root_cause_category"))
                 .alias(INCIDENTS)))


def fan_out(orders: DataFrame) -> DataFrame:
    """One row per incident and stock snapshot of orders that carry both as arrays."""
    rows = orders.select("*", F.inline_outer(STOCK)).drop(STOCK)
    rows = rows.select("*", F.inline_outer(INCIDENTS)).drop(INCIDENTS)
    return rows.transform(finish_inventory).transform(finish_incidents)


def incident_matches(dedup_incidents: DataFrame) -> DataFrame:
    return dedup_incidents.select(
        F.col("order_id").alias("_inc_order_id"), "incident_id", "financial_loss_amount",
        "impact_level", "root_cause_category")


def with_incidents(orders: DataFrame, dedup_incidents: DataFrame) -> DataFrame:
    """Attach every incident of the order (exact order id text; NULL never
    matches). Defaults apply column by column; incident text stays raw."""
    inc = incident_matches(dedup_incidents)
    joined = orders.join(inc, orders["order_id"] == inc["_inc_order_id"], "left")
    return finish_incidents(joined.drop("_inc_order_id"))


def finish_incidents(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "disruption_financial_loss": F.coalesce(F.col("financial_loss_amount"),
                                                F.lit(0).cast("decimal(18,4)")),
        "disruption_severity_index": F.coalesce(F.col("impact_level"),
                                                F.lit(NO_INCIDENT_SEVERITY)),
        "disruption_root_cause": F.coalesce(F.col("root_cause_category"),
                                            F.lit(NO_INCIDENT_CAUSE)),
    }).drop("financial_loss_amount", "impact_level", "root_cause_category")


def order_measures(typed: DataFrame) -> DataFrame:
    """All per-order derivations that need no other table, as one projection
    (financials, fulfilment, lead times, flags)."""
    return typed.withColumns({**financial_columns(), **fulfillment_columns(),
                              **lead_time_columns(), **flag_columns()})


def fact_projection(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("order_date", "date_sk").select(*FACT_COLUMNS)
