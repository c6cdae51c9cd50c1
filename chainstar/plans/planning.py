"""Planning reports: safety stock per product, and cheaper carriers per lane."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainstar.operators.fact import flag_columns, lead_time_columns
from chainstar.sources.storage import write_parquet

SERVICE_FACTOR = 1.645
"""Standard deviations of demand to hold for a 95 % service level."""

FEWEST_DELIVERED = 10
"""Delivered shipments from which a carrier's on-time rate counts as a benchmark."""


def _sample_variance(n: Column, total: Column, squares: Column) -> Column:
    """From exact sums: no rounding before the final division; 0 for fewer than two values."""
    wide = [c.cast("decimal(38,0)") for c in (n, total, squares)]
    spread = (wide[0] * wide[2] - wide[1] * wide[1]).cast("double")
    return F.when(n > 1, spread / (n * (n - 1)).cast("double")).otherwise(0.0)


def safety_stock_plan(typed_orders: DataFrame, clean_products: DataFrame, path: str) -> DataFrame:
    """Safety stock and reorder point each ordered product needs, against its declared level.

    Daily demand counts every day from the first to the last order date of all orders,
    also those without an order of the product. Such days add nothing to the sums of
    demand and of squared demand, so only their number is needed and no row is made for
    them. Orders are summed by product and day, which is stored under ``path``.
    """
    lead = lead_time_columns()["actual_transit_duration_days"]
    lead = F.when(lead >= 0, lead).cast("long")
    daily = write_parquet(
        typed_orders.where("product_id is not null").groupBy("product_id", "order_date").agg(
            F.sum(F.coalesce("quantity_ordered", F.lit(0))).alias("units"),
            F.count(lead).alias("leads"), F.coalesce(F.sum(lead), F.lit(0)).alias("lead_days"),
            F.coalesce(F.sum(lead * lead), F.lit(0)).alias("lead_squares")), f"{path}/daily")
    days = typed_orders.agg((F.datediff(F.max("order_date"), F.min("order_date")) + 1).cast("long")).first()[0]
    units, days = F.col("units").cast("decimal(19,0)"), F.lit(days).cast("long")
    sums = daily.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.sum(units * units).alias("squares"),
        *[F.sum(c).alias(c) for c in ("leads", "lead_days", "lead_squares")])
    several = F.col("leads") > 1
    plan = sums.join(clean_products, "product_id").select(
        "product_id", "safety_stock_level", "unit_cost",
        (F.col("units").cast("double") / days.cast("double")).alias("mean_daily_demand"),
        F.sqrt(_sample_variance(days, F.col("units"), F.col("squares"))).alias("stddev_daily_demand"),
        F.when(several, F.col("lead_days").cast("double") / F.col("leads"))
        .otherwise(F.col("lead_time_days").cast("double")).alias("mean_lead_days"),
        F.sqrt(_sample_variance(F.col("leads"), F.col("lead_days"), F.col("lead_squares")))
        .alias("stddev_lead_days"))
    demand, spread, wait, unsure = (F.col(c) for c in (
        "mean_daily_demand", "stddev_daily_demand", "mean_lead_days", "stddev_lead_days"))
    needed = SERVICE_FACTOR * F.sqrt(wait * spread * spread + demand * demand * unsure * unsure)
    excess = (F.col("safety_stock_level").cast("double") - F.col("needed_safety_stock")) * F.col("unit_cost").cast(
        "double")
    return plan.withColumn("needed_safety_stock", needed).select(
        "product_id", demand, spread, wait, unsure, "needed_safety_stock",
        (demand * wait + F.col("needed_safety_stock")).alias("needed_reorder_point"),
        "safety_stock_level", excess.alias("excess_capital"))


def _quotient(numerator: Column, denominator: Column) -> Column:
    """Decimal quotient to 19 places, which tells apart all fractions with denominators of up
    to nine digits; equal fractions give equal quotients, as doubles need not."""
    return numerator / denominator.cast("decimal(19,0)")


def freight_savings_by_lane(typed_orders: DataFrame, clean_suppliers: DataFrame) -> DataFrame:
    """Per lane and carrier, the cheapest carrier that is at least as punctual, and the saving.

    A lane is a supplier country and a shipping mode. Orders are summed per supplier, mode
    and carrier before they meet the suppliers. A running minimum over a lane's carriers,
    the most punctual first, finds the cheapest that each could be replaced by.
    """
    on_time = flag_columns()["binary_is_on_time"]
    shipped = typed_orders.where(
        "quantity_ordered > 0 and shipping_cost > 0 and carrier_name is not null and shipping_mode is not null")
    by_supplier = shipped.groupBy("supplier_id", "shipping_mode", "carrier_name").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("quantity_ordered").alias("units"),
        F.sum("shipping_cost").alias("freight_cost"), F.count(on_time).alias("delivered"),
        F.count_if(on_time == 1).alias("on_time"))
    countries = clean_suppliers.select("supplier_id", "supplier_country").where("supplier_country is not null")
    lane = ["supplier_country", "shipping_mode"]
    carriers = by_supplier.join(countries, "supplier_id").groupBy(*lane, "carrier_name").agg(
        *[F.sum(c).alias(c) for c in ("shipments", "units", "freight_cost", "delivered", "on_time")])
    rate = _quotient(F.col("on_time").cast("decimal(19,0)"), F.nullif("delivered", F.lit(0)))
    carriers = carriers.withColumns({
        "_rate": rate, "_price": _quotient(F.col("freight_cost").cast("decimal(23,4)"), F.col("units"))})
    option = F.when(F.col("delivered") >= FEWEST_DELIVERED,
                    F.struct("_price", "carrier_name", "freight_cost", "units"))
    # The default frame reaches to the last carrier with the same rate.
    as_punctual = Window.partitionBy(*lane).orderBy(F.col("_rate").desc_nulls_last())
    best = F.when(F.col("_rate").isNotNull(), F.min(option).over(as_punctual))

    def per_unit(prefix=""):
        return F.col(f"{prefix}freight_cost").cast("double") / F.col(f"{prefix}units").cast("double")

    saving = F.when(F.col("_best._price") < F.col("_price"),
                    F.col("freight_cost").cast("double") - F.col("units").cast("double") * per_unit("_best."))
    return carriers.withColumn("_best", best).select(
        *lane, "carrier_name", "shipments", "units", F.col("freight_cost").cast("decimal(38,4)").alias("freight_cost"),
        per_unit().alias("cost_per_unit"), "delivered",
        (F.col("on_time").cast("double") / F.nullif("delivered", F.lit(0))).alias("on_time_rate"),
        F.col("_best.carrier_name").alias("best_carrier"),
        F.coalesce(saving, F.lit(0.0)).alias("potential_saving"))
