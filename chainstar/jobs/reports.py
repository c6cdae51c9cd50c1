"""Report jobs over the star built from the raw tables under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.functions import measures as M
from chainstar.jobs.cleaning import (
    clean_inventory_df,
    clean_orders_df,
    clean_products_df,
    clean_suppliers_df,
)
from chainstar.jobs.star import dim_suppliers, star, typed_purchase_orders
from chainstar.operators import integrity
from chainstar.operators.inventory import days_of_supply_spread as spread_plan
from chainstar.operators.inventory import reorder_alerts as reorder_plan
from chainstar.operators.inventory import stock_cover_alerts as cover_plan
from chainstar.plans import reports


def star_query(spark: SparkSession, root: str) -> DataFrame:
    """Example star query: every measure by supplier country and calendar year,
    for delivered and in-transit orders of 2024 and 2025."""
    return reports.star_query(
        star(spark, root), M.ALL_MEASURES, by=["supplier_country", "calendar_year"],
        where={"calendar_year": [2024, 2025], "order_status": ["delivered", "in_transit"]})


def sliced_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The ten measures under the dashboard's country, year and status slicers."""
    return reports.sliced_kpis(star(spark, root))


def category_quantity_for_year(spark: SparkSession, root: str) -> DataFrame:
    """Units ordered per product category in 2024."""
    return reports.category_quantity(star(spark, root), year=2024)


def calculated_column(spark: SparkSession, root: str) -> DataFrame:
    """2024 category units with each category's share of the year added after aggregation."""
    return reports.category_quantity_with_share(star(spark, root), year=2024)


def quarterly_quantity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Units ordered per calendar year and quarter."""
    return reports.quantity_trend(star(spark, root))


def margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and gross margin per product category."""
    return reports.margin_by_category(star(spark, root))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """Headline cards: units, on-time rate, gross margin, risk index."""
    return reports.kpi_cards(star(spark, root))


def monthly_kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    """The eight fact measures per month."""
    return reports.monthly_kpi_trend(star(spark, root))


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier with orders: tier, risk category, volume and delivery rates."""
    return reports.supplier_scorecard(star(spark, root))


def carrier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Volume, on-time and defect rates and mean transit days per carrier and mode."""
    return reports.carrier_performance(star(spark, root))


def customs_disruption_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of fact rows with a customs delay per supplier country."""
    return reports.customs_disruption_by_country(star(spark, root))


def incident_loss_by_root_cause(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and incident losses per root cause and severity."""
    return reports.incident_loss_by_root_cause(star(spark, root))


def price_tier_mix(spark: SparkSession, root: str) -> DataFrame:
    """Volume, revenue and margin per price tier and margin category."""
    return reports.price_tier_mix(star(spark, root))


def cumulative_monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly supply-chain cost with its year-to-date running total."""
    return reports.cumulative_monthly_cost(star(spark, root))


def yearly_category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Units per category and year against the previous year."""
    return reports.yearly_category_growth(star(spark, root))


def top_suppliers_by_defect_rate(spark: SparkSession, root: str) -> DataFrame:
    """The ten suppliers (at least 1000 units) with the highest damaged-unit rate."""
    return reports.top_suppliers_by_defect_rate(star(spark, root), k=10, min_units=1000)


def supplier_lead_time_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: actual versus promised transit days and their spread."""
    return reports.supplier_lead_time_reliability(star(spark, root))


def combine_extracts(spark: SparkSession, root: str) -> DataFrame:
    """2023 rows (three columns) appended to rows from 2024 on (four columns)."""
    fact = star(spark, root).fact
    year_2023 = (fact.filter(F.year("date_sk") == 2023)
                 .select("order_id", "date_sk", "quantity_ordered"))
    from_2024 = (fact.filter(F.col("date_sk") >= F.lit(dt.date(2024, 1, 1)))
                 .select("order_id", "date_sk", "quantity_ordered", "shipping_cost"))
    return reports.combine(year_2023, from_2024)


def open_order_backlog_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Open orders per supplier id: count, units and the oldest order date."""
    return integrity.active_orders(clean_orders_df(spark, root)).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.sum("quantity_ordered").cast("bigint").alias("open_quantity"),
        F.min("order_date").alias("oldest_order_date"))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products whose latest available stock is below their reorder point."""
    return reorder_plan(clean_products_df(spark, root), clean_inventory_df(spark, root))


def bronze_vendor_review(spark: SparkSession, root: str) -> DataFrame:
    """Bronze-tier suppliers with orders, for contract renegotiation."""
    return reports.bronze_vendor_review(star(spark, root))


def supplier_delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and quarter: on-time rate against the declared one, and whether
    the supplier's tier still matches its deliveries."""
    return reports.supplier_delivery_drift(typed_purchase_orders(spark, root),
                                           clean_suppliers_df(spark, root))


def sourcing_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per product: dependence on its main supplier, that supplier's risk, revenue at stake."""
    return reports.sourcing_concentration(typed_purchase_orders(spark, root),
                                          clean_products_df(spark, root), dim_suppliers(spark, root))


def days_of_supply_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per product: spread of days of supply over its snapshots."""
    return spread_plan(clean_inventory_df(spark, root))


def stock_cover_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products whose latest stock cover is shorter than a reorder takes."""
    return cover_plan(clean_products_df(spark, root), clean_suppliers_df(spark, root),
                      clean_inventory_df(spark, root))


def lane_transit_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier country and mode: transit-day mean and spread."""
    return reports.lane_transit_spread(star(spark, root))
