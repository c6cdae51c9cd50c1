"""Typed views and the three dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.functions.keys import surrogate_key
from chainstar.functions.tiers import margin_category, price_tier, risk_category, supplier_tier

TYPED_PRODUCT_COLUMNS = (
    "product_sk", "product_id", "product_name", "product_category", "product_sub_category",
    "brand_name", "unit_cost", "unit_price", "reorder_point", "safety_stock_level",
    "lead_time_days", "is_perishable", "storage_requirement", "weight_kg", "dimensions_cm",
    "supplier_sk", "supplier_id",
)

TYPED_SUPPLIER_COLUMNS = (
    "supplier_sk", "supplier_id", "supplier_name", "supplier_category", "supplier_country",
    "supplier_city", "supplier_rating", "contract_status", "payment_terms", "risk_score",
    "lead_time_variance_days", "on_time_delivery_rate", "minimum_order_quantity",
)

TYPED_ORDER_COLUMNS = (
    "order_id", "product_id", "supplier_id", "product_sk", "supplier_sk", "order_date",
    "promised_delivery_date", "actual_delivery_date", "quantity_ordered", "quantity_received",
    "quantity_damaged", "order_status", "shipping_mode", "carrier_name", "shipping_cost",
    "tracking_number", "customs_clearance_status",
)

DIM_PRODUCT_COLUMNS = (
    "product_sk", "product_id", "product_name", "product_category", "product_sub_category",
    "brand_name", "unit_cost", "unit_price", "is_perishable", "storage_requirement",
    "reorder_point", "safety_stock_level", "lead_time_days", "weight_kg", "dimensions_cm",
    "price_tier", "margin_category",
)

DIM_SUPPLIER_COLUMNS = (
    "supplier_sk", "supplier_id", "supplier_name", "supplier_category", "supplier_country",
    "supplier_city", "supplier_rating", "contract_status", "payment_terms", "risk_score",
    "minimum_order_quantity", "lead_time_variance_days", "risk_category", "supplier_tier",
)

DIM_DATE_COLUMNS = (
    "date_sk", "calendar_year", "calendar_quarter", "month_numerical", "month_name_expanded",
    "week_of_year", "day_of_week_numerical", "day_name", "is_weekend_flag",
    "financial_period_code",
)

NAME_WIDTH = 9
"""Month and day names are blank-padded to the longest English name."""


def with_keys(df: DataFrame, product: bool = True, supplier: bool = True) -> DataFrame:
    cols = {}
    if product:
        cols["product_sk"] = surrogate_key("product_id")
    if supplier:
        cols["supplier_sk"] = surrogate_key("supplier_id")
    return df.withColumns(cols)


def typed_products(clean_products: DataFrame) -> DataFrame:
    return with_keys(clean_products).select(*TYPED_PRODUCT_COLUMNS)


def typed_suppliers(clean_suppliers: DataFrame) -> DataFrame:
    return with_keys(clean_suppliers, product=False).select(*TYPED_SUPPLIER_COLUMNS)


def typed_orders(clean_orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned orders that have an order date, with both surrogate keys."""
    return (with_keys(clean_orders.filter(F.col("order_date").isNotNull()))
            .select(*TYPED_ORDER_COLUMNS, *extra))


def dim_products(clean_products: DataFrame) -> DataFrame:
    return (with_keys(clean_products, supplier=False)
            .withColumns({"price_tier": price_tier(), "margin_category": margin_category()})
            .select(*DIM_PRODUCT_COLUMNS))


def dim_suppliers(clean_suppliers: DataFrame) -> DataFrame:
    return (with_keys(clean_suppliers, product=False)
            .withColumns({"risk_category": risk_category(),
                          "supplier_tier": supplier_tier()})
            .select(*DIM_SUPPLIER_COLUMNS))


def date_spine(df: DataFrame, column: str, name: str = "date_sk") -> DataFrame:
    """One row per day from the smallest to the largest non-NULL date, both
    included; no rows when there is none. Its size is the number of days in
    the span, independent of the number of input rows."""
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(name))


def calendar_attributes(d: str = "date_sk") -> dict:
    day = F.col(d)
    dow = F.dayofweek(day) - 1
    return {
        "calendar_year": F.year(day),
        "calendar_quarter": F.quarter(day),
        "month_numerical": F.month(day),
        "month_name_expanded": F.rpad(F.date_format(day, "MMMM"), NAME_WIDTH, " "),
        "week_of_year": F.weekofyear(day),
        "day_of_week_numerical": dow,
        "day_name": F.rpad(F.date_format(day, "EEEE"), NAME_WIDTH, " "),
        "is_weekend_flag": dow.isin(0, 6),
        "financial_period_code": F.date_format(day, "yyyy-MM"),
    }


def calendar(df: DataFrame, column: str) -> DataFrame:
    """Calendar rows for every day between the first and last ``column`` date.
    ISO week numbers sit next to the calendar year, so 2023-01-01 is week 52
    of 2023; Sunday is weekday 0."""
    return (date_spine(df, column)
            .withColumns(calendar_attributes())
            .select(*DIM_DATE_COLUMNS))


def dim_date(clean_orders: DataFrame) -> DataFrame:
    """Calendar over the cleaned order dates."""
    return calendar(clean_orders, "order_date")
