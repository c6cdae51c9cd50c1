"""Declared schemas of the five raw ERP exports.

Raw tables are read with these schemas and never with inference. Dates stay
text in the raw layer ('' and NULL are different values there); ``ingest_seq``
is the load position that decides which copy of a repeated key came first.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
"""Unit costs, prices, shipping costs, losses: decimal with four places."""

AMOUNT = T.DecimalType(38, 4)
"""Extended amounts and decimal totals."""


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _struct(
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_sub_category", T.StringType()),
    ("brand_name", T.StringType()),
    ("unit_cost", MONEY),
    ("unit_price", MONEY),
    ("reorder_point", T.IntegerType()),
    ("safety_stock_level", T.IntegerType()),
    ("lead_time_days", T.IntegerType()),
    ("is_perishable", T.BooleanType()),
    ("storage_requirement", T.StringType()),
    ("weight_kg", MONEY),
    ("dimensions_cm", T.StringType()),
    ("supplier_id", T.StringType()),
    ("ingest_seq", T.LongType()),
)

SUPPLIERS = _struct(
    ("supplier_id", T.StringType()),
    ("supplier_name", T.StringType()),
    ("supplier_category", T.StringType()),
    ("supplier_country", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_rating", MONEY),
    ("contract_status", T.StringType()),
    ("payment_terms", T.StringType()),
    ("risk_score", T.IntegerType()),
    ("lead_time_variance_days", T.IntegerType()),
    ("on_time_delivery_rate", MONEY),
    ("minimum_order_quantity", T.IntegerType()),
    ("ingest_seq", T.LongType()),
)

PURCHASE_ORDERS = _struct(
    ("order_id", T.StringType()),
    ("product_id", T.StringType()),
    ("supplier_id", T.StringType()),
    ("order_date", T.StringType()),
    ("promised_delivery_date", T.StringType()),
    ("actual_delivery_date", T.StringType()),
    ("quantity_ordered", T.IntegerType()),
    ("quantity_received", T.IntegerType()),
    ("quantity_damaged", T.IntegerType()),
    ("order_status", T.StringType()),
    ("shipping_mode", T.StringType()),
    ("carrier_name", T.StringType()),
    ("shipping_cost", MONEY),
    ("tracking_number", T.StringType()),
    ("customs_clearance_status", T.StringType()),
    ("ingest_seq", T.LongType()),
)

INVENTORY_STATUS = _struct(
    ("snapshot_date", T.StringType()),
    ("product_id", T.StringType()),
    ("stock_on_hand", T.IntegerType()),
    ("stock_allocated", T.IntegerType()),
    ("stock_in_transit", T.IntegerType()),
    ("maximum_capacity_stock", T.IntegerType()),
    ("days_of_supply_remaining", MONEY),
    ("ingest_seq", T.LongType()),
)

DELIVERY_INCIDENTS = _struct(
    ("incident_id", T.StringType()),
    ("order_id", T.StringType()),
    ("financial_loss_amount", MONEY),
    ("impact_level", T.StringType()),
    ("root_cause_category", T.StringType()),
    ("ingest_seq", T.LongType()),
)

PRODUCT_PRICES = _struct(
    ("product_id", T.StringType()),
    ("effective_date", T.StringType()),
    ("unit_cost", MONEY),
    ("unit_price", MONEY),
    ("ingest_seq", T.LongType()),
)
"""Price list revisions: the amounts of a product from a day on. Kept beside the five
exports, which every other job needs and this one doesn't."""

RAW_SCHEMAS = {
    "products": PRODUCTS,
    "suppliers": SUPPLIERS,
    "purchase_orders": PURCHASE_ORDERS,
    "inventory_status": INVENTORY_STATUS,
    "delivery_incidents": DELIVERY_INCIDENTS,
}
"""Raw table name -> declared schema, in load order of the pipeline."""

RAW_KEYS = {
    "products": ["product_id"],
    "suppliers": ["supplier_id"],
    "purchase_orders": ["order_id"],
    "inventory_status": ["snapshot_date", "product_id"],
    "delivery_incidents": ["incident_id"],
}
"""Declared business key of each raw table (the raw text, compared exactly)."""
