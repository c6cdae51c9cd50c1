"""Small raw tables built in tests. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from chainstar.sources.raw import Sources
from chainstar.sources.schemas import RAW_SCHEMAS

D = Decimal

PRODUCT_DEFAULTS = dict(product_name=" Widget ", product_category="Tools",
                        product_sub_category="Hand", brand_name="acme", unit_cost=D("1"),
                        unit_price=D("2"), reorder_point=10, safety_stock_level=5,
                        lead_time_days=3, is_perishable=False, storage_requirement="dry",
                        weight_kg=D("1.5"), dimensions_cm="10x10x10", supplier_id="S1")
SUPPLIER_DEFAULTS = dict(supplier_name="Supplier ", supplier_category="Parts",
                         supplier_country="china", supplier_city="xi'an", supplier_rating=D("4"),
                         contract_status="Active", payment_terms="net 45", risk_score=10,
                         lead_time_variance_days=2, on_time_delivery_rate=D("0.9"),
                         minimum_order_quantity=10)
ORDER_DEFAULTS = dict(order_date="2024-01-01", promised_delivery_date="2024-01-05",
                      actual_delivery_date="2024-01-05", quantity_ordered=1, quantity_received=1,
                      quantity_damaged=0, order_status="delivered", shipping_mode="air",
                      carrier_name="dhl", shipping_cost=D("1"), tracking_number="T",
                      customs_clearance_status="cleared")
INVENTORY_DEFAULTS = dict(stock_on_hand=1, stock_allocated=0, stock_in_transit=0,
                          maximum_capacity_stock=100, days_of_supply_remaining=D("3"))
INCIDENT_DEFAULTS = dict(financial_loss_amount=D("1"), impact_level="Low",
                         root_cause_category="Weather")

DEFAULTS = {"products": PRODUCT_DEFAULTS, "suppliers": SUPPLIER_DEFAULTS,
            "purchase_orders": ORDER_DEFAULTS, "inventory_status": INVENTORY_DEFAULTS,
            "delivery_incidents": INCIDENT_DEFAULTS}


def table(spark: SparkSession, name: str, rows: list[dict]):
    """Rows in load order; unspecified columns take the defaults above and
    ingest_seq is the position (1-based) unless given."""
    schema = RAW_SCHEMAS[name]
    full = []
    for i, row in enumerate(rows, start=1):
        values = {**DEFAULTS[name], "ingest_seq": i, **row}
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    return Sources(**{name: table(spark, name, tables.get(name, [])) for name in RAW_SCHEMAS})


def small_warehouse(spark: SparkSession) -> Sources:
    """Three products, three suppliers, five orders, one snapshot, two incidents."""
    return sources(
        spark,
        products=[dict(product_id="P1", unit_cost=D("100"), unit_price=D("140")),
                  dict(product_id="P1", unit_cost=D("1"), unit_price=D("2")),
                  dict(product_id="P2", unit_cost=D("-5"), unit_price=D("50"))],
        suppliers=[dict(supplier_id="S1", risk_score=25, on_time_delivery_rate=D("0.96"),
                        lead_time_variance_days=2),
                   dict(supplier_id="S2", risk_score=None, on_time_delivery_rate=None,
                        lead_time_variance_days=3),
                   dict(supplier_id="S3", risk_score=120, on_time_delivery_rate=D("0.88"),
                        lead_time_variance_days=None)],
        purchase_orders=[
            dict(order_id="O1", product_id="P1", supplier_id="S1", order_date="2024-01-01",
                 promised_delivery_date="2024-01-05", actual_delivery_date="2024-01-05",
                 quantity_ordered=10, quantity_received=10, quantity_damaged=0,
                 shipping_cost=D("20")),
            dict(order_id="O2", product_id="P1", supplier_id="S2", order_date="2024-01-03",
                 promised_delivery_date="2024-01-01", actual_delivery_date="2024-01-02",
                 quantity_ordered=5, quantity_received=4, quantity_damaged=1,
                 shipping_cost=None),
            dict(order_id="O3", product_id="P2", supplier_id="S1", order_date="2024-01-06",
                 promised_delivery_date="", actual_delivery_date="", quantity_ordered=4,
                 quantity_received=None, quantity_damaged=None, shipping_cost=None),
            dict(order_id="O4", product_id="P9", supplier_id="S1", order_date="2024-02-01",
                 promised_delivery_date="2024-02-05", actual_delivery_date="2024-02-05",
                 quantity_ordered=1, quantity_received=1, quantity_damaged=0,
                 shipping_cost=D("1")),
            dict(order_id="O5", product_id="P1", supplier_id="S1", order_date="",
                 promised_delivery_date="2024-01-05", actual_delivery_date="2024-01-05",
                 quantity_ordered=1, quantity_received=1, quantity_damaged=0,
                 shipping_cost=D("1")),
        ],
        inventory_status=[dict(snapshot_date="2024-01-01", product_id="P1", stock_on_hand=7)],
        delivery_incidents=[dict(incident_id="I1", order_id="O1", financial_loss_amount=D("30")),
                            dict(incident_id="I2", order_id="O1",
                                 financial_loss_amount=D("70"))],
    )
