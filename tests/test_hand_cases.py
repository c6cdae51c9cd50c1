"""Cases worked out by hand from the cleaning and measure rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainstar.functions import measures as M
from chainstar.functions.keys import surrogate_key
from chainstar.functions.text import title_case
from chainstar.functions.tiers import safety_status
from chainstar.operators import audits
from chainstar.operators.dimensions import dim_date
from chainstar.operators.impute import impute_median
from chainstar.operators.integrity import drop_orphans
from chainstar.operators.repair import type_and_repair_orders
from chainstar.operators.standardize import standardize_products
from chainstar.plans import reports
from chainstar.plans.cleaning import clean_all
from chainstar.plans.star import build_star

from tests.builders import D, small_warehouse, sources, table


@pytest.fixture(scope="module")
def warehouse(spark):
    return build_star(small_warehouse(spark))


def test_fact_rows_and_calendar(warehouse):
    fact = warehouse.fact
    assert fact.count() == 4
    assert sorted(r.order_id for r in fact.collect()) == ["O1", "O1", "O2", "O3"]
    days = warehouse.dim_date.orderBy("date_sk").collect()
    assert [r.date_sk for r in days] == [dt.date(2024, 1, d) for d in range(1, 7)]
    assert [r.date_sk.day for r in days if r.is_weekend_flag] == [6]


def test_order_repairs(warehouse):
    rows = {r.order_id: r for r in warehouse.fact.collect()}
    o2, o3, o1 = rows["O2"], rows["O3"], rows["O1"]
    assert o2.promised_delivery_date == dt.date(2024, 1, 10)
    assert o2.actual_delivery_date == dt.date(2024, 1, 1)
    assert o2.actual_transit_duration_days == -2 and o2.binary_is_on_time == 1
    assert o2.shipping_cost == Decimal("0")
    assert o3.quantity_damaged is None and o3.shipping_cost is None
    assert o3.binary_is_on_time is None and o3.warehouse_backlog_volume is None
    assert o3.net_perfect_fulfillment_volume == 4
    assert o1.net_perfect_fulfillment_volume == 0
    assert o1.snapshot_stock_on_hand == 7 and o2.snapshot_stock_on_hand == 0


def test_orphan_removed_and_undated_order_kept(spark):
    cleaned = clean_all(small_warehouse(spark))
    ids = sorted(r.order_id for r in cleaned.orders.collect())
    assert ids == ["O1", "O2", "O3", "O5"]


def test_orphan_audit_zero(spark, warehouse):
    row = audits.orphan_audit(spark, warehouse.fact, warehouse.dim_products,
                              warehouse.dim_suppliers, warehouse.dim_date).first()
    assert tuple(row) == (0, 0, 0)


def test_measures(warehouse):
    row = reports.star_query(warehouse, M.ALL_MEASURES).first()
    assert row.total_quantity_ordered == 29
    assert row.total_units_damaged == 1
    assert row.total_supply_chain_cost == Decimal("2540")
    assert row.total_expected_revenue == Decimal("3700")
    assert row.gross_margin_pct == pytest.approx(0.313514, abs=1e-6)
    assert row.on_time_delivery_rate == pytest.approx(0.75)
    assert row.perfect_order_rate == pytest.approx(0.5)
    assert row.logistics_defect_rate == pytest.approx(0.034483, abs=1e-6)
    assert row.supply_chain_risk_index == pytest.approx(0.375)
    assert row.supply_chain_safety_status == "🟢 STABLE"


def test_risk_index_ignores_year_and_status_slicers(warehouse):
    rows = reports.star_query(warehouse, ["total_quantity_ordered", "supply_chain_risk_index"],
                              where={"calendar_year": [2024],
                                     "order_status": ["cancelled"]}).collect()
    assert [tuple(r) for r in rows] == [(None, pytest.approx(0.375))]
    cards = reports.kpi_cards(warehouse, where={"calendar_year": [2030]}).first()
    assert cards.total_quantity_ordered is None and cards.on_time_delivery_rate == 0.0
    assert cards.supply_chain_risk_index == pytest.approx(0.375)
    per_country = reports.star_query(warehouse, ["supply_chain_risk_index"],
                                     where={"supplier_country": ["CHINA"]}).first()
    assert per_country.supply_chain_risk_index == pytest.approx(0.375)
    nobody = reports.star_query(warehouse, ["supply_chain_risk_index",
                                            "supply_chain_safety_status"],
                                where={"supplier_country": ["PERU"]}).first()
    assert tuple(nobody) == (None, None)


def test_dimension_tiers(warehouse):
    prods = {r.product_id: r for r in warehouse.dim_products.collect()}
    assert prods["P1"].price_tier == "Mid-Range Tier"
    assert prods["P1"].margin_category == "Medium Margin Profile"
    assert prods["P2"].unit_cost == Decimal("0")
    assert prods["P2"].margin_category == "Low Margin Profile"
    sups = {r.supplier_id: r for r in warehouse.dim_suppliers.collect()}
    assert (sups["S1"].risk_category, sups["S1"].supplier_tier) == ("Low Risk Tier",
                                                                    "Elite Gold Vendor")
    assert (sups["S2"].risk_category, sups["S2"].supplier_tier) == (
        "High Strategic Risk Tier", "Restricted Bronze Vendor")
    assert sups["S3"].risk_score == 50 and sups["S3"].supplier_tier == "Standard Silver Vendor"
    assert sups["S3"].lead_time_variance_days == 2


@pytest.mark.parametrize("parent,kept", [
    (["1"], ["1", None]),
    (["1", None], ["1", "2", None]),
    ([], []),
])
def test_not_in_semantics(spark, parent, kept):
    child = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    par = spark.createDataFrame([(p,) for p in parent], "k string")
    got = [r.k for r in drop_orphans(child, par, "k").collect()]
    assert sorted(got, key=str) == sorted(kept, key=str)


def test_storage_defaults_only_for_null(spark):
    df = table(spark, "products", [dict(product_id="A", storage_requirement=None),
                                   dict(product_id="B", storage_requirement="  ")])
    got = {r.product_id: r.storage_requirement for r in standardize_products(df).collect()}
    assert got == {"A": "ambient", "B": ""}


@pytest.mark.parametrize("city,expected", [
    ("WINSTON-SALEM", "Winston-Salem"), ("cox's bazar", "Cox'S Bazar"), ("łódź", "Łódź"),
    ("st. louis", "St. Louis"), ("xi'an", "Xi'An"), ("", ""), (None, None),
])
def test_title_case(spark, city, expected):
    df = spark.createDataFrame([(city,)], "c string")
    assert df.select(title_case("c").alias("t")).first().t == expected


def test_early_actual_without_promise(spark):
    df = table(spark, "purchase_orders", [
        dict(order_id="A", order_date="2024-01-10", promised_delivery_date=None,
             actual_delivery_date="2024-01-05", shipping_cost=D("-5")),
        dict(order_id="B", order_date="2024-01-10", promised_delivery_date=None,
             actual_delivery_date="2024-01-05", shipping_cost=D("5")),
    ])
    got = {r.order_id: r for r in type_and_repair_orders(df).collect()}
    assert got["A"].actual_delivery_date is None and got["A"].shipping_cost == Decimal("-5")
    assert got["B"].actual_delivery_date == dt.date(2024, 1, 5)


def test_median_all_null_stays_null(spark):
    df = table(spark, "suppliers", [dict(supplier_id="S1", lead_time_variance_days=None),
                                    dict(supplier_id="S2", lead_time_variance_days=None)])
    assert [r.lead_time_variance_days for r in
            impute_median(df, "lead_time_variance_days").collect()] == [None, None]


def test_median_rounds_half_to_even(spark):
    df = table(spark, "suppliers", [dict(supplier_id="S1", lead_time_variance_days=4),
                                    dict(supplier_id="S2", lead_time_variance_days=5),
                                    dict(supplier_id="S3", lead_time_variance_days=None)])
    got = {r.supplier_id: r.lead_time_variance_days
           for r in impute_median(df, "lead_time_variance_days").collect()}
    assert got["S3"] == 4


def test_calendar_first_day_of_2023(spark):
    orders = spark.createDataFrame([(dt.date(2023, 1, 1),)], "order_date date")
    row = dim_date(orders).first()
    assert (row.calendar_year, row.week_of_year, row.day_of_week_numerical) == (2023, 52, 0)
    assert row.day_name == "Sunday   " and row.month_name_expanded == "January  "


def test_surrogate_key(spark):
    df = spark.createDataFrame([("42",), (None,)], "id string")
    assert [r.sk for r in df.select(surrogate_key("id").alias("sk")).collect()] == [
        "a1d0c6e8-3f02-7327-d846-1063f4ac58a6", None]


@pytest.mark.parametrize("index,status", [
    (0.1, "⚪ EXCELLENT OPTIMAL STATE"), (0.25, "🟢 STABLE"), (0.5, "🔴 HIGH ALERT"),
    (None, None)])
def test_safety_status(spark, index, status):
    df = spark.createDataFrame([(index,)], "supply_chain_risk_index double")
    assert df.select(safety_status().alias("s")).first().s == status


def test_markup_exactly_on_threshold(spark):
    src = sources(spark, products=[
        dict(product_id="A", unit_cost=D("0.75"), unit_price=D("1.05")),
        dict(product_id="B", unit_cost=D("100"), unit_price=D("115")),
        dict(product_id="C", unit_cost=D("100"), unit_price=D("250"))])
    got = {r.product_id: (r.margin_category, r.price_tier)
           for r in build_star(src).dim_products.collect()}
    assert got["A"][0] == "Medium Margin Profile"
    assert got["B"][0] == "Low Margin Profile"
    assert got["C"] == ("High Margin Profile", "Premium Tier")


def test_fanout_counts_match_fact(spark, warehouse):
    cleaned = clean_all(small_warehouse(spark))
    from chainstar.operators.dimensions import typed_orders
    fan = audits.fanout_orders(typed_orders(cleaned.orders), cleaned.incidents,
                               cleaned.inventory)
    total = fan.agg(F.sum("fact_rows")).first()[0]
    assert total == warehouse.fact.count() == 4


def test_trim_removes_spaces_only_and_keeps_inner_text(spark):
    from chainstar.operators.standardize import standardize_orders
    df = table(spark, "purchase_orders", [
        dict(order_id="A", order_status=" \\tIn Transit\\t ", customs_clearance_status=""),
        dict(order_id="B", order_status="IN_TRANSIT  ", customs_clearance_status=None)])
    got = {r.order_id: (r.order_status, r.customs_clearance_status)
           for r in standardize_orders(df).collect()}
    assert got == {"A": ("\\tin transit\\t", ""), "B": ("in_transit", "not_applicable")}


def test_null_order_ids_are_one_group(spark):
    from chainstar.operators.dedup import keep_first
    df = table(spark, "purchase_orders", [dict(order_id=None, quantity_ordered=1),
                                          dict(order_id=None, quantity_ordered=2),
                                          dict(order_id="A", quantity_ordered=3)])
    got = sorted((r.order_id is None, r.quantity_ordered)
                 for r in keep_first(df, ["order_id"]).collect())
    assert got == [(False, 3), (True, 1)]


def test_slicer_may_be_a_predicate(warehouse):
    by_list = reports.star_query(warehouse, ["total_quantity_ordered"],
                                 where={"calendar_year": [2024]}).first()
    by_range = reports.star_query(warehouse, ["total_quantity_ordered"],
                                  where={"calendar_year": F.col("calendar_year") >= 2024,
                                         "unit_price": F.col("unit_price") > 100}).first()
    assert by_list.total_quantity_ordered == 29
    assert by_range.total_quantity_ordered == 25


def test_delivery_drift_compares_rates_exactly(spark):
    day, late = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    orders = ([("S1", day, day, day)] * 24 + [("S1", day, day, late)]  # 24 of 25: 0.96
              + [("S1", dt.date(2024, 7, 1), day, late), ("S1", day, day, None)]
              + [("S2", day, day, day), (None, day, day, day), ("unknown", day, day, day)])
    orders = spark.createDataFrame(
        orders, "supplier_id string, order_date date, promised_delivery_date date, actual_delivery_date date"
    ).selectExpr("*", "0 AS quantity_damaged", "'' AS customs_clearance_status")
    suppliers = spark.createDataFrame(
        [("S1", Decimal("0.9600")), ("S2", Decimal("0.8800"))],
        "supplier_id string, on_time_delivery_rate decimal(18,4)")
    rows = reports.supplier_delivery_drift(orders, suppliers).orderBy("supplier_id", "calendar_quarter").collect()
    assert [(r.supplier_id, r.calendar_quarter, r.delivered_orders, r.on_time_orders, r.delivered_tier,
             r.tier_mismatch) for r in rows] == [
        ("S1", 2, 25, 24, "Elite Gold Vendor", False),
        ("S1", 3, 1, 0, "Restricted Bronze Vendor", True),
        ("S2", 2, 1, 1, "Elite Gold Vendor", True)]
    assert rows[2].rate_change == pytest.approx(0.12)


def test_sourcing_concentration_ties_and_single_sources(spark):
    orders = spark.createDataFrame(
        [("A", "S2", 5), ("A", "S1", 2), ("A", "S1", 3), ("B", "S2", 7), ("B", "S2", 0), ("B", "S1", -4),
         ("B", None, 9), ("C", "gone", 1), ("gone", "S1", 1), (None, "S1", 1)],
        "product_id string, supplier_id string, quantity_ordered int")
    products = spark.createDataFrame([("A", Decimal("2.5000")), ("B", Decimal("1.0000")), ("C", None)],
                                     "product_id string, unit_price decimal(18,4)")
    suppliers = spark.createDataFrame([("S1", "low"), ("S2", "high")], "supplier_id string, risk_category string")
    rows = reports.sourcing_concentration(orders, products, suppliers).orderBy("product_id").collect()
    assert [tuple(r) for r in rows] == [
        ("A", 2, 10, "S1", 0.5, 0.5, "low", Decimal("12.5000")),
        ("B", 1, 7, "S2", 1.0, 1.0, "high", Decimal("7.0000"))]
