"""Cleaning, dimensions and the fact on the odd tables, against the same rules in plain Python."""

import datetime as dt
import hashlib
import uuid
from collections import defaultdict
from decimal import Decimal

import pytest

from chainstar.jobs import cleaning, star
from chainstar.sources.raw import read_raw
from chainstar.sources.schemas import RAW_KEYS


def first_rows(spark, root, name):
    """First-loaded raw row of every key, in load order."""
    out = {}
    for r in sorted(read_raw(spark, root, name).collect(), key=lambda r: r.ingest_seq):
        out.setdefault(tuple(r[k] for k in RAW_KEYS[name]), r.asDict())
    return list(out.values())


def day(text):
    return dt.date.fromisoformat(text[:10]) if text else None


def low(text):
    return None if text is None else text.lower().strip(" ")


def key(value):
    return None if value is None else str(uuid.UUID(hashlib.md5(value.encode()).hexdigest()))


def days(end, start):
    return None if end is None else (end - start).days


def times(many, amount):
    return None if many is None or amount is None else many * amount


@pytest.fixture(scope="module")
def plain(spark, odd):
    tables = {name: first_rows(spark, odd, name) for name in RAW_KEYS}
    for p in tables["products"]:
        for amount in ("unit_cost", "unit_price"):
            if p[amount] is None or p[amount] < 0:
                p[amount] = Decimal(0)
    for s in tables["inventory_status"]:
        for level in ("stock_on_hand", "stock_allocated", "stock_in_transit"):
            s[level] = max(s[level] or 0, 0)
    products = {p["product_id"]: p for p in tables["products"]}
    suppliers = {s["supplier_id"] for s in tables["suppliers"]}
    orders = []
    for o in tables["purchase_orders"]:
        ordered, promised, arrived = (day(o[c]) for c in (
            "order_date", "promised_delivery_date", "actual_delivery_date"))
        excess = None not in (o["quantity_damaged"], o["quantity_ordered"]) and (
            o["quantity_damaged"] > o["quantity_ordered"])
        if excess or (o["shipping_cost"] or 0) < 0 or (ordered and promised):
            o["quantity_damaged"] = o["quantity_damaged"] or 0
            o["shipping_cost"] = o["shipping_cost"] or Decimal(0)
            if ordered and arrived and arrived < ordered:
                arrived = promised
            if ordered and promised and promised < ordered:
                promised = ordered + dt.timedelta(7)
        o.update(order_date=ordered, promised_delivery_date=promised, actual_delivery_date=arrived,
                 order_status=low(o["order_status"]), shipping_mode=low(o["shipping_mode"]),
                 carrier_name=None if o["carrier_name"] is None else o["carrier_name"].upper().strip(" "),
                 customs_clearance_status=("not_applicable" if o["customs_clearance_status"] is None
                                           else low(o["customs_clearance_status"])))
        if o["product_id"] in {None, *products} and o["supplier_id"] in {None, *suppliers}:
            orders.append(o)
    return tables, products, orders


def same(found, wanted):
    assert sorted(map(repr, wanted)) == sorted(map(repr, found))


def normal(row):
    return tuple(v.normalize() + 0 if isinstance(v, Decimal) else v for v in row)


def test_cleaned_orders(spark, odd, plain):
    found = cleaning.clean_purchase_orders(spark, odd)
    same(map(normal, found.collect()), [normal(o[c] for c in found.columns) for o in plain[2]])


def test_fact(spark, odd, plain):
    tables, products, orders = plain
    stock, trouble = defaultdict(list), defaultdict(list)
    for s in tables["inventory_status"]:
        if s["product_id"] in products:
            stock[s["product_id"], day(s["snapshot_date"])].append(s)
    for i in tables["delivery_incidents"]:
        trouble[i["order_id"]].append(i)
    wanted = []
    for o in orders:
        at, due, came = o["order_date"], o["promised_delivery_date"], o["actual_delivery_date"]
        if at is None:
            continue
        many, got, broken = (o[f"quantity_{c}"] for c in ("ordered", "received", "damaged"))
        p = products.get(o["product_id"], {"unit_cost": None, "unit_price": None})
        cost, price = times(many, p["unit_cost"]), times(many, p["unit_price"])
        own = [o["order_id"], key(o["product_id"]), key(o["supplier_id"]), at, due, came, many, got, broken,
               *(o[c] for c in ("shipping_cost", "order_status", "shipping_mode", "carrier_name",
                                "customs_clearance_status")),
               cost, price, None if cost is None else price - cost,
               None if None in (many, got) else many - got,
               None if many is None else many - (got or 0) - (broken or 0), days(came, at), days(due, at),
               None if None in (came, due) else int(came <= due), int((broken or 0) > 0),
               int(o["customs_clearance_status"] in ("delayed", "pending_inspection"))]
        for s in stock.get((o["product_id"], at), [{}]):
            levels = [s.get(c) or 0 for c in ("stock_on_hand", "stock_allocated", "stock_in_transit",
                                              "maximum_capacity_stock")]
            levels.append(s.get("days_of_supply_remaining") or Decimal(0))
            for i in (trouble.get(o["order_id"]) if o["order_id"] is not None else None) or [{}]:
                level, cause = i.get("impact_level"), i.get("root_cause_category")
                wanted.append(normal([*own, *levels, i.get("financial_loss_amount") or Decimal(0),
                                      "no_incident" if level is None else level,
                                      "compliant" if cause is None else cause]))
    same(map(normal, star.fact_supply_chain(spark, odd).collect()), wanted)
    audit = star.orphan_audit(spark, odd).first().asDict()
    known_suppliers = {s["supplier_id"] for s in tables["suppliers"]}
    lost = [sum(row[1] not in {key(p) for p in products} for row in wanted),
            sum(row[2] not in {key(s) for s in known_suppliers} for row in wanted), 0]
    assert [audit[f"orphan_{c}_keys"] for c in ("product", "supplier", "date")] == lost


def test_dimension_labels(spark, odd, plain):
    tables, products, orders = plain
    for p in star.dim_products(spark, odd).collect():
        own = products[p.product_id]
        cost, price = own["unit_cost"], own["unit_price"]
        over = (price - cost) / cost if cost else 0
        assert (p.unit_cost, p.unit_price) == (cost, price)
        assert p.price_tier.split()[0] == ("Budget" if price < 50 else "Mid-Range" if price < 250 else "Premium")
        assert p.margin_category.split()[0] == (
            "High" if over > Decimal("0.4") else "Medium" if over > Decimal("0.15") else "Low")
    found = [r.date_sk for r in star.dim_date(spark, odd).collect()]
    dates = [o["order_date"] for o in orders if o["order_date"]]
    assert sorted(found) == [min(dates) + dt.timedelta(i) for i in range((max(dates) - min(dates)).days + 1)]
    for s in cleaning.clean_suppliers(spark, odd).collect():
        own = next(r for r in tables["suppliers"] if r["supplier_id"] == s.supplier_id)
        rating, risk = own["supplier_rating"], own["risk_score"]
        assert s.supplier_rating == (rating if rating is None or 1 <= rating <= 5 else 3)
        assert s.risk_score == (risk if risk is None or 0 <= risk <= 100 else 50)
        assert s.minimum_order_quantity == (100 if own["minimum_order_quantity"] is None
                                            else own["minimum_order_quantity"])
