"""Prices in force, planning reports, removed rows, open orders and aggregates against
plain Python over the same tables."""

import bisect
import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chainstar.jobs import cleaning, planning, star, storage
from chainstar.operators.prices import with_prices_in_force
from chainstar.plans import aggregates, pipeline, reports
from chainstar.plans.star import Star, build_star
from chainstar.sources import layout
from chainstar.sources.raw import load_sources, read_price_list, read_raw
from chainstar.sources.schemas import RAW_KEYS
from chainstar.sources.storage import new_run_dir
from chainstar.streaming.open_orders import OpenOrders, known_ids, latest_states, open_orders, start_open_order_stream
from tests.builders import small_warehouse, table


def rows(df):
    return [r.asDict() for r in df.collect()]


def numbers(values):
    return [math.nan if v is None else float(v) for v in values]


@pytest.fixture(scope="module")
def typed(spark, odd):
    return rows(star.typed_purchase_orders(spark, odd))


@pytest.fixture(scope="module")
def products(spark, odd):
    return {r["product_id"]: r for r in rows(cleaning.clean_products(spark, odd))}


def test_orders_take_the_price_in_force(spark, odd, typed, products):
    first = {}
    for r in rows(read_price_list(spark, odd)):
        if r["effective_date"]:
            key = r["product_id"], r["effective_date"][:10]
            if key not in first or r["ingest_seq"] < first[key]["ingest_seq"]:
                first[key] = r
    listed = defaultdict(list)
    for (product, day), r in sorted(first.items(), key=lambda i: i[0][1]):
        listed[product].append((dt.date.fromisoformat(day), r))
    wanted = {}
    for o in typed:
        known = listed.get(o["product_id"], [])
        at = bisect.bisect_right([d for d, _ in known], o["order_date"]) - 1
        day, source = known[at] if at >= 0 else (None, products.get(o["product_id"], {}))
        amounts = [source.get(c) for c in ("unit_cost", "unit_price")]
        if day:
            amounts = [max(a or Decimal(0), Decimal(0)) for a in amounts]
        many = o["quantity_ordered"]
        cost, revenue = (None if a is None or many is None else a * many for a in amounts)
        wanted[o["order_id"]] = (day, *amounts, cost, revenue, None if cost is None else revenue - cost)
    found = planning.order_time_financials(spark, odd).collect()
    assert len(found) == len(typed) and {r[0]: tuple(r[1:]) for r in found} == wanted
    assert sum(w[0] is not None for w in wanted.values()) > len(typed) // 2


def test_prices_on_the_edges_of_periods(spark):
    """Made-up revisions: two on one day, one in the middle of a month, one after all orders."""
    D = Decimal
    listed = spark.createDataFrame(
        [("P", "2024-01-10", D(1), D(2), 5), ("P", "2024-01-10 08:00:00", D(9), D(9), 6), ("P", "", D(8), D(8), 1),
         ("P", "2024-01-20", None, D(-3), 2), ("P", "2031-01-01", D(7), D(7), 3), (None, "2023-01-01", D(6), D(6), 4)],
        "product_id string, effective_date string, unit_cost decimal(18,4), unit_price decimal(18,4), ingest_seq long")
    days = ["2024-01-09", "2024-01-10", "2024-01-19", "2024-01-20", "2024-06-30"]
    orders = spark.createDataFrame([(str(i), "P", dt.date.fromisoformat(d)) for i, d in enumerate(days)]
                                   + [("n", None, dt.date(2024, 2, 1)), ("q", "Q", dt.date(2024, 2, 1))],
                                   "order_id string, product_id string, order_date date")
    found = {r.order_id: r.listed_cost for r in
             with_prices_in_force(orders, listed, orders.select("order_date")).collect()}
    assert found == {"0": None, "1": 1, "2": 1, "3": 0, "4": 0, "n": None, "q": None}
    none = with_prices_in_force(orders.limit(0), listed, orders.limit(0).select("order_date"))
    assert none.count() == 0


def test_safety_stock_equals_a_full_calendar(spark, odd, typed, products):
    first, last = min(o["order_date"] for o in typed), max(o["order_date"] for o in typed)
    days = [first + dt.timedelta(d) for d in range((last - first).days + 1)]
    demand, leads = defaultdict(Counter), defaultdict(list)
    for o in typed:
        demand[o["product_id"]][o["order_date"]] += o["quantity_ordered"] or 0
        if o["actual_delivery_date"] and o["actual_delivery_date"] >= o["order_date"]:
            leads[o["product_id"]].append((o["actual_delivery_date"] - o["order_date"]).days)
    found = {r["product_id"]: r for r in rows(planning.safety_stock_plan(spark, odd))}
    assert set(found) == set(demand) & set(products)
    for product, r in found.items():
        per_day, wait, known = [demand[product][d] for d in days], leads[product], products[product]
        m, s = statistics.fmean(per_day), statistics.stdev(per_day)
        mean, spread = ((statistics.fmean(wait), statistics.stdev(wait)) if len(wait) > 1
                        else (known["lead_time_days"], 0))
        needed = 1.645 * math.sqrt(mean * s**2 + m**2 * spread**2)
        level = known["safety_stock_level"]
        assert numbers(list(r.values())[1:]) == pytest.approx(numbers(
            [m, s, mean, spread, needed, m * mean + needed, level,
             None if level is None else (level - needed) * float(known["unit_cost"])]), rel=1e-9, nan_ok=True)


def test_freight_savings_equal_a_search(spark, odd, typed):
    country = {r["supplier_id"]: r["supplier_country"] for r in rows(cleaning.clean_suppliers(spark, odd))}
    lanes = defaultdict(lambda: defaultdict(lambda: [0, 0, Decimal(0), 0, 0]))
    for o in typed:
        if ((o["quantity_ordered"] or 0) > 0 and (o["shipping_cost"] or 0) > 0 and o["carrier_name"] is not None
                and o["shipping_mode"] is not None and country.get(o["supplier_id"]) is not None):
            own = lanes[country[o["supplier_id"]], o["shipping_mode"]][o["carrier_name"]]
            known = o["actual_delivery_date"] is not None and o["promised_delivery_date"] is not None
            for i, v in enumerate((1, o["quantity_ordered"], o["shipping_cost"], known,
                                   known and o["actual_delivery_date"] <= o["promised_delivery_date"])):
                own[i] += v
    wanted = {}
    for lane, carriers in lanes.items():
        rate = {c: Fraction(v[4], v[3]) if v[3] else None for c, v in carriers.items()}
        price = {c: Fraction(v[2]) / v[1] for c, v in carriers.items()}
        for c, v in carriers.items():
            options = [b for b in carriers if rate[c] is not None and carriers[b][3] >= 10 and rate[b] >= rate[c]]
            best = min(options, key=lambda b: (price[b], b), default=None)
            saving = max(0.0, float(Fraction(v[2]) - v[1] * price[best])) if best else 0.0
            wanted[(*lane, c)] = (*v[:3], float(price[c]), v[3], None if rate[c] is None else float(rate[c]),
                                  best, saving)
    found = {tuple(r[:3]): tuple(r[3:]) for r in planning.freight_savings_by_lane(spark, odd).collect()}
    assert set(found) == set(wanted)
    for key, row in found.items():
        assert row[6] == wanted[key][6]
        own = wanted[key]
        assert numbers((*row[:6], row[7])) == pytest.approx(numbers((*own[:6], own[7])), rel=1e-9, abs=1e-6,
                                                            nan_ok=True)
    assert any(r[7] > 0 for r in found.values())


def test_removed_and_surviving_rows_add_up(spark, odd, typed):
    found = rows(planning.quarantine_removed_rows(spark, odd))
    by_row = {(r["table_name"], r["ingest_seq"]): r for r in found}
    assert len(by_row) == len(found)
    known = {t: {r[f"{t[:-1]}_id"] for r in rows(read_raw(spark, odd, t))} for t in ("products", "suppliers")}
    for name, keys in RAW_KEYS.items():
        first = {}
        for r in sorted(rows(read_raw(spark, odd, name)), key=lambda r: r["ingest_seq"]):
            kept = first.setdefault(tuple(r[k] for k in keys), r)
            reason, instead = None, None
            if kept is not r:
                same = {**kept, "ingest_seq": 0} == {**r, "ingest_seq": 0}
                reason, instead = "exact_copy" if same else "changed_copy", kept["ingest_seq"]
            elif name in ("purchase_orders", "inventory_status"):
                if r["product_id"] is not None and r["product_id"] not in known["products"]:
                    reason = "unknown_product"
                elif name == "purchase_orders":
                    if r["supplier_id"] is not None and r["supplier_id"] not in known["suppliers"]:
                        reason = "unknown_supplier"
                    elif not r["order_date"]:
                        reason = "missing_order_date"
            removed = by_row.pop((name, r["ingest_seq"]), {"reason": None, "kept_ingest_seq": None})
            assert (removed["reason"], removed["kept_ingest_seq"]) == (reason, instead)
    assert not by_row and {r["reason"] for r in found} == {
        "exact_copy", "changed_copy", "unknown_product", "unknown_supplier", "missing_order_date"}


def test_open_orders_follow_the_last_row_whatever_the_batches(spark, odd):
    sources = load_sources(spark, odd)
    orders = sources.purchase_orders
    last = {}
    for r in sorted(rows(orders.where("order_id is not null")), key=lambda r: r["ingest_seq"]):
        last[r["order_id"]] = r
    known = {t: {r[f"{t[:-1]}_id"] for r in rows(sources.table(t))} for t in ("products", "suppliers")}
    wanted = {i: r["ingest_seq"] for i, r in last.items()
              if r["order_status"] is not None
              and r["order_status"].strip(" ").lower() not in ("delivered", "cancelled")
              and r["product_id"] in {None, *known["products"]} and r["supplier_id"] in {None, *known["suppliers"]}}
    for waves, merge_every in ((1, 8), (5, 2)):
        base = new_run_dir(spark, "test-open-orders")
        cuts = sorted(r["ingest_seq"] for r in last.values())[::max(1, len(last) // waves)][1:]
        for low, high in zip([-1, *cuts], [*cuts, 1 << 60], strict=True):
            orders.where((F.col("ingest_seq") > low) & (F.col("ingest_seq") <= high)).coalesce(1).write.mode(
                "append").parquet(f"{base}/inbox")
            start_open_order_stream(spark, f"{base}/inbox", sources, base, merge_every=merge_every).awaitTermination()
        found = rows(open_orders(spark, base))
        assert len(found) == len(wanted) and {r["order_id"]: r["ingest_seq"] for r in found} == wanted


def test_orders_close_reopen_and_survive_repeated_batches(spark):
    """Made-up order histories, one list of statuses a batch."""
    sources = small_warehouse(spark)
    base = new_run_dir(spark, "test-reopened")
    ids, stored = known_ids(sources, f"{base}/ids"), OpenOrders(f"{base}/open", merge_every=2)
    batches = [dict(A="pending", B="shipped", C="delivered"), dict(A="delivered", B="on_hold"),
               dict(A=" In_Transit ", C=None), dict(B="Cancelled", D="pending"), dict(D=None, A="pending")]
    seen = []
    for number, states in enumerate(batches):
        rows_ = [dict(order_id=o, product_id="P1", supplier_id="S1", order_status=s, ingest_seq=10 * number + i)
                 for i, (o, s) in enumerate(states.items())]
        batch = latest_states(table(spark, "purchase_orders", rows_), ids)
        for _ in range(2):  # as after a failure before the batch was committed
            stored.apply(batch, number)
        seen.append({r["order_id"]: r["order_status"] for r in rows(stored.current(spark))})
    assert seen == [{"A": "pending", "B": "shipped"}, {"B": "on_hold"}, {"A": "in_transit", "B": "on_hold"},
                    {"A": "in_transit", "D": "pending"}, {"A": "pending"}]
    kept = spark.read.parquet(f"{base}/open/merged").where("batch_id = 3")
    assert {r.order_id for r in kept.collect()} == {"A", "D"}


@pytest.fixture(scope="module")
def stored_star(spark, odd):
    base = new_run_dir(spark, "test-aggregates")
    pipeline.store_star(build_star(load_sources(spark, odd)), base)
    opened = pipeline.open_star(spark, base)
    return opened, aggregates.store_aggregates(spark, opened, f"{base}/aggregates"), f"{base}/aggregates"


def test_aggregates_answer_as_the_fact_does(spark, odd, stored_star):
    opened, parts, _ = stored_star
    for measure, group, where in storage.STAR_QUESTIONS:
        found, source = aggregates.answer(opened, parts, [measure], [group], where)
        direct = reports.star_query(opened, [measure], by=[group], where=where)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, direct.collect()))
        read = found._jdf.queryExecution().executedPlan().toString()
        assert ("date_sk" in read or "order_id" in read or "binary_" in read) == (source == "fact")
    assert not aggregates.covered(["week_of_year"], {}) and aggregates.covered([], {"calendar_year": [2024]})


def test_only_refreshed_months_of_the_aggregates_change(spark, stored_star):
    opened, parts, path = stored_star
    before = {tuple(r) for r in parts.collect()}
    months = ["2024-03", "2024-05"]
    fact = opened.fact.where("month(date_sk) <> 5").withColumn("quantity_ordered", F.lit(2))
    changed = Star(fact=fact, dim_products=opened.dim_products, dim_suppliers=opened.dim_suppliers,
                   dim_date=None, calendar_covers_fact=True)
    after = {tuple(r) for r in aggregates.refresh_aggregates(spark, changed, path, months).collect()}
    at = parts.columns.index(layout.PERIOD)
    assert {r for r in before if r[at] not in months} == {r for r in after if r[at] not in months}
    assert {r[at] for r in after if r[at] in months} == {"2024-03"}
    wanted = {tuple(r) for r in reports.aggregate_parts(changed, {layout.PERIOD: ["2024-03"]}).select(
        parts.columns).collect()}
    assert {r for r in after if r[at] == "2024-03"} == wanted
