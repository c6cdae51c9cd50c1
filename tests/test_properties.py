"""Laws the jobs must keep, checked by brute force on small or odd inputs."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from chainstar.functions import measures as M
from chainstar.operators import audits, sketches
from chainstar.operators.dedup import keep_first
from chainstar.operators.dimensions import typed_orders
from chainstar.plans import pipeline, reports
from chainstar.plans.cleaning import clean_all
from chainstar.plans.star import build_star, fact_from_sources
from chainstar.sources import layout
from chainstar.sources.csv_export import cell_profile, read_csv_export, write_csv_export
from chainstar.sources.publish import publish, read_current, register_views
from chainstar.sources.raw import load_sources, read_raw
from chainstar.sources.schemas import RAW_KEYS, RAW_SCHEMAS
from chainstar.sources.storage import new_run_dir
from chainstar.streaming import incidents as incident_streams
from chainstar.streaming import orders as order_streams

from tests.builders import D, sources, table


def multiset(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


@pytest.fixture(scope="module")
def odd_sources(spark, odd):
    return load_sources(spark, odd)


@pytest.mark.parametrize("name", list(RAW_SCHEMAS))
def test_dedup_is_idempotent_subset(spark, odd_sources, name):
    raw = odd_sources.table(name)
    once = keep_first(raw, RAW_KEYS[name])
    assert multiset(keep_first(once, RAW_KEYS[name])) == multiset(once)
    assert once.exceptAll(raw).count() == 0
    assert once.count() == raw.select(*RAW_KEYS[name]).distinct().count()


def test_result_does_not_depend_on_partitioning(spark, odd_sources):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = multiset(fact_from_sources(odd_sources))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = multiset(fact_from_sources(odd_sources))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_fact_rows_equal_predicted_fanout(spark, odd_sources):
    cleaned = clean_all(odd_sources)
    fan = audits.fanout_orders(typed_orders(cleaned.orders), cleaned.incidents, cleaned.inventory)
    assert fan.agg(F.sum("fact_rows")).first()[0] == fact_from_sources(odd_sources).count()


def test_calendar_has_no_gaps(spark, odd_sources):
    days = build_star(odd_sources).dim_date.select("date_sk")
    lo, hi, n = days.agg(F.min("date_sk"), F.max("date_sk"), F.count("*")).first()
    assert n == (hi - lo).days + 1


def test_additive_measures_sum_across_groups(spark, odd_sources):
    star = build_star(odd_sources)
    whole = reports.star_query(star, ["total_quantity_ordered", "total_supply_chain_cost"]).first()
    monthly = reports.monthly_kpi_trend(star).agg(F.sum("total_quantity_ordered"),
                                                   F.sum("total_supply_chain_cost")).first()
    assert tuple(whole) == tuple(monthly)


def test_aggregate_table_recomputes_measures(spark, odd_sources):
    star = build_star(odd_sources)
    stored = pipeline.aggregate_table(star, new_run_dir(spark, "test_aggregate"))
    rolled = reports.measures_from_parts(stored, M.FACT_MEASURES)
    direct = reports.star_query(star, M.FACT_MEASURES)
    assert multiset(rolled) == multiset(direct)
    by_country = reports.measures_from_parts(stored, M.FACT_MEASURES, by=["supplier_country"])
    direct = reports.star_query(star, M.FACT_MEASURES, by=["supplier_country"])
    assert multiset(by_country) == multiset(direct)


def test_csv_round_trip(spark, odd):
    base = new_run_dir(spark, "test_csv")
    for name in RAW_SCHEMAS:
        src = read_raw(spark, odd, name)
        write_csv_export(src, f"{base}/{name}")
        back = read_csv_export(spark, f"{base}/{name}", name)
        assert multiset(back) == multiset(src)
        assert cell_profile(back, name).first() == cell_profile(src, name).first()


def test_csv_malformed_number_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    header = ",".join(f.name for f in RAW_SCHEMAS["delivery_incidents"].fields)
    # Made-up export line whose loss amount is not a number.
    path.write_text(f"{header}\nI1,O1,twelve,Low,Weather,1\n")
    with pytest.raises(Exception):
        read_csv_export(spark, str(path), "delivery_incidents").collect()


def test_checked_publish_keeps_previous_on_failure(spark):
    root = new_run_dir(spark, "test_publish")
    good = spark.range(5)
    assert publish(good, root, check=lambda w: w.count() == 5) == (5, True, 5)
    bad = spark.range(3)
    assert publish(bad, root, check=lambda w: w.count() == 5) == (3, False, 5)
    assert read_current(spark, root).count() == 5


def test_views_can_be_registered_twice(spark):
    views = {"tiny_a": spark.range(2), "tiny_b": spark.range(3)}
    register_views(spark, views)
    counts = {r.view_name: r.row_count for r in register_views(spark, views).collect()}
    assert counts == {"tiny_a": 2, "tiny_b": 3}


def test_partitioned_layout_round_trip(spark, odd_sources):
    fact = fact_from_sources(odd_sources)
    stored = layout.write_layout(fact, new_run_dir(spark, "test_layout"))
    assert multiset(stored.drop(layout.PERIOD)) == multiset(fact)
    wrong = stored.filter(F.col(layout.PERIOD) != F.date_format("date_sk", "yyyy-MM")).count()
    assert wrong == 0


def _orders_in(months):
    rows = []
    for i, (month, day) in enumerate(months):
        rows.append(dict(order_id=f"O{i}", product_id="P1", supplier_id="S1",
                         order_date=f"2025-{month:02d}-{day:02d}",
                         promised_delivery_date=f"2025-{month:02d}-{day:02d}",
                         actual_delivery_date=f"2025-{month:02d}-{day:02d}"))
    return rows


def test_incremental_refresh_replaces_only_window_months(spark):
    products = [dict(product_id="P1")]
    suppliers = [dict(supplier_id="S1")]
    old = sources(spark, products=products, suppliers=suppliers,
                  purchase_orders=_orders_in([(5, 1), (11, 2), (12, 3)]))
    path = new_run_dir(spark, "test_refresh")
    layout.write_layout(fact_from_sources(old), path)
    # The November order is gone from the new load and a December order is added;
    # a late May order arrives too but May lies outside the window.
    new = sources(spark, products=products, suppliers=suppliers,
                  purchase_orders=_orders_in([(5, 1), (12, 3), (12, 20), (5, 9)]))
    out = pipeline.refresh_fact(spark, new, path, dt.date(2025, 12, 31), days=90)
    months = sorted(r[0] for r in out.select(layout.PERIOD).collect())
    assert months == ["2025-05", "2025-12", "2025-12"]
    assert not os.path.exists(path.replace("file:", "") + "/financial_period_code=2025-11")


def test_refresh_window():
    assert pipeline.refresh_window(dt.date(2025, 12, 31), 90) == (dt.date(2025, 10, 1),
                                                                  dt.date(2025, 12, 31))


def _stage(df, inbox, chunks):
    for part in chunks:
        df.filter(part).coalesce(1).write.mode("append").parquet(inbox)


def test_order_stream_survives_restart(spark):
    # Copies of O1 arrive in a later file with another status; the first copy wins.
    raw = table(spark, "purchase_orders", [
        dict(order_id="O1", product_id="P1", supplier_id="S1", order_status="pending"),
        dict(order_id="O2", product_id="P1", supplier_id="S1"),
        dict(order_id="O1", product_id="P1", supplier_id="S1", order_status="delivered"),
        dict(order_id=None, product_id="P1", supplier_id="S1"),
        dict(order_id=None, product_id="P1", supplier_id="S1", quantity_ordered=9),
        dict(order_id="O3", product_id="P1", supplier_id="S1", order_date="2023-01-01"),
    ])
    statics = sources(spark, products=[dict(product_id="P1")],
                      suppliers=[dict(supplier_id="S1")],
                      delivery_incidents=[dict(incident_id="I1", order_id="O1"),
                                          dict(incident_id="I2", order_id="O1")])
    statics = statics.replace(purchase_orders=raw)
    work = new_run_dir(spark, "test_stream")
    inbox = f"{work}/inbox"
    seq = F.col("ingest_seq")
    _stage(raw, inbox, [seq <= 2, (seq > 2) & (seq <= 3)])
    order_streams.start_order_fact_stream(spark, inbox, statics, work).awaitTermination()
    _stage(raw, inbox, [(seq > 3) & (seq <= 4), seq > 4])
    order_streams.start_order_fact_stream(spark, inbox, statics, work).awaitTermination()
    assert multiset(order_streams.stream_fact(spark, work)) == multiset(
        fact_from_sources(statics))
    order_streams.start_daily_kpi_stream(spark, inbox, statics, f"{work}/kpi").awaitTermination()
    kpis = {r.date_sk: r.fact_rows for r in order_streams.daily_kpis(spark, f"{work}/kpi").collect()}
    assert kpis == {dt.date(2024, 1, 1): 4, dt.date(2023, 1, 1): 1}


def test_incident_stream_counts_first_copies(spark):
    raw = table(spark, "delivery_incidents", [
        dict(incident_id="I1", order_id="O1", root_cause_category=" Weather "),
        dict(incident_id="I2", order_id="O1", root_cause_category="WEATHER",
             financial_loss_amount=None),
        dict(incident_id="I1", order_id="O9", root_cause_category="weather",
             financial_loss_amount=D("500")),
        dict(incident_id="I3", order_id=None, root_cause_category=None),
    ])
    work = new_run_dir(spark, "test_incident_stream")
    seq = F.col("ingest_seq")
    _stage(raw, f"{work}/inbox", [seq <= 1, seq == 2])
    incident_streams.start_incident_loss_stream(spark, f"{work}/inbox", work).awaitTermination()
    _stage(raw, f"{work}/inbox", [seq >= 3])
    incident_streams.start_incident_loss_stream(spark, f"{work}/inbox", work).awaitTermination()
    got = {r.cause: (r.incidents, r.total_loss, r.orders_hit)
           for r in incident_streams.incident_losses(spark, work).collect()}
    assert got == {"weather": (2, D("1"), 1), "unknown": (1, D("1"), 0)}


def test_quantiles_within_rank_tolerance(spark, odd_sources):
    fact = fact_from_sources(odd_sources)
    got = sketches.quantiles_by(fact, "carrier_name", "actual_transit_duration_days").collect()
    exact = {}
    for r in fact.filter(F.col("actual_transit_duration_days").isNotNull()).select(
            "carrier_name", "actual_transit_duration_days").collect():
        exact.setdefault(r[0], []).append(r[1])
    for row in got:
        values = sorted(exact[row.carrier_name])
        n = len(values)
        assert row.delivered_rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_and_distinct_counts(spark, odd_sources):
    orders = clean_all(odd_sources).orders
    rows = orders.filter(F.col("product_id").isNotNull() & F.col("quantity_ordered").isNotNull())
    units = {r[0]: r[1] for r in rows.groupBy("product_id").agg(F.sum("quantity_ordered")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in
           sketches.heavy_hitters(orders, "product_id", "quantity_ordered").collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.009 * total and abs(u - units[p]) <= 0.001 * total
               for p, u in got.items())
    est = sketches.approx_distinct_by(orders, "supplier_id", "product_id", "n").collect()
    exact = {r[0]: r[1] for r in orders.filter(F.col("supplier_id").isNotNull())
             .groupBy("supplier_id").agg(F.countDistinct("product_id")).collect()}
    assert {r.supplier_id for r in est} == set(exact)
    for r in est:
        assert abs(r.n - exact[r.supplier_id]) <= max(1, 0.1 * exact[r.supplier_id])


def test_stored_star_equals_lazy_star(spark, odd_sources):
    stored = pipeline.build_star_schema(spark, odd_sources, new_run_dir(spark, "test_star"))
    lazy = build_star(odd_sources)
    assert multiset(stored.star.fact) == multiset(lazy.fact)
    assert multiset(stored.star.dim_date) == multiset(lazy.dim_date)
    assert multiset(stored.tables["clean_purchase_orders"]) == multiset(
        clean_all(odd_sources).orders)


def test_hot_key_copies_do_not_change_the_fact(spark, odd_sources):
    orders = odd_sources.purchase_orders
    n = orders.count()
    top = orders.agg(F.max("ingest_seq")).first()[0]
    some = orders.filter(F.col("order_id").isNotNull()).orderBy("ingest_seq").first()
    # Made-up later re-exports: half a table's worth of copies of one order and
    # of a NULL-id order, each with another status and quantity.
    copies = spark.range(n // 2).select(
        *[F.lit(some[c]).cast(orders.schema[c].dataType).alias(c) for c in orders.columns
          if c not in ("order_status", "quantity_ordered", "ingest_seq", "order_id")],
        F.when(F.col("id") % 2 == 0, F.lit(some.order_id)).alias("order_id"),
        F.lit("cancelled").alias("order_status"),
        (F.col("id") % 7).cast("int").alias("quantity_ordered"),
        (F.col("id") + top + 1).alias("ingest_seq"),
    ).select(*orders.columns)
    skewed = odd_sources.replace(purchase_orders=orders.unionByName(copies))
    original = fact_from_sources(odd_sources)
    assert multiset(fact_from_sources(skewed)) == multiset(original)
