"""Physical plans keep the properties the design relies on."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from chainstar.jobs import reports, star
from chainstar.operators.dedup import keep_first
from chainstar.operators.fact import product_lookup
from chainstar.plans.pipeline import open_star, store_star
from chainstar.plans.reports import aggregate_parts, delivery_by_quarter_and_tier
from chainstar.plans.star import (
    Star,
    arrange_fact,
    build_star,
    fact_from_sources,
    fact_inputs,
    lines_from_sources,
)
from chainstar.sources import layout
from chainstar.sources.raw import Sources, load_sources, read_raw
from chainstar.sources.schemas import RAW_SCHEMAS
from chainstar.sources.storage import new_run_dir
from chainstar.streaming.incremental import FirstLoaded
from tests.builders import small_warehouse, sources


def plan(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


CORE = {
    "fact": lambda s, r: star.fact(s, r),
    "sliced_kpis": reports.sliced_kpis,
    "monthly_kpi_trend": reports.monthly_kpi_trend,
    "supplier_scorecard": reports.supplier_scorecard,
    "yearly_category_growth": reports.yearly_category_growth,
    "reorder_alerts": reports.reorder_alerts,
}


@pytest.mark.parametrize("name", sorted(CORE))
def test_no_python_evaluation(spark, sf001, name):
    text = plan(CORE[name](spark, sf001), "extended")
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def physical_nodes(df, exchanges=False):
    """All nodes of the initial physical plan (before adaptive re-planning)."""
    root = df._jdf.queryExecution().executedPlan()
    if root.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        root = root.initialPlan() if exchanges else root.inputPlan()
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return nodes


def exchanges_of(df, column):
    """Shuffles that move ``column``."""
    return [n for n in physical_nodes(df, exchanges=True) if n.getClass().getSimpleName() == "ShuffleExchangeExec"
            and column in n.output().toString()]


def unbounded_global_windows(df):
    """Windows without a partition key whose input is not a bounded top-k."""
    out = []
    for node in physical_nodes(df):
        if node.getClass().getSimpleName() != "WindowExec" or not node.partitionSpec().isEmpty():
            continue
        child = node.children().apply(0).getClass().getSimpleName()
        if child != "TakeOrderedAndProjectExec":
            out.append(node)
    return out


@pytest.mark.parametrize("name", sorted(CORE) + ["top_suppliers_by_defect_rate"])
def test_no_unpartitioned_window(spark, sf001, name):
    job = CORE.get(name) or getattr(reports, name)
    assert unbounded_global_windows(job(spark, sf001)) == []


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert len(unbounded_global_windows(df)) == 1


def test_first_row_is_limited_before_the_shuffle(spark, sf001):
    text = plan(keep_first(read_raw(spark, sf001, "purchase_orders"), ["order_id"]))
    tree = text.split("\n\n")[0]
    # In the tree, nodes further down run earlier: a limit sits below the exchange.
    assert tree.index("Exchange") < tree.rindex("WindowGroupLimit")
    assert re.search(r"row_number\(\), 1, Partial", text)
    assert re.search(r"row_number\(\), 1, Final", text)


def test_stream_moves_a_batch_once_for_its_keys(spark, sf001):
    orders = read_raw(spark, sf001, "purchase_orders")
    first_loaded = FirstLoaded(new_run_dir(spark, "test_seen"), ["order_id"])
    first_loaded.remember(orders.where("ingest_seq % 7 = 0"), 0)
    new = first_loaded.new_rows(orders, 1)
    incidents = read_raw(spark, sf001, "delivery_incidents").select(F.col("order_id").alias("_id")).distinct()
    joined = new.join(incidents.hint("merge"), new["order_id"] == F.col("_id"), "left")
    assert len(exchanges_of(joined, "carrier_name")) == 1


def test_month_rebuild_moves_other_months_by_key_only(spark, sf001):
    text = plan(lines_from_sources(load_sources(spark, sf001), ["2025-12"]), "extended")
    physical = text[text.index("== Physical Plan =="):]
    assert re.search(r"CASE WHEN \(?substring\(order_date#\d+, 1, 7\) = 2025-12\)? THEN carrier_name", physical)


def test_fact_reads_only_needed_product_columns(spark, sf001):
    text = plan(star.fact(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    product_scans = [s for s in schemas if "unit_price" in s or "reorder_point" in s]
    assert product_scans and all("product_name" not in s for s in product_scans)


def test_month_filter_prunes_stored_fact(spark, sf001):
    stored = layout.write_layout(star.fact(spark, sf001), new_run_dir(spark, "test_prune"))
    text = plan(stored.filter(F.col(layout.PERIOD) == "2024-03"))
    assert re.search(r"PartitionFilters: \[[^\]]*2024-03", text)


def test_reports_aggregate_before_joining_dimensions(spark, sf001):
    text = plan(reports.margin_by_category(spark, sf001), "simple")
    # The fact side is aggregated (partial and final) before the product join,
    # and rolled up again after it.
    assert text.count("HashAggregate(keys=[product_sk") >= 2


def test_null_keys_spread_over_join_partitions(spark):
    from chainstar.operators.integrity import drop_orphans
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled",
                                            "spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        child = spark.range(4000).select(
            F.col("id"), F.when(F.col("id") < 3000, F.lit(None))
            .otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("k"))
        parent = spark.createDataFrame([("k1",), ("k2",)], "k string")
        kept = drop_orphans(child, parent, "k", spread_by=("id",))
        sizes = [r[1] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 3000 + kept.filter(F.col("k").isNotNull()).count()
        assert max(sizes) < 3000 / 2
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_opened_star_reads_only_the_reported_year(spark, odd):
    path, built = new_run_dir(spark, "opened-star"), build_star(load_sources(spark, odd))
    store_star(built, path)
    report = delivery_by_quarter_and_tier(open_star(spark, path))
    assert sorted(map(str, report.collect())) == sorted(map(str, delivery_by_quarter_and_tier(built).collect()))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year\(.*financial_period_code", plan)


def test_joins_do_not_move_hashed_keys(spark):
    rows = {name: spark.createDataFrame([[1 if f.name == "ingest_seq" else None for f in schema]], schema)
            for name, schema in RAW_SCHEMAS.items()}
    lines = fact_from_sources(Sources(**rows))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    last_join = next(i for i, line in enumerate(lines) if "Join " in line)
    assert any("AS product_sk" in line for line in lines[:last_join])
    assert not any("product_sk" in line or "cost_of_goods_sold" in line for line in lines[last_join:])


def empty_sources(spark):
    return Sources(**{name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()})


def test_storing_the_fact_does_not_move_hashed_keys(spark):
    lines = arrange_fact(lines_from_sources(empty_sources(spark)))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    moved = next(i for i, line in enumerate(lines) if "RepartitionByExpression" in line)
    assert any("AS product_sk" in line for line in lines[:moved])
    assert not any("AS product_sk" in line or "AS cost_of_goods_sold" in line for line in lines[moved:])


def test_orders_meet_products_and_stock_in_one_join(spark):
    """A product's prices and its whole stock come with one lookup row per product id."""
    prices = spark.createDataFrame([("a", 1, 2), ("b", 3, 4)], "product_id string, _unit_cost int, _unit_price int")
    stock = spark.createDataFrame(
        [("a", "2024-01-01", 5), ("a", "2024-01-01 08:00", 6), ("a", "2024-01-02", 7), ("c", "2024-01-01", 8), (None, "2024-01-01", 9)],
        "product_id string, snapshot_date string, stock_on_hand int").selectExpr(
        "*", "0 stock_allocated", "0 stock_in_transit", "0 maximum_capacity_stock", "0 days_of_supply_remaining")
    got = {r.product_id: (r._unit_price, sorted(sorted(s.stock_on_hand for s in day) for day in (r._stock or {}).values()))
           for r in product_lookup(prices, stock).collect()}
    assert got == {"a": (2, [[5, 6], [7]]), "b": (4, []), "c": (None, [[8]])}


def test_a_star_is_stored_from_its_unfinished_rows(spark):
    def unused():
        raise AssertionError("the finished fact would move its hashed keys")
    built, path = build_star(empty_sources(spark)), new_run_dir(spark, "unfinished")
    store_star(Star(fact=unused, fact_lines=built.fact_lines, dim_products=built.dim_products,
                    dim_suppliers=built.dim_suppliers, dim_date=None), path)
    assert spark.read.parquet(f"{path}/dim_products").count() == 0


def test_products_are_looked_up_before_the_fact_is_summed_by_supplier(spark):
    parts = aggregate_parts(build_star(small_warehouse(spark)))
    text = parts._jdf.queryExecution().optimizedPlan().toString()
    sums = [keys for keys in re.findall(r"Aggregate \[(.*?)\]", text) if "supplier_sk" in keys]
    assert sums and not any(key in keys for keys in sums for key in ("product_sk", "date_sk", "order_date"))
    rows = {(r.financial_period_code, r.product_category, r.supplier_country):
            (r.fact_rows, r.quantity_ordered, r.on_time_rows) for r in parts.collect()}
    assert rows == {("2024-01", "tools", "CHINA"): (4, 29, 3)}


def test_a_refresh_of_some_months_moves_only_their_stock(spark):
    rows = sources(spark, products=[dict(product_id="P1")], inventory_status=[
        dict(snapshot_date=day, product_id="P1") for day in ("2024-01-31", "2024-02-01", "2024-02-01 08:00", "2024-03-01")])
    found = fact_inputs(rows, ["2024-02"]).product_lookup.first()
    assert {str(day): len(snaps) for day, snaps in found["_stock"].items()} == {"2024-02-01": 2}
