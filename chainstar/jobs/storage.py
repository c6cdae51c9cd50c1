"""Storage jobs: snapshots, the stored star, views, checked publishing, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.operators import audits
from chainstar.operators import dimensions as dims
from chainstar.plans import aggregates, pipeline, reports
from chainstar.plans.cleaning import clean_all
from chainstar.plans.star import (
    build_star,
    fact_from_sources,
    lines_from_sources,
    store_fact,
    typed_orders_with_prices,
)
from chainstar.sources import layout, lookups
from chainstar.sources.publish import publish, register_views
from chainstar.sources.raw import load_sources
from chainstar.sources.storage import new_run_dir


def snapshot_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the five raw tables into a new run folder."""
    return pipeline.snapshot_tables(load_sources(spark, root), new_run_dir(spark, "snapshots"))


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole pipeline into a new run folder; rows written per table."""
    stored = pipeline.build_star_schema(spark, load_sources(spark, root),
                                        new_run_dir(spark, "star"))
    return pipeline.written_table_counts(spark, stored)


def publish_star_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the typed orders, the dimensions and the fact as SQL views."""
    sources = load_sources(spark, root)
    cleaned = clean_all(sources)
    star = build_star(sources)
    return register_views(spark, {
        "typed_purchase_orders": dims.typed_orders(cleaned.orders),
        "dim_products": star.dim_products,
        "dim_suppliers": star.dim_suppliers,
        "dim_date": star.dim_date,
        "fact_supply_chain": star.fact,
    })


def expected_fact_rows(spark: SparkSession, sources) -> int:
    """Fact size predicted from match counts, without building the fan-out."""
    cleaned = clean_all(sources)
    fan = audits.fanout_orders(dims.typed_orders(cleaned.orders), cleaned.incidents,
                               cleaned.inventory)
    return int(fan.agg({"fact_rows": "sum"}).first()[0] or 0)


def checked_publish_fact(spark: SparkSession, root: str) -> DataFrame:
    """Publish a new fact version only if its row count is positive and equals
    the count predicted from the inputs."""
    sources = load_sources(spark, root)
    expected = expected_fact_rows(spark, sources)
    rows, passed, current = publish(
        fact_from_sources(sources), new_run_dir(spark, "fact_versions"),
        check=lambda written: 0 < expected == written.count())
    return spark.createDataFrame([(rows, passed, current)],
                                 "fact_rows bigint, checks_passed boolean, current_rows bigint")


def write_partitioned_fact(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact by month, sorted by product key and order id; rows per month."""
    stored = store_fact(lines_from_sources(load_sources(spark, root)), new_run_dir(spark, "fact_by_month"))
    return layout.month_counts(stored)


def build_aggregate_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the additive fact totals by month, category and country."""
    return pipeline.aggregate_table(build_star(load_sources(spark, root)),
                                    new_run_dir(spark, "aggregate_table"))


def stored_star_report(spark: SparkSession, root: str) -> DataFrame:
    """Store the star, open it again by its location alone, and report 2024 per
    quarter and supplier tier from the stored tables."""
    path = new_run_dir(spark, "stored_star")
    pipeline.store_star(build_star(load_sources(spark, root)), path)
    return reports.delivery_by_quarter_and_tier(pipeline.open_star(spark, path), year=2024)


STAR_QUESTIONS = (
    ("gross_margin_pct", "product_category", {"calendar_year": [2024]}),
    ("on_time_delivery_rate", "supplier_country", {}),
    ("logistics_defect_rate", "calendar_quarter", {"calendar_year": [2025]}),
    ("perfect_order_rate", "brand_name", {}),
    ("on_time_delivery_rate", "product_category", {"order_status": ["delivered"]}),
)
"""Measure, group and slicers of the questions that ``star_query_from_aggregates`` answers."""


def star_query_from_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Store the star and its monthly aggregates, and answer each question from the smaller
    of the two that suffices."""
    base = new_run_dir(spark, "answers")
    pipeline.store_star(build_star(load_sources(spark, root)), base)
    star = pipeline.open_star(spark, base)
    parts = aggregates.store_aggregates(spark, star, f"{base}/aggregates")
    out = None
    for number, (measure, group, where) in enumerate(STAR_QUESTIONS, 1):
        found, source = aggregates.answer(star, parts, [measure], [group], where)
        rows = found.select(F.lit(number).alias("query_no"), F.col(group).cast("string").alias("group_value"),
                            F.col(measure).alias("value"), F.lit(source).alias("answered_from"))
        out = rows if out is None else out.unionByName(rows)
    return out


def lookup_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store the typed orders once and find those of the last order, product and supplier
    id and of the latest day in it."""
    columns = ("order_id", "product_id", "supplier_id", "order_date", "quantity_ordered", "order_status")
    orders = typed_orders_with_prices(load_sources(spark, root)).select(*columns)
    stored = lookups.store_for_lookups(orders, new_run_dir(spark, "order-lookups"))
    keys = {"order": "order_id", "product": "product_id", "supplier": "supplier_id", "date": "order_date"}
    last = stored.agg(*(F.max(c).alias(c) for c in keys.values())).first()
    out = None
    for name, column in keys.items():
        rows = lookups.lookup(stored, column, last[column]).select(F.lit(name).alias("lookup"), *columns)
        out = rows if out is None else out.unionByName(rows)
    return out
