"""The star schema: three dimensions around the supply-chain fact."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.functions.dates import month_code
from chainstar.functions.keys import surrogate_key
from chainstar.operators import dimensions as dims
from chainstar.operators import fact as facts
from chainstar.operators.dedup import keep_first
from chainstar.operators.integrity import drop_orphans
from chainstar.operators.repair import type_and_repair_orders
from chainstar.operators.standardize import standardize_orders
from chainstar.plans.cleaning import (
    clean_inventory,
    clean_products,
    clean_suppliers,
    dedup,
    remove_order_orphans,
)
from chainstar.sources import layout
from chainstar.sources.raw import Sources
from chainstar.sources.schemas import RAW_KEYS


class Star:
    """Fact and dimensions.

    Members may be given as DataFrames or as functions returning one; a
    function runs on first use only, so a report that never touches a
    dimension never builds (or analyses) its plan.

    ``calendar_covers_fact`` records that the calendar was derived from the
    same cleaned orders as the fact: it spans their first to last order date,
    so every fact date has exactly one calendar row and calendar attributes
    can be computed from ``date_sk`` instead of joined.

    ``fact_lines`` are the fact's rows before their keys and measures are derived,
    if known; storing these moves less data than storing ``fact``.
    """

    _MEMBERS = ("fact", "dim_products", "dim_suppliers", "dim_date", "fact_lines")

    def __init__(self, fact, dim_products, dim_suppliers, dim_date,
                 calendar_covers_fact: bool = False, fact_lines=None):
        self._given = dict(zip(self._MEMBERS, (fact, dim_products, dim_suppliers, dim_date, fact_lines)))
        self._built: dict[str, DataFrame] = {}
        self.calendar_covers_fact = calendar_covers_fact

    def _member(self, name: str) -> DataFrame:
        if name not in self._built:
            value = self._given[name]
            self._built[name] = value() if callable(value) else value
        return self._built[name]

    @property
    def fact(self) -> DataFrame:
        return self._member("fact")

    @property
    def fact_lines(self) -> DataFrame | None:
        return self._member("fact_lines")

    @property
    def dim_products(self) -> DataFrame:
        return self._member("dim_products")

    @property
    def dim_suppliers(self) -> DataFrame:
        return self._member("dim_suppliers")

    @property
    def dim_date(self) -> DataFrame:
        return self._member("dim_date")


def typed_orders_with_prices(sources: Sources) -> DataFrame:
    """Typed orders carrying their product's cleaned cost and price.

    The product orphan check and the price lookup are one join.
    """
    products = clean_products(sources.products)
    orders = (dedup(sources, "purchase_orders")
              .transform(standardize_orders)
              .transform(type_and_repair_orders))
    kept = remove_order_orphans(orders, facts.product_prices(products),
                                dedup(sources, "suppliers"), carry=facts.PRICE_COLUMNS,
                                raw_products=sources.products, raw_suppliers=sources.suppliers)
    return dims.typed_orders(kept, extra=facts.PRICE_COLUMNS)


@dataclass(frozen=True)
class FactInputs:
    """Everything the fact needs besides the orders, already cleaned.

    ``product_lookup`` gives prices and stock per product id; ``dedup_suppliers``
    supplies the supplier ids for the orphan check. The raw tables, when given,
    answer whether the parents are empty or hold a NULL key.
    """

    product_lookup: DataFrame
    dedup_suppliers: DataFrame
    dedup_incidents: DataFrame
    raw_products: DataFrame | None = None
    raw_suppliers: DataFrame | None = None
    stored: bool = False
    """Whether all of it is read from files as it is."""


def fact_inputs(sources: Sources, months: Sequence[str] | None = None) -> FactInputs:
    """Inputs of the fact; with ``months`` ('yyyy-MM'), only stock of these months."""
    # One product frame serves the prices and both orphan checks (its ids are
    # those of the deduplicated products), so Spark plans its shuffle once.
    prices = facts.product_prices(clean_products(sources.products))
    # Copies of a snapshot have the same date, so the month can be picked before they are dropped.
    snapshots = sources.inventory_status
    if months is not None:
        snapshots = snapshots.where(F.substring("snapshot_date", 1, 7).isin(*months))
    stock = clean_inventory(snapshots, prices, raw_products=sources.products)
    return FactInputs(
        product_lookup=facts.product_lookup(prices, stock),
        dedup_suppliers=dedup(sources, "suppliers"),
        dedup_incidents=dedup(sources, "delivery_incidents"),
        raw_products=sources.products,
        raw_suppliers=sources.suppliers,
    )


def order_details(dedup_orders: DataFrame, inputs: FactInputs) -> DataFrame:
    """Cleaned orders, one row each, with their product's prices, the stock snapshots of
    their day and their incidents.

    Shuffle economy on the order stream: deduplication leaves orders hash
    partitioned by order id, so incidents are attached right there and only
    the (small) incident side moves. Cleaning and repair are row-wise. One product
    join then serves the orphan check, the prices and the stock.
    """
    inc = facts.incidents_by_order(inputs.dedup_incidents)
    orders = (dedup_orders.join(inc, dedup_orders["order_id"] == inc["_inc_order_id"], "left")
              .drop("_inc_order_id")
              .transform(standardize_orders)
              .transform(type_and_repair_orders))
    known = drop_orphans(orders, inputs.product_lookup, "product_id", parent_keys_unique=True,
                         carry=(*facts.PRICE_COLUMNS, facts.STOCK), stats_from=inputs.raw_products,
                         spread_by=("ingest_seq",), parent_stored=inputs.stored)
    # Of the product's whole stock history, an order takes only its own day along.
    known = known.withColumn(facts.STOCK, F.try_element_at(F.col(facts.STOCK), F.col("order_date")))
    return drop_orphans(known, inputs.dedup_suppliers, "supplier_id", parent_keys_unique=True,
                        stats_from=inputs.raw_suppliers, spread_by=("ingest_seq",), parent_stored=inputs.stored)


def fact_lines(details: DataFrame) -> DataFrame:
    """The fact's rows before ``finish_fact``: dated orders by incident and stock snapshot."""
    return facts.fan_out(details.filter(F.col("order_date").isNotNull()))


def finish_fact(lines: DataFrame) -> DataFrame:
    """Keys and measures of orders that carry their prices, stock and incidents.

    They are derived after the last exchange: hashed keys don't compress, and every
    exchange would move them along with the orders.
    """
    return lines.transform(dims.with_keys).transform(facts.order_measures).transform(facts.fact_projection)


def arrange_fact(lines: DataFrame) -> DataFrame:
    """The finished fact in its stored order: by month, product key and order id."""
    return layout.arrange(lines, sort=(surrogate_key("product_id"), "order_id"), date_col="order_date",
                          finish=finish_fact)


def store_fact(lines: DataFrame, path: str) -> DataFrame:
    """Store the finished fact by month; returns the stored table (with the month column)."""
    return layout.write_arranged(arrange_fact(lines), path)


def fact_from_parts(dedup_orders: DataFrame, inputs: FactInputs) -> DataFrame:
    """The 32-column fact for already deduplicated raw orders."""
    return finish_fact(fact_lines(order_details(dedup_orders, inputs)))


def lines_from_sources(sources: Sources, months: Sequence[str] | None = None) -> DataFrame:
    """The fact's rows before ``finish_fact``, straight from the raw tables.

    With ``months`` ('yyyy-MM'), only orders of these months. Rows of other months can
    still be the first of their order id, so they take part in the deduplication, but
    only their id, load position and date are moved for it.
    """
    orders = sources.purchase_orders
    if months is not None:
        wanted = F.substring("order_date", 1, 7).isin(*months)
        needed = (*RAW_KEYS["purchase_orders"], "ingest_seq", "order_date")
        orders = orders.withColumns({c: F.when(wanted, F.col(c)) for c in orders.columns if c not in needed})
    lines = fact_lines(order_details(keep_first(orders, RAW_KEYS["purchase_orders"]), fact_inputs(sources, months)))
    return lines if months is None else lines.where(month_code("order_date").isin(*months))


def fact_from_sources(sources: Sources) -> DataFrame:
    """The 32-column fact straight from the raw tables, as one lazy plan."""
    return finish_fact(lines_from_sources(sources))


def build_star(sources: Sources) -> Star:
    """Lazy star over the raw tables.

    The calendar spans the first to the last order date of the cleaned
    orders. Those are exactly the fact's first and last ``date_sk``: the fact
    holds at least one row for every cleaned order that has a date, and no
    other dates. So the calendar is taken from the fact's own plan instead of
    running the order-cleaning plan a second time.
    """
    @functools.cache
    def lines() -> DataFrame:
        return lines_from_sources(sources)

    @functools.cache
    def fact() -> DataFrame:
        return finish_fact(lines())

    return Star(
        fact=fact,
        fact_lines=lines,
        dim_products=lambda: dims.dim_products(clean_products(sources.products)),
        dim_suppliers=lambda: dims.dim_suppliers(clean_suppliers(sources.suppliers)),
        dim_date=lambda: dims.calendar(fact(), "date_sk"),
        calendar_covers_fact=True,
    )


def fact_row_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("fact_row_count"))
