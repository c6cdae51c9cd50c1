"""Star queries and the dashboard reports built on them.

``star_query`` answers any of the ten measures by any fact or dimension
attributes under any slicers. Filters on a dimension reach the fact through
its key and never another dimension; the risk index lives on the supplier
dimension, so only supplier slicers move it.

Plan shape (eager aggregation): the fact is first aggregated into the
additive measure parts per (dimension keys needed, fact attributes asked for),
which Spark does partially inside each task before any shuffle. Only those
per-key parts are joined to the (column-pruned, pre-filtered) dimensions and
then rolled up to the requested groups. So the plan costs one scan plus one small
shuffle per level whatever the fact's size, and a hot key collapses to one row
per task.

Two things would leave about as many parts as fact rows: single days beside
another key, and products by suppliers. So calendar attributes are derived before
the first aggregation unless only the calendar is asked for, and a query of product
and supplier attributes looks up the products first, row by row. Its parts are
then one per supplier and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainstar.functions import measures as M
from chainstar.functions.tiers import supplier_tier
from chainstar.operators.dimensions import (
    DIM_DATE_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    DIM_SUPPLIER_COLUMNS,
    calendar_attributes,
)
from chainstar.operators.fact import FACT_COLUMNS, flag_columns
from chainstar.plans.star import Star
from chainstar.sources.layout import PERIOD

DIMENSIONS = {
    "products": ("product_sk", DIM_PRODUCT_COLUMNS),
    "suppliers": ("supplier_sk", DIM_SUPPLIER_COLUMNS),
    "date": ("date_sk", DIM_DATE_COLUMNS),
}


def _dim_frame(star: Star, dim: str) -> DataFrame:
    return {"products": star.dim_products, "suppliers": star.dim_suppliers,
            "date": star.dim_date}[dim]


def attribute_home(attr: str) -> str:
    """'fact' or the dimension that owns ``attr`` (fact columns win)."""
    if attr in FACT_COLUMNS:
        return "fact"
    for dim, (key, cols) in DIMENSIONS.items():
        if attr in cols and attr != key:
            return dim
    raise KeyError(f"unknown attribute {attr!r}")


def slicer(col: str, values) -> Column:
    """A slicer: a list of allowed values, or a Column predicate on ``col``."""
    if isinstance(values, Column):
        return values
    return F.col(col).isin(*values)


MONTH_ATTRIBUTES = ("calendar_year", "calendar_quarter", "month_numerical", PERIOD)
"""Calendar attributes that every day of a month shares."""


def _prune_months(fact: DataFrame, where: Mapping[str, Sequence]) -> DataFrame:
    """Apply calendar slicers to the month column of a fact stored by month, so
    that Spark reads only the months they leave."""
    attributes = calendar_attributes("_month_start")
    for attr in MONTH_ATTRIBUTES:
        if attr in where:
            columns = fact.columns
            fact = (fact.withColumn("_month_start", F.to_date(F.concat(PERIOD, F.lit("-01"))))
                    .withColumn(attr, attributes[attr]).filter(slicer(attr, where[attr])).select(columns))
    return fact


def star_parts(star: Star, by: Sequence[str] = (), where: Mapping[str, Sequence] | None = None,
               extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Additive measure parts (plus ``extra`` additive sums) per ``by`` group.

    Groups without fact rows are absent; fact rows whose key finds no
    dimension row carry NULL attributes (and fail any slicer on them).
    """
    where = dict(where or {})
    extra = dict(extra or {})
    homes = {a: attribute_home(a) for a in list(by) + list(where)}
    dims_needed = sorted({h for h in homes.values() if h != "fact"})
    fact_by = [a for a in by if homes[a] == "fact"]

    fact = star.fact
    for attr, values in where.items():
        if homes[attr] == "fact":
            fact = fact.filter(slicer(attr, values))
    if PERIOD in fact.columns:
        fact = _prune_months(fact, where)
    if len(dims_needed) > 1 and "date" in dims_needed and star.calendar_covers_fact:
        fact = _with_attributes(star, fact, "date", homes, where)
        dims_needed.remove("date")
        fact_by += [a for a in by if homes[a] == "date"]
    if {"products", "suppliers"} <= set(dims_needed):
        fact = _with_attributes(star, fact, "products", homes, where)
        dims_needed.remove("products")
        fact_by += [a for a in by if homes[a] == "products"]
    keys = [DIMENSIONS[d][0] for d in dims_needed]
    first = M.part_aggregations() + [c.alias(n) for n, c in extra.items()]
    parts = fact.groupBy(*keys, *fact_by).agg(*first)
    for dim in dims_needed:
        parts = _with_attributes(star, parts, dim, homes, where)
    rollup = M.part_rollups() + [F.sum(n).alias(n) for n in extra]
    return parts.groupBy(*by).agg(*rollup)


def _with_attributes(star: Star, rows: DataFrame, dim: str, homes: Mapping[str, str],
                     where: Mapping[str, Sequence]) -> DataFrame:
    """Add the attributes of ``homes`` that ``dim`` owns to rows with its key, and apply its slicers."""
    key, _ = DIMENSIONS[dim]
    attrs = sorted({a for a, h in homes.items() if h == dim})
    if dim == "date" and star.calendar_covers_fact:
        # Every fact date has its calendar row, and calendar attributes are
        # functions of the date.
        derived = calendar_attributes(key)
        rows = rows.withColumns({a: derived[a] for a in attrs})
        for attr in attrs:
            if attr in where:
                rows = rows.filter(slicer(attr, where[attr]))
        return rows
    table = _dim_frame(star, dim).select(F.col(key).alias("_dim_key"), *attrs)
    filtered = False
    for attr in attrs:
        if attr in where:
            table = table.filter(slicer(attr, where[attr]))
            filtered = True
    if dim == "date":
        # The calendar has one row per day of the order span: its size is
        # bounded by the span, not by the data, so it is always broadcast.
        table = F.broadcast(table)
    return rows.join(table, rows[key] == table["_dim_key"], "inner" if filtered else "left").drop("_dim_key")


def supplier_risk(star: Star, by: Sequence[str] = (),
                  where: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Risk index per group of supplier attributes, under supplier slicers only."""
    suppliers = star.dim_suppliers
    for attr, values in (where or {}).items():
        if attribute_home(attr) == "suppliers":
            suppliers = suppliers.filter(slicer(attr, values))
    return suppliers.groupBy(*by).agg(M.risk_index_aggregation())


def star_query(star: Star, measures: Sequence[str], by: Sequence[str] = (),
               where: Mapping[str, Sequence] | None = None,
               derive: Mapping[str, Column] | None = None) -> DataFrame:
    """Any measures by any attributes under slicers ``where``.

    ``where`` maps an attribute to the values it may take (``isin``) or to a
    Column predicate on that attribute only, e.g.
    ``{"calendar_year": F.col("calendar_year") >= 2024}``; slicers combine
    with AND. ``derive`` adds caller expressions computed after aggregation.
    """
    by = list(by)
    fact_measures = [m for m in measures if m in M.FACT_MEASURES]
    supplier_measures = [m for m in measures if m in M.SUPPLIER_MEASURES]
    unknown = set(measures) - set(fact_measures) - set(supplier_measures)
    if unknown:
        raise KeyError(f"unknown measures {sorted(unknown)}")
    supplier_by = [a for a in by if attribute_home(a) == "suppliers"]

    if fact_measures:
        out = star_parts(star, by, where).select(*by, *[M.finish(m) for m in fact_measures])
        if supplier_measures:
            risk = supplier_risk(star, supplier_by, where)
            if supplier_by:
                risk = risk.withColumnsRenamed({a: f"_risk_{a}" for a in supplier_by})
                cond = None
                for a in supplier_by:
                    c = out[a].eqNullSafe(risk[f"_risk_{a}"])
                    cond = c if cond is None else cond & c
                out = out.join(risk, cond, "left").drop(*[f"_risk_{a}" for a in supplier_by])
            else:
                out = out.withColumn("supply_chain_risk_index",
                                     risk.select("supply_chain_risk_index").scalar())
    else:
        if any(attribute_home(a) != "suppliers" for a in by):
            raise ValueError("supplier-only measures can only be grouped by supplier attributes")
        out = supplier_risk(star, by, where)
    if supplier_measures:
        out = out.select(*by, *fact_measures, *[M.finish_supplier(m) for m in supplier_measures])
    out = out.select(*by, *measures)
    if derive:
        out = out.withColumns(dict(derive))
    return out


# Dashboard slicers: supplier country, calendar year and order status.
DASHBOARD_SLICERS = {
    "supplier_country": ("CHINA", "VIETNAM"),
    "calendar_year": (2024,),
    "order_status": ("delivered", "in_transit"),
}


def sliced_kpis(star: Star, slicers: Mapping[str, Sequence] = DASHBOARD_SLICERS) -> DataFrame:
    return star_query(star, M.ALL_MEASURES, where=slicers)


def category_quantity(star: Star, year: int = 2024) -> DataFrame:
    return (star_query(star, ["total_quantity_ordered"], by=["product_category"],
                       where={"calendar_year": [year]})
            .withColumnRenamed("total_quantity_ordered", "TotalQty"))


def category_quantity_with_share(star: Star, year: int = 2024) -> DataFrame:
    """Category quantities plus each category's share of the year's units,
    added after aggregation (the year total is a scalar subquery)."""
    cats = category_quantity(star, year)
    total = cats.agg(F.sum("TotalQty")).scalar()
    share = F.when(F.col("TotalQty").isNull(), F.lit(None).cast("double")).otherwise(
        M.ratio(F.col("TotalQty"), total))
    return cats.withColumn("qty_share", share)


def quantity_trend(star: Star) -> DataFrame:
    return star_query(star, ["total_quantity_ordered"], by=["calendar_year", "calendar_quarter"])


def margin_by_category(star: Star) -> DataFrame:
    return star_query(star, ["total_expected_revenue", "total_supply_chain_cost",
                             "gross_margin_pct"], by=["product_category"])


def kpi_cards(star: Star, where: Mapping[str, Sequence] | None = None) -> DataFrame:
    return star_query(star, ["total_quantity_ordered", "on_time_delivery_rate",
                             "gross_margin_pct", "supply_chain_risk_index"], where=where)


def monthly_kpi_trend(star: Star) -> DataFrame:
    return star_query(star, M.FACT_MEASURES, by=["financial_period_code"])


def supplier_scorecard(star: Star) -> DataFrame:
    """Suppliers with at least one fact row: tier, risk category, rates."""
    by = ["supplier_id", "supplier_name", "supplier_tier", "risk_category"]
    return (star_parts(star, by).filter(F.col("supplier_id").isNotNull())
            .select(*by, "fact_rows", M.finish("total_quantity_ordered"),
                    M.finish("on_time_delivery_rate"), M.finish("logistics_defect_rate"),
                    M.finish("perfect_order_rate")))


def bronze_vendor_review(star: Star) -> DataFrame:
    """Bronze-tier suppliers with orders: their volume and delivered on-time
    rate, the list a buyer takes into contract renegotiation."""
    by = ["supplier_id", "supplier_name", "supplier_country", "risk_category"]
    parts = star_parts(star, by, where={"supplier_tier": ["Restricted Bronze Vendor"]})
    return (parts.filter(F.col("supplier_id").isNotNull())
            .select(*by, "fact_rows", M.finish("total_quantity_ordered"),
                    M.finish("on_time_delivery_rate"), M.finish("logistics_defect_rate")))


def lane_transit_spread(star: Star) -> DataFrame:
    """Per supplier country and shipping mode: delivered rows, mean and sample
    standard deviation of actual transit days, and mean promised days.

    Count, sum and sum of squares are additive, so the fact is still reduced
    per supplier key before the supplier join; the spread is computed from the
    rolled-up moments.
    """
    actual = F.col("actual_transit_duration_days").cast("double")
    promised = F.col("contractual_transit_duration_days").cast("double")
    parts = star_parts(star, ["supplier_country", "shipping_mode"], extra={
        "_n": F.count(actual), "_s": F.sum(actual), "_ss": F.sum(actual * actual),
        "_pn": F.count(promised), "_ps": F.sum(promised)})
    n, total, squares = F.col("_n"), F.col("_s"), F.col("_ss")
    variance = F.try_divide(squares - total * total / n, n - 1)
    return (parts.filter(n > 0).select(
        "supplier_country", "shipping_mode", n.alias("delivered_rows"),
        (total / n).alias("mean_actual_transit_days"),
        # Rounding can leave a tiny negative variance for identical values.
        F.sqrt(F.when(variance.isNotNull(), F.greatest(variance, F.lit(0.0))))
        .alias("stddev_actual_transit_days"),
        F.try_divide(F.col("_ps"), F.col("_pn")).alias("mean_promised_transit_days")))


def carrier_performance(star: Star) -> DataFrame:
    transit = F.col("actual_transit_duration_days")
    parts = star_parts(star, ["carrier_name", "shipping_mode"], extra={
        "_transit_sum": F.sum(transit).cast("bigint"),
        "_transit_n": F.count(transit),
    })
    return parts.select(
        "carrier_name", "shipping_mode", "fact_rows",
        M.finish("total_quantity_ordered"), M.finish("on_time_delivery_rate"),
        M.finish("logistics_defect_rate"),
        F.try_divide(F.col("_transit_sum").cast("double"),
                     F.col("_transit_n").cast("double")).alias("avg_actual_transit_days"))


def customs_disruption_by_country(star: Star) -> DataFrame:
    parts = star_parts(star, ["supplier_country"], extra={
        "disrupted_rows": F.sum("binary_customs_disrupted").cast("bigint")})
    return parts.select("supplier_country", "fact_rows", "disrupted_rows",
                        M.ratio(F.col("disrupted_rows"), F.col("fact_rows"))
                        .alias("disruption_rate"))


def incident_loss_by_root_cause(star: Star) -> DataFrame:
    parts = star_parts(star, ["disruption_root_cause", "disruption_severity_index"], extra={
        "total_financial_loss": F.sum("disruption_financial_loss").cast("decimal(38,4)")})
    return parts.select("disruption_root_cause", "disruption_severity_index", "fact_rows",
                        F.col("total_financial_loss").cast("decimal(38,4)")
                        .alias("total_financial_loss"))


def price_tier_mix(star: Star) -> DataFrame:
    parts = star_parts(star, ["price_tier", "margin_category"])
    return parts.select("price_tier", "margin_category", "fact_rows",
                        M.finish("total_quantity_ordered"), M.finish("total_expected_revenue"),
                        M.finish("gross_margin_pct"))


def cumulative_monthly_cost(star: Star) -> DataFrame:
    """Monthly cost and its year-to-date running total (restarts each January).

    The window is partitioned by calendar year over at most twelve monthly
    rows per partition.
    """
    monthly = star_parts(star, ["financial_period_code"]).select(
        "financial_period_code", F.col("supply_chain_cost").alias("monthly_cost"))
    year = Window.partitionBy(F.substring("financial_period_code", 1, 4)).orderBy(
        "financial_period_code").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_cost", F.sum("monthly_cost").over(year).cast("decimal(38,4)"))


def yearly_category_growth(star: Star) -> DataFrame:
    """Units per category and year against the same category's previous year.

    The prior year is a range frame of exactly one year back inside each
    category partition: NULL when that year has no rows.
    """
    yearly = star_query(star, ["total_quantity_ordered"], by=["product_category", "calendar_year"])
    prior = Window.partitionBy("product_category").orderBy("calendar_year").rangeBetween(-1, -1)
    out = yearly.withColumn("prior_year_quantity",
                            F.sum("total_quantity_ordered").over(prior).cast("bigint"))
    growth = F.try_divide((F.col("total_quantity_ordered") - F.col("prior_year_quantity"))
                          .cast("double"), F.col("prior_year_quantity").cast("double"))
    return out.withColumn("growth_pct", growth)


def top_suppliers_by_defect_rate(star: Star, k: int = 10, min_units: int = 1000) -> DataFrame:
    """The ``k`` matched suppliers with the highest damaged-unit rate among those
    with at least ``min_units`` units ordered; ties by supplier id.

    A distributed top-k (each task keeps its best ``k``) followed by ranking
    the at most ``k`` survivors.
    """
    parts = star_parts(star, ["supplier_id"]).filter(F.col("supplier_id").isNotNull())
    units = F.col("quantity_ordered")
    damaged = F.coalesce(F.col("units_damaged"), F.lit(0)).cast("bigint")
    ranked = (parts.filter(units >= min_units)
              .select("supplier_id", units.alias("total_quantity_ordered"),
                      damaged.alias("total_units_damaged"),
                      M.ratio(damaged, units).alias("logistics_defect_rate"))
              .orderBy(F.col("logistics_defect_rate").desc(), F.col("supplier_id").asc())
              .limit(k))
    order = Window.orderBy(F.col("logistics_defect_rate").desc(), F.col("supplier_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("defect_rank"),
                         "supplier_id", "total_quantity_ordered", "total_units_damaged",
                         "logistics_defect_rate")


def supplier_lead_time_reliability(star: Star) -> DataFrame:
    actual = F.col("actual_transit_duration_days")
    per_key = star.fact.groupBy("supplier_sk").agg(
        F.count(actual).alias("delivered_rows"),
        F.avg(actual).alias("mean_actual_transit_days"),
        F.stddev_samp(actual).alias("stddev_actual_transit_days"),
        F.avg("contractual_transit_duration_days").alias("mean_contractual_transit_days"))
    dims = star.dim_suppliers.select("supplier_sk", "supplier_id",
                                     F.col("lead_time_variance_days").alias("declared_variance_days"))
    return (per_key.filter(F.col("delivered_rows") > 0)
            .join(dims, "supplier_sk")
            .select("supplier_id", "delivered_rows", "mean_actual_transit_days",
                    "stddev_actual_transit_days", "mean_contractual_transit_days",
                    "declared_variance_days"))


def supplier_delivery_drift(typed_orders: DataFrame, clean_suppliers: DataFrame) -> DataFrame:
    """Per supplier and quarter: delivered on-time rate against the declared one.

    Only orders with both delivery dates count, each once. ``tier_mismatch``
    marks quarters whose deliveries would earn another tier than the declared
    rate gives. Orders are counted per supplier before they meet the suppliers.
    """
    on_time = flag_columns()["binary_is_on_time"]
    counts = typed_orders.where(on_time.isNotNull()).groupBy(
        "supplier_id", F.year("order_date").alias("calendar_year"),
        F.quarter("order_date").alias("calendar_quarter")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum(on_time).alias("on_time_orders"))
    suppliers = clean_suppliers.select("supplier_id", F.col("on_time_delivery_rate").alias("declared_rate"),
                                       supplier_tier().alias("declared_tier"))
    rate = M.ratio(F.col("on_time_orders"), F.col("delivered_orders"))
    delivered_tier = supplier_tier("on_time_orders", of="delivered_orders")
    return counts.join(suppliers, "supplier_id").select(
        "supplier_id", "calendar_year", "calendar_quarter", "delivered_orders", "on_time_orders",
        rate.alias("on_time_rate"), "declared_rate",
        (rate - F.col("declared_rate").cast("double")).alias("rate_change"),
        "declared_tier", delivered_tier.alias("delivered_tier"),
        (F.col("declared_tier") != delivered_tier).alias("tier_mismatch"))


def delivery_by_quarter_and_tier(star: Star, year: int = 2024) -> DataFrame:
    """Volume, margin and delivery quality of a year per quarter and supplier tier."""
    by = ["calendar_quarter", "supplier_tier"]
    return star_parts(star, by, where={"calendar_year": [year]}).select(
        *by, "fact_rows", *[M.finish(m) for m in M.FACT_MEASURES if m != "total_units_damaged"])


def sourcing_concentration(typed_orders: DataFrame, clean_products: DataFrame,
                           dim_suppliers: DataFrame) -> DataFrame:
    """Per product: how its ordered units spread over suppliers, and what the main one carries.

    ``concentration`` is the sum of squared unit shares. Orders are summed per
    product and supplier before they meet either table, so a hot product costs
    one row per supplier. Ties for the main supplier go to the smallest id.
    """
    units = F.col("units")
    square = units.cast("decimal(19,0)") * units.cast("decimal(19,0)")
    pairs = (typed_orders.where("quantity_ordered > 0").groupBy("product_id", "supplier_id")
             .agg(F.sum("quantity_ordered").alias("units"))
             .join(dim_suppliers.select("supplier_id", "risk_category"), "supplier_id"))
    spread = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("supplier_count"), F.sum("units").alias("total_quantity_ordered"),
        F.sum(square).cast("double").alias("_squares"),
        F.min(F.struct((-units).alias("minus_units"), "supplier_id", "risk_category")).alias("_main"))
    total, main = F.col("total_quantity_ordered").cast("double"), -F.col("_main.minus_units")
    return spread.join(clean_products.select("product_id", "unit_price"), "product_id").select(
        "product_id", "supplier_count", "total_quantity_ordered",
        F.col("_main.supplier_id").alias("main_supplier_id"),
        (main.cast("double") / total).alias("main_supplier_share"),
        (F.col("_squares") / (total * total)).alias("concentration"),
        F.col("_main.risk_category").alias("main_risk_category"),
        (main * F.col("unit_price")).cast("decimal(38,4)").alias("exposed_revenue"))


def combine(*frames: DataFrame) -> DataFrame:
    """Append extracts by column name; columns missing from one extract are NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def aggregate_parts(star: Star, where: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Additive parts per month, product category and supplier country."""
    parts = star_parts(star, ["financial_period_code", "product_category", "supplier_country"], where)
    return parts.select("financial_period_code", "product_category", "supplier_country",
                        *M.PARTS)


def measures_from_parts(parts: DataFrame, measures: Sequence[str],
                        by: Sequence[str] = ()) -> DataFrame:
    """Answer fact measures from stored additive parts (an aggregate table):
    sums of the parts per ``by`` group, then the usual finishers. Equals the
    measure over the same fact rows."""
    unknown = set(measures) - set(M.FACT_MEASURES)
    if unknown:
        raise KeyError(f"not answerable from fact parts: {sorted(unknown)}")
    return parts.groupBy(*by).agg(*M.part_rollups()).select(
        *by, *[M.finish(m) for m in measures])
