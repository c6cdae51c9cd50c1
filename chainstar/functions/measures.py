"""The ten supply-chain measures, split into additive parts and finishers.

Every fact measure is a function of seven additive parts (row counts and sums).
Parts can be summed per group at any level and combined again, so a report
aggregates the fact *before* joining dimensions (far fewer rows cross the join)
and an aggregate table can store the parts and recompute every ratio later.

Conventions: sums skip NULLs and are NULL when a group holds no value; a
ratio whose numerator or denominator is zero or NULL is 0; decimal totals stay
exact and are converted to double only for the final division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainstar.functions.tiers import safety_status

PARTS = (
    "fact_rows",
    "quantity_ordered",
    "units_damaged",
    "supply_chain_cost",
    "expected_revenue",
    "on_time_rows",
    "perfect_rows",
)
"""Names of the additive parts, in storage order."""

FACT_MEASURES = (
    "total_quantity_ordered",
    "total_units_damaged",
    "total_supply_chain_cost",
    "total_expected_revenue",
    "gross_margin_pct",
    "on_time_delivery_rate",
    "logistics_defect_rate",
    "perfect_order_rate",
)
"""Measures evaluated over fact rows."""

SUPPLIER_MEASURES = ("supply_chain_risk_index", "supply_chain_safety_status")
"""Measures evaluated over the supplier dimension, not the fact."""

ALL_MEASURES = FACT_MEASURES + SUPPLIER_MEASURES


def part_aggregations() -> list[Column]:
    """First-level aggregation of fact rows into the additive parts."""
    on_time = F.col("binary_is_on_time") == 1
    return [
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("quantity_ordered").cast("bigint").alias("quantity_ordered"),
        F.sum("quantity_damaged").cast("bigint").alias("units_damaged"),
        F.sum(F.coalesce(F.col("shipping_cost"), F.lit(0))
              + F.coalesce(F.col("cost_of_goods_sold"), F.lit(0))
              ).cast("decimal(38,4)").alias("supply_chain_cost"),
        F.sum("gross_expected_revenue").cast("decimal(38,4)").alias("expected_revenue"),
        F.count_if(on_time).alias("on_time_rows"),
        F.count_if(on_time & (F.col("binary_contains_damage") == 0)).alias("perfect_rows"),
    ]


def part_rollups() -> list[Column]:
    """Re-aggregation of already aggregated parts (sums of sums)."""
    out = []
    for name in PARTS:
        total = F.sum(name)
        if name in ("supply_chain_cost", "expected_revenue"):
            total = total.cast("decimal(38,4)")
        else:
            total = total.cast("bigint")
        out.append(total.alias(name))
    return out


def ratio(numerator: Column, denominator: Column) -> Column:
    """num / den as a double; 0 when either side is 0 or NULL."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def finish(name: str) -> Column:
    """Fact measure ``name`` from the part columns of the current row."""
    rows = F.col("fact_rows")
    qty = F.col("quantity_ordered")
    damaged = F.col("units_damaged")
    cost = F.col("supply_chain_cost")
    revenue = F.col("expected_revenue")
    if name == "total_quantity_ordered":
        col = qty
    elif name == "total_units_damaged":
        col = damaged
    elif name == "total_supply_chain_cost":
        col = cost
    elif name == "total_expected_revenue":
        col = revenue
    elif name == "gross_margin_pct":
        col = ratio(revenue - cost, revenue)
    elif name == "on_time_delivery_rate":
        col = ratio(F.col("on_time_rows"), rows)
    elif name == "logistics_defect_rate":
        col = ratio(damaged, qty)
    elif name == "perfect_order_rate":
        col = ratio(F.col("perfect_rows"), rows)
    else:
        raise KeyError(f"unknown fact measure {name!r}")
    return col.alias(name)


def risk_index_aggregation() -> Column:
    """Mean of risk_score / 100 over supplier rows with a score; NULL if none."""
    return F.avg(F.col("risk_score").cast("double") / 100.0).alias("supply_chain_risk_index")


def finish_supplier(name: str) -> Column:
    if name == "supply_chain_risk_index":
        return F.col("supply_chain_risk_index").alias(name)
    if name == "supply_chain_safety_status":
        return safety_status("supply_chain_risk_index").alias(name)
    raise KeyError(f"unknown supplier measure {name!r}")
