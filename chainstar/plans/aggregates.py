"""Monthly aggregates beside the fact: kept current month by month, and read instead of it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.functions import measures as M
from chainstar.operators.dimensions import calendar_attributes
from chainstar.plans import reports
from chainstar.plans.star import Star
from chainstar.sources import layout
from chainstar.sources.layout import PERIOD

MONTHLY_ATTRIBUTES = (*reports.MONTH_ATTRIBUTES, "month_name_expanded")
COVERED = (*MONTHLY_ATTRIBUTES, "product_category", "supplier_country")
"""Attributes that follow from a row of the aggregates."""


def store_aggregates(spark: SparkSession, star: Star, path: str) -> DataFrame:
    """Store the additive parts by month, category and country, a folder per month."""
    parts = reports.aggregate_parts(star)
    parts.repartition(PERIOD).write.partitionBy(PERIOD).parquet(path)
    return layout.read_layout(spark, path, parts.schema)


def refresh_aggregates(spark: SparkSession, star: Star, path: str, months: Sequence[str]) -> DataFrame:
    """Replace some months of stored aggregates by those of the star's current fact.

    If the fact is stored by month, only these months are read. A month that has no
    fact rows left is removed, and all others stay as stored.
    """
    parts = reports.aggregate_parts(star, where={PERIOD: list(months)})
    layout.overwrite_months(spark, parts.repartition(PERIOD), path, months)
    return layout.read_layout(spark, path, parts.schema)


def covered(by: Sequence[str], where: Mapping[str, Sequence]) -> bool:
    """Whether the aggregates suffice for a star query with these groups and slicers."""
    return set(by) | set(where) <= set(COVERED)


def from_aggregates(parts: DataFrame, measures: Sequence[str], by: Sequence[str] = (),
                    where: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Answer a covered star query from the aggregates alone."""
    calendar = calendar_attributes("_month_start")
    used = [a for a in {*by, *(where or {})} if a in MONTHLY_ATTRIBUTES and a != PERIOD]
    parts = (parts.withColumn("_month_start", F.to_date(F.concat(PERIOD, F.lit("-01"))))
             .withColumns({a: calendar[a] for a in used}))
    for attribute, values in (where or {}).items():
        parts = parts.filter(reports.slicer(attribute, values))
    return reports.measures_from_parts(parts, measures, by)


def answer(star: Star, parts: DataFrame, measures: Sequence[str], by: Sequence[str],
           where: Mapping[str, Sequence] | None = None) -> tuple[DataFrame, str]:
    """A star query's result, and its source: ``aggregate`` whenever that suffices, else ``fact``.

    Both give the same rows, one per group that has fact rows.
    """
    if covered(by, where or {}) and set(measures) <= set(M.FACT_MEASURES):
        return from_aggregates(parts, measures, by, where), "aggregate"
    return reports.star_query(star, measures, by=by, where=where), "fact"


def yearly_history(parts: DataFrame) -> DataFrame:
    """The eight fact measures per year and supplier country, read from the aggregates alone."""
    return from_aggregates(parts, M.FACT_MEASURES, by=["calendar_year", "supplier_country"])
