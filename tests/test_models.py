"""Held-out checks of the predictive jobs and a brute-force check of star_query."""

import datetime as dt
import os

import pytest

from chainstar.functions import measures as M
from chainstar.jobs import star
from chainstar.plans import reports
from chainstar.plans.reports_sql import over_fact, MEASURE_EXPR
from chainstar.plans.star import build_star
from chainstar.sources.raw import load_sources

from tests.oracle import assert_same_rows, star_duck


STAR_QUERY_SQL = over_fact(f"""
    SELECT supplier_country, calendar_year,
           {", ".join(f"{MEASURE_EXPR[m]} AS {m}" for m in M.FACT_MEASURES)},
           (SELECT avg(CAST(risk_score AS DOUBLE) / 100.0) FROM dim_suppliers s
            WHERE s.supplier_country IS NOT DISTINCT FROM fx.supplier_country)
               AS supply_chain_risk_index
    FROM fx
    WHERE order_status IN ('delivered', 'in_transit') AND calendar_year IN (2024, 2025)
      AND price_tier <> 'Budget Tier'
    GROUP BY supplier_country, calendar_year""")


def test_star_query_against_sql(spark, odd):
    s = build_star(load_sources(spark, odd))
    got = reports.star_query(
        s, list(M.FACT_MEASURES) + ["supply_chain_risk_index"],
        by=["supplier_country", "calendar_year"],
        where={"order_status": ["delivered", "in_transit"], "calendar_year": [2024, 2025],
               "price_tier": ["Mid-Range Tier", "Premium Tier"]})
    assert_same_rows(got, star_duck(spark, odd), STAR_QUERY_SQL)


def test_unknown_measure_is_rejected(spark, odd):
    with pytest.raises(KeyError):
        reports.star_query(build_star(load_sources(spark, odd)), ["no_such_measure"])
