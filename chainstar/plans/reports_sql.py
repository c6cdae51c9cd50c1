"""Reference SQL (DuckDB dialect) for the measures, audits and reports.

Each constant is one complete statement over the raw tables and the tables of the
star: ``clean_*``, ``dedup_*``, ``typed_purchase_orders``, ``dim_*`` and
``fact_supply_chain``. Fact rows take their attributes from the dimension rows with
their keys (NULL when none matches); sums skip NULLs and ratios with a zero or NULL
part are 0.
"""

from __future__ import annotations

FACT_WITH_ATTRIBUTES = """
    SELECT f.*, p.product_category, p.price_tier, p.margin_category,
           s.supplier_id, s.supplier_name, s.supplier_country, s.supplier_tier,
           s.risk_category, d.calendar_year, d.calendar_quarter, d.financial_period_code
    FROM fact_supply_chain f
    LEFT JOIN dim_products p ON f.product_sk = p.product_sk
    LEFT JOIN dim_suppliers s ON f.supplier_sk = s.supplier_sk
    LEFT JOIN dim_date d ON f.date_sk = d.date_sk"""

_QTY = "CAST(sum(quantity_ordered) AS BIGINT)"
_DMG = "CAST(sum(quantity_damaged) AS BIGINT)"
_COST = ("CAST(sum(coalesce(shipping_cost, 0) + coalesce(cost_of_goods_sold, 0)) "
         "AS DECIMAL(38,4))")
_REV = "CAST(sum(gross_expected_revenue) AS DECIMAL(38,4))"


def _safe_ratio(num: str, den: str) -> str:
    return (f"CASE WHEN coalesce(CAST({den} AS DOUBLE), 0) = 0 OR {num} IS NULL THEN 0.0 "
            f"ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END")


MEASURE_EXPR = {
    "total_quantity_ordered": _QTY,
    "total_units_damaged": _DMG,
    "total_supply_chain_cost": _COST,
    "total_expected_revenue": _REV,
    "gross_margin_pct": _safe_ratio(f"({_REV} - {_COST})", _REV),
    "on_time_delivery_rate": _safe_ratio("count(*) FILTER (WHERE binary_is_on_time = 1)",
                                         "count(*)"),
    "logistics_defect_rate": _safe_ratio(_DMG, _QTY),
    "perfect_order_rate": _safe_ratio(
        "count(*) FILTER (WHERE binary_is_on_time = 1 AND binary_contains_damage = 0)",
        "count(*)"),
}
"""SQL aggregate expression of each fact measure over the rows of a group."""

RISK_INDEX_EXPR = "avg(CAST(risk_score AS DOUBLE) / 100.0)"


def status_expr(index: str) -> str:
    return (f"CASE WHEN {index} < 0.25 THEN '⚪ EXCELLENT OPTIMAL STATE' "
            f"WHEN {index} < 0.5 THEN '🟢 STABLE' "
            f"WHEN {index} >= 0.5 THEN '🔴 HIGH ALERT' END")


def over_star(select: str) -> str:
    """``select`` as a statement; it may begin with ``, name AS (...)`` to name parts of it."""
    select = select.strip()
    return f"WITH {select[1:].strip()}" if select.startswith(",") else select


def over_fact(select: str) -> str:
    """Statement over ``fx``, the fact with its attributes."""
    return over_star(f", fx AS ({FACT_WITH_ATTRIBUTES})\n{select.strip()}")


def _measures(names) -> str:
    return ",\n".join(f"{MEASURE_EXPR[n]} AS {n}" for n in names)


FACT_MEASURES = list(MEASURE_EXPR)

# Whole-fact measures, one single-column statement each.
TOTAL_QUANTITY_ORDERED_SQL = over_fact(f"SELECT {_measures(['total_quantity_ordered'])} FROM fx")
TOTAL_UNITS_DAMAGED_SQL = over_fact(f"SELECT {_measures(['total_units_damaged'])} FROM fx")
TOTAL_SUPPLY_CHAIN_COST_SQL = over_fact(f"SELECT {_measures(['total_supply_chain_cost'])} FROM fx")
TOTAL_EXPECTED_REVENUE_SQL = over_fact(f"SELECT {_measures(['total_expected_revenue'])} FROM fx")
GROSS_MARGIN_PCT_SQL = over_fact(f"SELECT {_measures(['gross_margin_pct'])} FROM fx")
ON_TIME_DELIVERY_RATE_SQL = over_fact(f"SELECT {_measures(['on_time_delivery_rate'])} FROM fx")
LOGISTICS_DEFECT_RATE_SQL = over_fact(f"SELECT {_measures(['logistics_defect_rate'])} FROM fx")
PERFECT_ORDER_RATE_SQL = over_fact(f"SELECT {_measures(['perfect_order_rate'])} FROM fx")

SUPPLY_CHAIN_RISK_INDEX_SQL = over_star(
    f"SELECT {RISK_INDEX_EXPR} AS supply_chain_risk_index FROM dim_suppliers")
SUPPLY_CHAIN_SAFETY_STATUS_SQL = over_star(
    f"SELECT {status_expr(RISK_INDEX_EXPR)} AS supply_chain_safety_status FROM dim_suppliers")

FACT_ROW_COUNT_SQL = over_star(
    "SELECT CAST(count(*) AS BIGINT) AS fact_row_count FROM fact_supply_chain")


def _grain(name: str, table: str, keys: str) -> str:
    return f"""
    SELECT '{name}' AS object_name, CAST(sum(n) AS BIGINT) AS row_count,
           CAST(count(*) AS BIGINT) AS distinct_keys,
           CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
           CAST(sum(n) - count(*) AS BIGINT) AS excess_rows
    FROM (SELECT {keys}, count(*) AS n FROM {table} GROUP BY {keys})"""


GRAIN_AUDIT_SQL = over_star(" UNION ALL ".join([
    _grain("products", "products", "product_id"),
    _grain("suppliers", "suppliers", "supplier_id"),
    _grain("purchase_orders", "purchase_orders", "order_id"),
    _grain("inventory_status", "inventory_status", "snapshot_date, product_id"),
    _grain("delivery_incidents", "delivery_incidents", "incident_id"),
    _grain("fact_supply_chain", "fact_supply_chain", "order_id"),
]))

FACT_FANOUT_ORDERS_SQL = over_star("""
    SELECT order_id, incident_matches, snapshot_matches,
           CAST(greatest(incident_matches, 1) * greatest(snapshot_matches, 1) AS BIGINT)
               AS fact_rows
    FROM (
      SELECT o.order_id,
             CAST((SELECT count(*) FROM dedup_delivery_incidents i
                   WHERE i.order_id = o.order_id) AS BIGINT) AS incident_matches,
             CAST((SELECT count(*) FROM clean_inventory_status s
                   WHERE s.product_id = o.product_id
                     AND CAST(substr(nullif(s.snapshot_date, ''), 1, 10) AS DATE) = o.order_date)
                  AS BIGINT) AS snapshot_matches
      FROM typed_purchase_orders o)
    WHERE greatest(incident_matches, 1) * greatest(snapshot_matches, 1) > 1""")

KPI_CARDS_SQL = over_fact(f"""
    SELECT {_measures(['total_quantity_ordered', 'on_time_delivery_rate', 'gross_margin_pct'])},
           (SELECT {RISK_INDEX_EXPR} FROM dim_suppliers) AS supply_chain_risk_index
    FROM fx""")

SLICED_KPIS_SQL = over_fact(f"""
    SELECT {_measures(FACT_MEASURES)},
           (SELECT {RISK_INDEX_EXPR} FROM dim_suppliers
            WHERE supplier_country IN ('CHINA', 'VIETNAM')) AS supply_chain_risk_index,
           {status_expr(f"(SELECT {RISK_INDEX_EXPR} FROM dim_suppliers WHERE supplier_country IN ('CHINA', 'VIETNAM'))")}
               AS supply_chain_safety_status
    FROM fx
    WHERE supplier_country IN ('CHINA', 'VIETNAM') AND calendar_year = 2024
      AND order_status IN ('delivered', 'in_transit')""")

CATEGORY_QUANTITY_FOR_YEAR_SQL = over_fact("""
    SELECT product_category, CAST(sum(quantity_ordered) AS BIGINT) AS TotalQty
    FROM fx WHERE calendar_year = 2024 GROUP BY product_category""")

CALCULATED_COLUMN_SQL = over_fact("""
    SELECT product_category, TotalQty,
           CASE WHEN TotalQty IS NULL THEN NULL
                WHEN coalesce(sum(TotalQty) OVER (), 0) = 0 THEN 0.0
                ELSE CAST(TotalQty AS DOUBLE) / CAST(sum(TotalQty) OVER () AS DOUBLE) END
               AS qty_share
    FROM (SELECT product_category, CAST(sum(quantity_ordered) AS BIGINT) AS TotalQty
          FROM fx WHERE calendar_year = 2024 GROUP BY product_category)""")

QUARTERLY_QUANTITY_TREND_SQL = over_fact(f"""
    SELECT calendar_year, calendar_quarter, {_measures(['total_quantity_ordered'])}
    FROM fx GROUP BY calendar_year, calendar_quarter""")

MARGIN_BY_CATEGORY_SQL = over_fact(f"""
    SELECT product_category,
           {_measures(['total_expected_revenue', 'total_supply_chain_cost', 'gross_margin_pct'])}
    FROM fx GROUP BY product_category""")

MONTHLY_KPI_TREND_SQL = over_fact(f"""
    SELECT financial_period_code, {_measures(FACT_MEASURES)}
    FROM fx GROUP BY financial_period_code""")

SUPPLIER_SCORECARD_SQL = over_fact(f"""
    SELECT supplier_id, supplier_name, supplier_tier, risk_category,
           CAST(count(*) AS BIGINT) AS fact_rows,
           {_measures(['total_quantity_ordered', 'on_time_delivery_rate',
                       'logistics_defect_rate', 'perfect_order_rate'])}
    FROM fx WHERE supplier_id IS NOT NULL
    GROUP BY supplier_id, supplier_name, supplier_tier, risk_category""")

CARRIER_PERFORMANCE_SQL = over_fact(f"""
    SELECT carrier_name, shipping_mode, CAST(count(*) AS BIGINT) AS fact_rows,
           {_measures(['total_quantity_ordered', 'on_time_delivery_rate',
                       'logistics_defect_rate'])},
           avg(actual_transit_duration_days) AS avg_actual_transit_days
    FROM fx GROUP BY carrier_name, shipping_mode""")

CUSTOMS_DISRUPTION_BY_COUNTRY_SQL = over_fact("""
    SELECT supplier_country, CAST(count(*) AS BIGINT) AS fact_rows,
           CAST(sum(binary_customs_disrupted) AS BIGINT) AS disrupted_rows,
           CAST(sum(binary_customs_disrupted) AS DOUBLE) / count(*) AS disruption_rate
    FROM fx GROUP BY supplier_country""")

INCIDENT_LOSS_BY_ROOT_CAUSE_SQL = over_fact("""
    SELECT disruption_root_cause, disruption_severity_index, CAST(count(*) AS BIGINT) AS fact_rows,
           CAST(sum(disruption_financial_loss) AS DECIMAL(38,4)) AS total_financial_loss
    FROM fx GROUP BY disruption_root_cause, disruption_severity_index""")

PRICE_TIER_MIX_SQL = over_fact(f"""
    SELECT price_tier, margin_category, CAST(count(*) AS BIGINT) AS fact_rows,
           {_measures(['total_quantity_ordered', 'total_expected_revenue', 'gross_margin_pct'])}
    FROM fx GROUP BY price_tier, margin_category""")

CUMULATIVE_MONTHLY_COST_SQL = over_fact(f"""
    SELECT financial_period_code, monthly_cost,
           CAST(sum(monthly_cost) OVER (PARTITION BY substr(financial_period_code, 1, 4)
                ORDER BY financial_period_code) AS DECIMAL(38,4)) AS ytd_cost
    FROM (SELECT financial_period_code, {_COST} AS monthly_cost
          FROM fx GROUP BY financial_period_code)""")

YEARLY_CATEGORY_GROWTH_SQL = over_fact("""
    , yearly AS (SELECT product_category, calendar_year,
                        CAST(sum(quantity_ordered) AS BIGINT) AS total_quantity_ordered
                 FROM fx GROUP BY product_category, calendar_year)
    SELECT y.product_category, y.calendar_year, y.total_quantity_ordered,
           p.total_quantity_ordered AS prior_year_quantity,
           CASE WHEN p.total_quantity_ordered IS NULL OR p.total_quantity_ordered = 0
                     OR y.total_quantity_ordered IS NULL THEN NULL
                ELSE CAST(y.total_quantity_ordered - p.total_quantity_ordered AS DOUBLE)
                     / p.total_quantity_ordered END AS growth_pct
    FROM yearly y LEFT JOIN yearly p
      ON y.product_category IS NOT DISTINCT FROM p.product_category
     AND p.calendar_year = y.calendar_year - 1""")

TOP_SUPPLIERS_BY_DEFECT_RATE_SQL = over_fact("""
    SELECT * FROM (
      SELECT CAST(row_number() OVER (ORDER BY logistics_defect_rate DESC, supplier_id ASC)
                  AS INTEGER) AS defect_rank,
             supplier_id, total_quantity_ordered, total_units_damaged, logistics_defect_rate
      FROM (SELECT supplier_id, CAST(sum(quantity_ordered) AS BIGINT) AS total_quantity_ordered,
                   CAST(coalesce(sum(quantity_damaged), 0) AS BIGINT) AS total_units_damaged,
                   CAST(coalesce(sum(quantity_damaged), 0) AS DOUBLE)
                       / sum(quantity_ordered) AS logistics_defect_rate
            FROM fx WHERE supplier_id IS NOT NULL GROUP BY supplier_id
            HAVING sum(quantity_ordered) >= 1000))
    WHERE defect_rank <= 10""")

SUPPLIER_LEAD_TIME_RELIABILITY_SQL = over_star("""
    SELECT s.supplier_id, CAST(count(f.actual_transit_duration_days) AS BIGINT) AS delivered_rows,
           avg(f.actual_transit_duration_days) AS mean_actual_transit_days,
           stddev_samp(f.actual_transit_duration_days) AS stddev_actual_transit_days,
           avg(f.contractual_transit_duration_days) AS mean_contractual_transit_days,
           s.lead_time_variance_days AS declared_variance_days
    FROM fact_supply_chain f JOIN dim_suppliers s ON f.supplier_sk = s.supplier_sk
    GROUP BY s.supplier_sk, s.supplier_id, s.lead_time_variance_days
    HAVING count(f.actual_transit_duration_days) > 0""")

SUPPLIER_DELIVERY_DRIFT_SQL = over_star("""
    , arrivals AS (
        SELECT supplier_id, year(order_date) AS y, quarter(order_date) AS q,
               count(*) AS n, count(*) FILTER (actual_delivery_date <= promised_delivery_date) AS punctual
        FROM typed_purchase_orders
        WHERE actual_delivery_date IS NOT NULL AND promised_delivery_date IS NOT NULL
        GROUP BY ALL),
    rated AS (
        SELECT a.*, s.on_time_delivery_rate AS declared, d.supplier_tier AS tier,
               CASE WHEN 100 * punctual >= 96 * n THEN 'Elite Gold Vendor'
                    WHEN 100 * punctual >= 88 * n THEN 'Standard Silver Vendor'
                    ELSE 'Restricted Bronze Vendor' END AS earned
        FROM arrivals a JOIN clean_suppliers s USING (supplier_id)
             JOIN dim_suppliers d USING (supplier_id))
    SELECT supplier_id, CAST(y AS INTEGER) AS calendar_year, CAST(q AS INTEGER) AS calendar_quarter,
           n AS delivered_orders, punctual AS on_time_orders, punctual / n AS on_time_rate,
           declared AS declared_rate, punctual / n - CAST(declared AS DOUBLE) AS rate_change,
           tier AS declared_tier, earned AS delivered_tier, tier <> earned AS tier_mismatch
    FROM rated""")

COMBINE_EXTRACTS_SQL = over_star("""
    SELECT order_id, date_sk, quantity_ordered, CAST(NULL AS DECIMAL(18,4)) AS shipping_cost
    FROM fact_supply_chain WHERE year(date_sk) = 2023
    UNION ALL
    SELECT order_id, date_sk, quantity_ordered, shipping_cost
    FROM fact_supply_chain WHERE date_sk >= DATE '2024-01-01'""")

OPEN_ORDER_BACKLOG_BY_SUPPLIER_SQL = over_star("""
    SELECT supplier_id, CAST(count(*) AS BIGINT) AS open_orders,
           CAST(sum(quantity_ordered) AS BIGINT) AS open_quantity,
           min(order_date) AS oldest_order_date
    FROM clean_purchase_orders
    WHERE order_status NOT IN ('delivered', 'cancelled')
    GROUP BY supplier_id""")

REORDER_ALERTS_SQL = over_star("""
    SELECT l.product_id, l.d AS snapshot_date, l.available_stock, p.reorder_point,
           p.safety_stock_level, l.available_stock < p.safety_stock_level AS below_safety_stock
    FROM (SELECT product_id, CAST(substr(nullif(snapshot_date, ''), 1, 10) AS DATE) AS d,
                 stock_on_hand - stock_allocated AS available_stock
          FROM clean_inventory_status WHERE product_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY product_id
                   ORDER BY CAST(substr(nullif(snapshot_date, ''), 1, 10) AS DATE) DESC NULLS LAST,
                            ingest_seq) = 1) l
    JOIN clean_products p ON p.product_id = l.product_id
    WHERE l.available_stock < p.reorder_point""")

BUILD_AGGREGATE_TABLE_SQL = over_fact(f"""
    SELECT financial_period_code, product_category, supplier_country,
           CAST(count(*) AS BIGINT) AS fact_rows, {_QTY} AS quantity_ordered,
           {_DMG} AS units_damaged, {_COST} AS supply_chain_cost,
           {_REV} AS expected_revenue,
           CAST(count(*) FILTER (WHERE binary_is_on_time = 1) AS BIGINT) AS on_time_rows,
           CAST(count(*) FILTER (WHERE binary_is_on_time = 1 AND binary_contains_damage = 0)
                AS BIGINT) AS perfect_rows
    FROM fx GROUP BY financial_period_code, product_category, supplier_country""")

ACTIVE_ORDERS_SQL = over_star("""
    SELECT order_id, product_id, supplier_id, order_date, order_status
    FROM clean_purchase_orders WHERE order_status NOT IN ('delivered', 'cancelled')""")

BRONZE_VENDOR_REVIEW_SQL = over_fact(f"""
    SELECT supplier_id, supplier_name, supplier_country, risk_category,
           CAST(count(*) AS BIGINT) AS fact_rows,
           {_measures(['total_quantity_ordered', 'on_time_delivery_rate',
                       'logistics_defect_rate'])}
    FROM fx WHERE supplier_id IS NOT NULL AND supplier_tier = 'Restricted Bronze Vendor'
    GROUP BY supplier_id, supplier_name, supplier_country, risk_category""")

DAYS_OF_SUPPLY_SPREAD_SQL = over_star("""
    SELECT product_id, CAST(count(*) AS BIGINT) AS snapshots,
           avg(CAST(days_of_supply_remaining AS DOUBLE)) AS mean_days_of_supply,
           stddev_samp(CAST(days_of_supply_remaining AS DOUBLE)) AS stddev_days_of_supply,
           min(days_of_supply_remaining) AS min_days_of_supply,
           max(days_of_supply_remaining) AS max_days_of_supply
    FROM clean_inventory_status
    WHERE product_id IS NOT NULL AND days_of_supply_remaining IS NOT NULL
    GROUP BY product_id""")

STAR_QUERY_SQL = over_fact(f"""
    SELECT supplier_country, calendar_year, {_measures(FACT_MEASURES)},
           (SELECT {RISK_INDEX_EXPR} FROM dim_suppliers s
            WHERE s.supplier_country IS NOT DISTINCT FROM fx.supplier_country)
               AS supply_chain_risk_index,
           {status_expr(f"(SELECT {RISK_INDEX_EXPR} FROM dim_suppliers s WHERE s.supplier_country IS NOT DISTINCT FROM fx.supplier_country)")}
               AS supply_chain_safety_status
    FROM fx
    WHERE calendar_year IN (2024, 2025) AND order_status IN ('delivered', 'in_transit')
    GROUP BY supplier_country, calendar_year""")

STOCK_COVER_ALERTS_SQL = over_star("""
    SELECT l.product_id, l.d AS snapshot_date, l.days_of_supply, p.lead_time_days,
           s.lead_time_variance_days AS supplier_variance_days,
           p.lead_time_days + coalesce(s.lead_time_variance_days, 0) AS reorder_days_needed
    FROM (SELECT product_id, CAST(substr(nullif(snapshot_date, ''), 1, 10) AS DATE) AS d,
                 days_of_supply_remaining AS days_of_supply
          FROM clean_inventory_status WHERE product_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY product_id
                   ORDER BY CAST(substr(nullif(snapshot_date, ''), 1, 10) AS DATE) DESC NULLS LAST,
                            ingest_seq) = 1) l
    JOIN clean_products p ON p.product_id = l.product_id
    LEFT JOIN clean_suppliers s ON s.supplier_id = p.supplier_id
    WHERE l.days_of_supply < p.lead_time_days + coalesce(s.lead_time_variance_days, 0)""")

LANE_TRANSIT_SPREAD_SQL = over_fact("""
    SELECT supplier_country, shipping_mode,
           CAST(count(actual_transit_duration_days) AS BIGINT) AS delivered_rows,
           avg(actual_transit_duration_days) AS mean_actual_transit_days,
           stddev_samp(actual_transit_duration_days) AS stddev_actual_transit_days,
           avg(contractual_transit_duration_days) AS mean_promised_transit_days
    FROM fx GROUP BY supplier_country, shipping_mode
    HAVING count(actual_transit_duration_days) > 0""")

STORED_STAR_REPORT_SQL = over_fact(f"""
    SELECT CAST(quarter(date_sk) AS INTEGER) AS calendar_quarter, supplier_tier, count(*) AS fact_rows,
           {", ".join(f"{sql} AS {name}" for name, sql in MEASURE_EXPR.items() if name != "total_units_damaged")}
    FROM fx WHERE year(date_sk) = 2024 GROUP BY ALL""")

SOURCING_CONCENTRATION_SQL = over_star("""
    , bought AS (
        SELECT o.product_id, o.supplier_id, p.unit_price, s.risk_category, sum(o.quantity_ordered) AS units
        FROM typed_purchase_orders o JOIN clean_products p ON p.product_id = o.product_id
             JOIN dim_suppliers s ON s.supplier_id = o.supplier_id
        WHERE o.quantity_ordered > 0 GROUP BY ALL),
    ranked AS (
        SELECT *, sum(units) OVER w AS total,
               row_number() OVER (PARTITION BY product_id ORDER BY units DESC, supplier_id) AS place,
               count(*) OVER w AS suppliers,
               sum(CAST(units AS DOUBLE) * units) OVER w AS squares
        FROM bought WINDOW w AS (PARTITION BY product_id))
    SELECT product_id, suppliers AS supplier_count, CAST(total AS BIGINT) AS total_quantity_ordered,
           supplier_id AS main_supplier_id, units / total AS main_supplier_share,
           squares / (CAST(total AS DOUBLE) * total) AS concentration,
           risk_category AS main_risk_category, CAST(units * unit_price AS DECIMAL(38,4)) AS exposed_revenue
    FROM ranked WHERE place = 1""")
