"""Reference SQL (DuckDB dialect) for what the storage jobs report."""

from __future__ import annotations

from chainstar.plans.reports_sql import over_star
from chainstar.sources.schemas import RAW_SCHEMAS


def _counts(label: str, names) -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS {label}, CAST(count(*) AS BIGINT) AS row_count FROM {n}" for n in names)


SNAPSHOT_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, "
    f"CAST(count(*) AS BIGINT) AS snapshot_rows FROM {n}" for n in RAW_SCHEMAS)

BUILD_STAR_SCHEMA_SQL = over_star(_counts("table_name", (
    "clean_products", "clean_suppliers", "clean_purchase_orders", "clean_inventory_status",
    "dim_products", "dim_suppliers", "dim_date", "fact_supply_chain")))

PUBLISH_STAR_VIEWS_SQL = over_star(_counts("view_name", (
    "typed_purchase_orders", "dim_products", "dim_suppliers", "dim_date", "fact_supply_chain")))

CHECKED_PUBLISH_FACT_SQL = over_star("""
    SELECT CAST(count(*) AS BIGINT) AS fact_rows, count(*) > 0 AS checks_passed,
           CAST(count(*) AS BIGINT) AS current_rows
    FROM fact_supply_chain""")

WRITE_PARTITIONED_FACT_SQL = over_star("""
    SELECT strftime(date_sk, '%Y-%m') AS financial_period_code,
           CAST(count(*) AS BIGINT) AS row_count
    FROM fact_supply_chain GROUP BY 1""")

STREAM_ORDER_FACT_SQL = over_star("SELECT * FROM fact_supply_chain")

STREAM_DAILY_KPIS_SQL = over_star("""
    SELECT date_sk, CAST(count(*) AS BIGINT) AS fact_rows,
           CAST(sum(quantity_ordered) AS BIGINT) AS total_quantity_ordered,
           CAST(sum(quantity_damaged) AS BIGINT) AS total_units_damaged,
           CAST(count(*) FILTER (WHERE binary_is_on_time = 1) AS BIGINT) AS on_time_rows,
           CAST(count(*) FILTER (WHERE binary_is_on_time = 1) AS DOUBLE) / count(*)
               AS on_time_delivery_rate
    FROM fact_supply_chain GROUP BY date_sk""")
