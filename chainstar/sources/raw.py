"""Reading the raw ERP tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainstar.sources.schemas import PRODUCT_PRICES, RAW_SCHEMAS


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table stored as Parquet at ``{root}/{table}.parquet``.

    The declared schema is applied, so column types never depend on the files.
    """
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{root.rstrip('/')}/{table}.parquet")


def read_price_list(spark: SparkSession, root: str) -> DataFrame:
    """Price list revisions stored at ``{root}/product_prices.parquet``."""
    return spark.read.schema(PRODUCT_PRICES).parquet(f"{root.rstrip('/')}/product_prices.parquet")


@dataclass(frozen=True)
class Sources:
    """The five raw tables, exactly as loaded (duplicates and dirt included)."""

    products: DataFrame
    suppliers: DataFrame
    purchase_orders: DataFrame
    inventory_status: DataFrame
    delivery_incidents: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Sources":
        fields = {name: self.table(name) for name in RAW_SCHEMAS}
        fields.update(tables)
        return Sources(**fields)


def load_sources(spark: SparkSession, root: str) -> Sources:
    """Lazily bind the five raw tables stored under ``root``."""
    return Sources(**{name: read_raw(spark, root, name) for name in RAW_SCHEMAS})
