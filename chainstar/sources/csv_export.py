"""Loading the raw ERP exports from CSV.

The exports are comma separated with a header and double-quote quoting; an
empty text is a quoted empty field and NULL is written as ``\\N``. They are
read with the declared schema only (the header must name the declared
columns), so an empty string stays '' and only ``\\N`` becomes NULL.
Surrounding spaces are data (padded names and ids are part of the exports) and
are kept in both directions. A
malformed number or a row with the wrong number of fields fails the load
instead of turning into NULLs. Load order is the ``ingest_seq`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainstar.sources.schemas import RAW_SCHEMAS

NULL_TOKEN = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
"""Reader options of the export format."""

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
"""Writer options producing the same format."""


def read_csv_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one export (a file or a folder of files) with the table's declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).options(**CSV_OPTIONS).csv(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)


def cell_profile(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, rows, string cells equal to '', NULL cells over all columns."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    empty = sum((F.count_if(F.col(c) == "") for c in strings), F.lit(0))
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    return df.agg(F.lit(name).alias("table_name"),
                  F.count(F.lit(1)).alias("row_count"),
                  empty.cast("bigint").alias("empty_text_cells"),
                  nulls.cast("bigint").alias("null_cells"))
