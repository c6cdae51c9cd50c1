"""Median imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def impute_median(df: DataFrame, column: str, fallback: int | None = None) -> DataFrame:
    """Fill NULLs of an integer column with the exact median of its values.

    The median interpolates between the two middle values and is rounded half
    to even back to an integer (4.5 -> 4, 5.5 -> 6). It is computed once over
    ``df`` itself, so pass the deduplicated table. An all-NULL column stays
    NULL unless ``fallback`` is given.

    The median is an uncorrelated scalar subquery: Spark evaluates one global
    aggregate (partial per task, one value per task shuffled) and uses the
    result as a constant, so no join or cross product is planned.
    """
    median = df.agg(F.percentile(F.col(column), 0.5)).scalar()
    fill = F.bround(median, 0).cast("int")
    if fallback is not None:
        fill = F.coalesce(fill, F.lit(fallback))
    return df.withColumn(column, F.coalesce(F.col(column), fill))
