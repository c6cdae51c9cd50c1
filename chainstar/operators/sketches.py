"""Approximate and one-pass aggregates.

All of them aggregate partially inside each task (mergeable summaries or
sums) before any shuffle, so a hot group costs one summary per task, never
one task holding the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
"""Rank error of percentile_approx is at most n / accuracy (0.01% of a group)."""


def quantiles_by(df: DataFrame, group: str, value: str,
                 probs=(0.5, 0.9, 0.99), names=("p50", "p90", "p99")) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group`` from mergeable
    quantile summaries; each result is a value of the group."""
    present = df.filter(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(probs), QUANTILE_ACCURACY)
    out = present.groupBy(group).agg(F.count(F.lit(1)).alias("delivered_rows"), q.alias("_q"))
    return out.select(group, "delivered_rows",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_distinct_by(df: DataFrame, group: str, value: str, alias: str,
                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per non-NULL ``group``."""
    return (df.filter(F.col(group).isNotNull())
            .groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(alias)))


def heavy_hitters(df: DataFrame, item: str, weight: str, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of the total weight.

    Per-item weights are summed with map-side partial aggregation (one scan of
    the input); the total is the sum of those per-item sums, evaluated as a
    scalar subquery over the same (reused) aggregate. The weights are exact,
    which is always within any approximation tolerance.
    """
    rows = df.filter(F.col(item).isNotNull() & F.col(weight).isNotNull())
    per_item = rows.groupBy(item).agg(F.sum(weight).cast("bigint").alias("est_units"))
    total = per_item.agg(F.sum("est_units")).scalar()
    return (per_item.filter(F.col("est_units") >= F.lit(share) * total)
            .withColumn("est_share", F.col("est_units").cast("double") / total.cast("double")))
