"""Forecasts for uneven histories, restarts after odd first batches, and safe snapshots."""

import datetime as dt
import os

import pytest

from chainstar.functions.text import title_case
from chainstar.operators.integrity import drop_orphans
from chainstar.streaming.incremental import VersionedTotals, read_batches


@pytest.mark.parametrize("left_over", [False, True])
def test_totals_continue_after_a_first_batch_without_rows(spark, tmp_path, left_over):
    path = str(tmp_path / "totals")
    totals = VersionedTotals(path, ["day"], ["units"])
    rows = spark.createDataFrame([("a", 2)], "day string, units long")
    if left_over:
        os.makedirs(f"{path}/_temporary/0")
    else:
        totals.apply(rows.limit(0), 0)
    totals.apply(rows, 1)
    totals.apply(rows, 2)
    assert max((r._asdict() if hasattr(r, "_asdict") else r.asDict()
                for r in read_batches(spark, path).collect()), key=lambda r: r["units"])["units"] == 4


def test_title_case_twice_equals_once(spark):
    row = spark.createDataFrame([("DİYARBAKIR",)], "c string")
    once = row.select(title_case("c").alias("c"))
    assert once.first() == once.select(title_case("c").alias("c")).first()


def test_a_hot_key_is_split_in_the_orphan_join(spark):
    keys = ("autoBroadcastJoinThreshold", "adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "adaptive.advisoryPartitionSizeInBytes", "adaptive.skewJoin.skewedPartitionFactor")
    before = {k: spark.conf.get(f"spark.sql.{k}") for k in keys}
    try:
        for key, value in zip(keys, ("-1", "20k", "20k", "1.5"), strict=True):
            spark.conf.set(f"spark.sql.{key}", value)
        child = spark.range(0, 200_000, 1, 8).selectExpr(
            "id", "if(id % 2 = 0, 'hot', cast(id % 997 as string)) k")
        parent = spark.range(1000).selectExpr("cast(id as string) k").unionByName(
            spark.sql("select 'hot' k")).dropDuplicates(["k"])
        kept = drop_orphans(child, parent, "k", parent_keys_unique=True)
        assert len(kept.collect()) == 200_000
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(f"spark.sql.{key}", value)
