"""Spark session defaults for running the jobs on one machine.

On a cluster the session comes from the platform; these settings only matter
for local runs and tests. Adaptive execution stays on everywhere: it measures
shuffle outputs at runtime, turns a join into a broadcast only when the side
it measured is small, coalesces small partitions and splits skewed ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chainstar",
                  extra: dict | None = None) -> SparkSession:
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(input_bytes: int, executor_cores: int, executors: int,
                     target_partition_bytes: int = 512 << 20,
                     shuffle_expansion: float = 2.0) -> dict[str, str]:
    """Settings to apply to a cluster session for an input of ``input_bytes``.

    The largest shuffle moves about the whole order table; Parquet expands when
    decoded (``shuffle_expansion``). Spark may start with that many bytes over
    ``target_partition_bytes`` partitions, never fewer than two per core, and
    adaptive execution merges what turns out small. Scans split files into
    pieces of the same target size. Joins broadcast a side only when measured
    below 64 MiB at run time, and a shuffle partition five times the median
    and above 1 GiB is split (skewed keys such as one product holding a third
    of the orders).
    """
    cores = executor_cores * executors
    partitions = max(2 * cores,
                     int(input_bytes * shuffle_expansion // target_partition_bytes) + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
