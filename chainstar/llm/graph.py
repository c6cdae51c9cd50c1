"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.sources.storage import new_run_dir, remove_own_dir, write_parquet


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links(a, b)``: ``(node, root)``.

    Alternates two steps until nothing changes: tie each node's larger
    neighbours to its smallest one, then tie its smaller neighbours and itself
    to the smallest. Each round is a few joins over the links, of which there
    are never more than at the start; rounds grow with the logarithm of the
    longest path. Every round is written to the shared folder, so a lost
    executor costs one round. Links to itself and links with NULL are ignored.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         F.lit(True).alias("ok")).where("a <> b").select("a", "b").distinct()
    edges = write_parquet(links, f"{folder}/0")
    seen, turn = None, 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b")))).distinct()
        turn += 1
        edges = write_parquet(small, f"{folder}/{turn}")
        remove_own_dir(spark, f"{folder}/{turn - 1}")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or not state[0]:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
