"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a, b: long) with ``component``, the smallest node it can reach.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it sees. Links
    turn into one star per component after a number of rounds that grows with
    the logarithm of its size. Each round is stored in the shared folder, and a
    node's links are never gathered in one place.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` run from a node to a neighbour; the smallest one seen includes the node itself."""
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = edges.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        joined = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        return joined.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, step, before = stored(down, "0"), 0, None
    while True:
        # links always run from the larger node to the smaller
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, step = state, step + 1
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = stored(star(star(both, True).distinct(), False).distinct(), str(step))
