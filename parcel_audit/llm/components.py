"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.llm.tables import save


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node among them all.

    `links` are pairs (a, b) with a > b. The smallest neighbours are saved before
    they are joined back, so that a node with very many links can be split.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = save(both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")), "least-neighbours")
    tied = both.join(least, "a")
    if large:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return save(out.where("a > b").distinct(), "component-links")


def components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node), for every node in `links` that isn't its component's smallest.

    `links` has two integer columns a and b. Rows with a null are ignored.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").dropna()
    now, before = save(now.distinct(), "component-links"), None
    while True:
        now = _star(_star(now, large=True), large=False)
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
