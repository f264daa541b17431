"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked node's component by its smallest node.

    ``links`` has two columns of one orderable type, in any direction and with
    any repeats.  Returns ``node`` and ``root``; nodes without a link to another
    node are absent.

    Large-star and small-star steps alternate until nothing changes, which takes
    a number of steps logarithmic in the longest path.  Every step's links go to
    the shared checkpoint folder; only two numbers per step reach the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("high"),
                                            F.least(a, b).alias("low")).distinct())
    seen = None
    while (state := _fingerprint(now)) != seen:
        seen = state
        now = stored(_small_star(_large_star(now)))
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("near_min")).select(
        "node", F.least("node", "near_min").alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    near = (links.join(least, "high").where("low != least")
            .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return near.union(least.select("high", F.col("least").alias("low"))).distinct()
