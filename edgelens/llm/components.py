"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelens.llm.lineage import cut


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every node in ``links`` (a, b); the component is its smallest id.

    Two contractions alternate until every node hangs on the smallest of its
    component: each node passes its smallest neighbour to its larger neighbours,
    then to its smaller ones. The number of turns grows with the logarithm of
    the graph's size, and no step gathers a component's nodes.
    """
    stars = cut(_ordered(links.select("a", "b")))
    state = None
    while True:
        ends = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = _ordered(ends.where("b > a").join(least, "a").select("b", F.col("root").alias("a")))
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select("b", F.col("root").alias("a"))
        stars = cut(_ordered(smaller.unionByName(least.select(F.col("a").alias("b"), F.col("root").alias("a")))))
        before, state = state, stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger id first, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
