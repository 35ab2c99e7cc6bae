"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwise.llm.storage import stored


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the node's smallest one."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        both.join(_smallest(both), "node")
        .where("other > node")
        .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    joined = links.join(_smallest(links), "node")
    return (
        joined.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        .where("node > other")
        .distinct()
    )


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that ``links`` ties to a smaller
    one; ``component`` is the smallest node reachable. Other nodes are their
    own component and have no row.

    Links hold one row per node and centre throughout, so their number never
    grows, and each round works on joins and partial aggregates that Spark
    can split at a node with very many links. Null ends tie nothing."""
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links = stored(links.where("node > other").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("other").alias("component"))
        before = state
        links = stored(_small_star(_large_star(links)), "links")
