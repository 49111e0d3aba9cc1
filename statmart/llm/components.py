"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a long, b long); the smallest node names
    its component.

    Each pass ties the neighbours of a node to the smallest of them, first those above the
    node, then those below, until every edge leads straight to the smallest node. Passes
    group and join by node, so a node with very many edges is combined before the shuffle
    and its join partition can be split. Self-loops and repeated edges are allowed; NULL
    ends are dropped.
    """
    links = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    named = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.union(named.select("component", "component").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to its smallest neighbour, or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
