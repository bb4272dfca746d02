"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.workspace import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a long, b long) with the smallest node it is connected to.

    Returns (node, component).  Alternates the large-star and small-star steps of Kiveris et
    al., which hang every node's neighbours on the smallest one, until nothing changes: a few
    joins per round and a number of rounds that grows with the logarithm of the graph, however
    long its chains are.  Edges never leave the executors, as no join broadcasts them, a hub's neighbours are reduced to
    their minimum before the shuffle, and each round is checkpointed, so lost executors cost
    no more than the round.  Edges with a null end and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours, and the node, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least.hint("merge"), "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
