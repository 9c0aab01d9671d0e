"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.storage import saved


def _star(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Ties the neighbours of each node to the smallest id among them and the node itself."""
    lists = edges if smaller_only else edges.union(edges.select("b", "a"))
    least = lists.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = lists.join(least, "a")
    if smaller_only:
        tied = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b")
    else:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns ``a`` and ``b``); a component is its smallest id.

    Alternates between larger and smaller neighbours until every id is tied
    to its component's smallest one.  Each step is a written table, and no
    neighbour list is ever held together.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        edges = saved(_star(_star(edges, False), True), "links")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
