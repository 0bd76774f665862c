"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.llm.frames import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id of an edge.

    ``edges`` has the columns ``a`` and ``b``. Each round links the larger
    neighbours of every node to its smallest neighbour, then the smaller ones
    likewise, until every component is a star around its smallest id. All
    steps are aggregates and joins of edges; no component is ever gathered.
    The smallest id of a component, ids without an edge, and edges from an id
    to itself return no row.
    """
    links = saved(edges.where("a != b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _checksum(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(large.join(root, "a").select("b", "low").union(root).toDF("a", "b")
                      .where("a != b").distinct())
        before, state = state, _checksum(links)
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
