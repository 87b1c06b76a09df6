"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.text import settle


def _hook(edges: DataFrame) -> DataFrame:
    """Give each node's neighbours to the smallest of them; edges run from larger to smaller ids.

    The minimum is a plain aggregate and is joined back, so a node with very many neighbours is
    combined before the shuffle and split by adaptive execution after it.
    """
    smallest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return edges.join(smallest, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); component: smallest node reachable.

    Alternates two steps until nothing changes: hand the larger neighbours of each node to its
    smallest neighbour, then the node and its smaller neighbours likewise. Both keep the
    components, and paths shorten by a constant factor each time. Self-links and repeated links
    do no harm, links with a null end are ignored.
    """
    edges = settle(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hooked = _hook(large.distinct())
        small = hooked.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = settle(small.unionByName(hooked.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
