"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.tables import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns `node` and `root`, the smallest node that `node` reaches; roots themselves have no row.

    Rounds of two steps re-hang every node on its smallest neighbour until nothing moves: first
    each node hands its larger neighbours to its smallest one, then its smaller neighbours. The
    number of rounds grows with the logarithm of the longest chain. Each step groups with map-side
    minima and joins the minima back, so a node with very many neighbours is never gathered.
    Links with a null end are ignored, and so are loops and repeated links.
    """
    edges = links.dropna(subset=[a, b]).where(F.col(a) != F.col(b))
    edges = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("lowest"))
        lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
        larger = both.where("root > node").join(lowest, "node")
        edges = larger.select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct()
        lowest = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        moved = edges.join(lowest, "node").where("root > lowest").select(F.col("root").alias("node"), "lowest")
        edges = stored(moved.union(lowest).distinct().toDF("node", "root"), "links")
    return edges


def _summary(edges: DataFrame) -> tuple:
    """A count and checksum that change when the links do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def class_components(classes: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """`key` and `component_id` of every row of `classes`: the smallest `first_id` that `links` reach.

    `classes` has a `key` for each group of equal documents and the smallest `doc_id` of the group in
    `first_id`; `links` has keys in `a` and `b`.
    """
    for end in ("a", "b"):
        links = links.join(classes.select(F.col(key).alias(end), F.col("first_id").alias(f"{end}_id")), end)
    roots = connected_components(links, "a_id", "b_id")
    found = classes.join(roots, F.col("first_id") == F.col("node"), "left")
    return found.select(key, F.coalesce("root", "first_id").alias("component_id"))
