"""Connected components of a graph too large for one machine, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.common import written


def _fingerprint(edges: DataFrame) -> tuple:
    """The same for the same set of edges, whatever their order."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(links: DataFrame) -> DataFrame:
    """Point the neighbours ``b`` of each ``a``, and ``a`` itself, at the least of them all."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = links.join(least, "a")
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (least id reachable) of every node that has an edge.

    ``edges`` has columns ``a`` and ``b``; direction, loops and repeats do not matter.
    Each round links every node's larger neighbours to its least neighbour
    (large star), then its smaller ones (small star); both keep components whole.
    At the fixed point each node hangs on its component's least node.  No
    neighbour list is ever gathered, so a node may have any number of edges.
    """
    edges = written(_tidy(edges), "links")
    before, now = None, _fingerprint(edges)
    while before != now:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _tidy(both.join(least, "a").where("b > a")
                     .select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = written(_tidy(_star(large)), "links")
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
