"""Connected components of a graph whose edges are a DataFrame, without gathering a neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import state_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node reachable from each node of ``edges`` (``a``, ``b``).

    Alternates two steps until the edges stop changing: every larger neighbour of a node is linked to
    the node's smallest neighbour, then every node to the smallest of its smaller neighbours.  Each
    step is a grouped minimum and a join, so a node with very many edges is summed up before the
    shuffle and its join is split by adaptive execution.  Repeated edges and loops are allowed; a node
    without an edge to another node is not returned.  The number of passes grows with the logarithm
    of the longest chain."""
    state_root(edges.sparkSession)
    a, b = F.least("a", "b"), F.greatest("a", "b")
    edges = edges.where(F.col("a") != F.col("b")).select(b.alias("u"), a.alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            edges.join(smallest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*")
            .where("u > v")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
