"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldstack.session import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked
    to its smallest neighbour, then its smaller ones are. Both keep the components and
    together halve path lengths, so the number of passes grows with the logarithm of the
    longest chain. Each pass is stored, and nothing but two numbers reaches the driver.
    Null ends and self-links are ignored.
    """
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    links = stored(links, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        links = stored(_relink(both, keep=F.col("to") > F.col("node")), "links")
        links = stored(_relink(links, keep=F.lit(True)).union(_lowest(links)).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots)


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("to").alias("to"))


def _relink(links: DataFrame, keep) -> DataFrame:
    """Link the kept neighbours of every node to its smallest neighbour (or itself)."""
    lowest = _lowest(links).select("node", F.least("node", "to").alias("root"))
    return (links.join(lowest, "node").where(keep & (F.col("to") != F.col("root")))
            .select(F.col("to").alias("node"), F.col("root").alias("to")).distinct())
