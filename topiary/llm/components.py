"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiary.session import checkpoint_root


LINKS_PER_PARTITION = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Every pass first ties each node's larger neighbours, then its smaller ones, to the smallest node it sees,
    until every component is a star around its smallest node. The number of passes grows with the logarithm of
    the longest chain. A node with very many links is summed up by partial aggregation before any exchange.
    Each pass is checkpointed in the session's checkpoint folder, so a lost executor costs one pass at most.
    """
    checkpoint_root(links.sparkSession)
    edges = _ordered(links.select("a", "b")).checkpoint()
    # Few links in very many partitions would cost more in blocks than in rows.
    parts = max(1, -(-edges.count() // LINKS_PER_PARTITION))
    seen = None
    while True:
        edges = edges.coalesce(parts)
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _ordered(larger.unionByName(least.select("a", F.col("m").alias("b"))).coalesce(parts))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _ordered(smaller.unionByName(least.select("a", F.col("m").alias("b"))).coalesce(parts)).checkpoint()
        # An order-free digest of the links: equal digests mean that a pass changed nothing.
        digest = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == seen:
            break
        seen = digest
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node; a node's links to itself go."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
