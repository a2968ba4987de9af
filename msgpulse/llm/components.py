"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from msgpulse.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every vertex that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``.  Each round first hangs the
    larger neighbours of every vertex on its smallest neighbour, then the
    smaller ones.  The rounds end when each vertex hangs on the smallest of its
    component, after a number of rounds that grows with the logarithm of the
    longest path.  A vertex with very many edges is never gathered: its smallest
    neighbour is a partial aggregate, and its edges are joined with that.
    Every round is written to the shared checkpoint folder, so a lost executor
    costs one round at most.  Null ends and loops are ignored; no edges give an
    empty result.  Returns ``id`` and ``component``."""
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = downward(edges).distinct().checkpoint()
    mark = signature(pairs)
    while mark[0]:
        both = pairs.unionByName(pairs.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = downward(large).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        new = signature(pairs)
        if new == mark:
            break
        mark = new
    return (pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))


def downward(edges: DataFrame) -> DataFrame:
    """Edges from their larger to their smaller end, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")


def signature(pairs: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
