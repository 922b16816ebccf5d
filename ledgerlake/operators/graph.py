"""Connected components of a large undirected graph, as DataFrame rounds.

Alternates the "large-star" and "small-star" rounds of Kiveris et al.,
*Connected Components in MapReduce and Beyond* (SoCC 2014). Each round is
a grouped minimum plus a join, never a per-component collection: a
component with millions of nodes is just many rows that point to its
smallest node, and a node of huge degree is handled by partial
aggregation and adaptive skew-join splitting. Rounds are checkpointed to
the shared checkpoint folder, which cuts lineage so a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.workspace import shared_root


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.filter(F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node around u."""
    mins = e.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    linked = e.filter(F.col("b") > F.col("a")).join(mins, "a").select(
        F.col("b").alias("a"), F.col("m").alias("b")
    )
    return _symmetric(linked)


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = e.filter(F.col("b") < F.col("a"))
    mins = smaller.groupBy("a").agg(F.min("b").alias("m"))
    linked = smaller.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = mins.select("a", F.col("m").alias("b"))
    return _symmetric(linked.unionByName(own))


def _fingerprint(e: DataFrame) -> tuple:
    row = e.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return (row["n"], row["h"])


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node touched by an edge.

    ``component`` is the smallest node id of the node's component. Edges
    are undirected; self-loops and NULL ends are ignored (a node seen only
    in a self-loop gets no row, callers add such nodes as singletons).
    """
    shared_root(edges.sparkSession)
    e = _symmetric(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
            F.col("a").isNotNull() & F.col("b").isNotNull()
        )
    ).checkpoint()
    last = _fingerprint(e)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        now = _fingerprint(e)
        if now == last:
            break
        last = now
    else:
        raise RuntimeError("connected components did not converge")
    return e.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("a"), F.min("b")).alias("component")
    )
