"""Connected components of a graph held as an edge table.

Alternates two steps until nothing changes: every node sends its larger neighbours to the
smallest node it knows, then its smaller ones.  Edges end up as stars around each component's
smallest node, in a number of rounds that grows with the logarithm of the graph.  No step
gathers a node's neighbours in one place, and each round is checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Relink neighbours of each node to the smallest node in its neighbourhood.

    ``edges`` holds (a, b) with a > b.  With ``larger`` the neighbours above the node move;
    otherwise the node itself and its neighbours below it do.
    """
    if larger:
        pairs = edges.union(edges.select("b", "a"))
        lowest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = pairs.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(lowest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.union(lowest.select("a", F.col("m").alias("b")))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of comparable ids).

    The component is its smallest node.  Self-links and repeated links are allowed; nodes
    without a link to another node do not appear; an empty table gives an empty result.
    """
    a, b = links.columns[:2]
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    state = None
    while True:
        edges = _to_smallest(_to_smallest(edges, larger=True), larger=False).checkpoint()
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
