"""Connected components of a graph given as a table of links, by alternating star contractions.

Each round hangs every node's larger neighbours below its smallest one (large
star) and then its smaller neighbours below the smallest of them (small star).
The number of links never grows, and the rounds needed grow with the logarithm
of the graph's size. A node with very many links only adds rows to a partial
aggregate and to a join whose large partitions Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.tables import stored


def _hang(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``v`` of each node ``u`` to the smallest node among ``u`` and its neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
    joined = pairs.join(least, F.col("u") == F.col("k"))
    if larger_only:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    hung = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.union(least.select(F.col("k").alias("u"), F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``links(a, b)``; ``root`` is the smallest node of its component.

    Repeated links, links in both directions and links of a node to itself
    are fine; links with a null end are ignored. Without links the result is empty.
    """
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("v", "u"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = stored(_hang(_hang(both, True), False), "links")
    rooted = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root"))
    return rooted.union(roots).union(loops).groupBy("node").agg(F.min("root").alias("root"))
