"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import written


def _closer(links: DataFrame) -> DataFrame:
    """Replace each node's links by links to the smallest node it is linked with."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    pairs = F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
    return large.join(least, "a").select(F.explode(pairs).alias("p")).select("p.a", "p.b").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): the smallest node it can reach.

    Links contract towards the smallest node around them until every node is
    linked with its component's smallest node alone, in about as many rounds as the logarithm of the
    longest path.  A node's links are only ever reduced to a minimum, so a
    node with very many links is no burden on one task.  Loops and repeated links change nothing.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        links = written(_closer(links), "links")
        state = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h"), F.countDistinct("a").alias("nodes")).first()
        if state == seen or state["n"] == 0:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
