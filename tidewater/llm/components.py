"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.store import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root``: one root per component, for every node of the links ``a``, ``b``.

    In each round every node joins the neighbour (or itself) that a fresh hash
    ranks lowest, and the links are redrawn between the nodes joined. A
    constant share of the nodes drops out per round whatever the graph's
    shape, so the rounds grow with the logarithm of its size. Neighbours are
    reduced by a partial aggregate, never gathered, so a node with very many
    links is no burden. Each round is written out.
    """
    links, joined = written(links.where("a <> b").distinct(), "links"), []
    while not links.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(len(joined))), F.col(node).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = written(both.groupBy("a").agg(F.min(rank("b")).alias("low"))
                        .select(F.col("a").alias("node"), F.least(F.col("low"), rank("a"))["node"].alias("root")), "joined-nodes")
        joined.append(joins)
        ends = links.join(joins.toDF("a", "to_a"), "a").join(joins.toDF("b", "to_b"), "b")
        links = written(ends.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if not joined:
        return links.toDF("node", "root")
    roots = joined.pop()
    while joined:
        step, later = joined.pop(), roots.toDF("root", "last")
        roots = step.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
