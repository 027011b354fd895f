"""Groups of linked rows: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast.workspace import kept


def star_links(members: DataFrame, node: str, key: list[str]) -> DataFrame:
    """Links (`a`, `b`) that join all nodes of equal `key`: each to the least of them, so
    a key that many rows share costs no more links than it has nodes. Null keys link nothing."""
    known = members.na.drop(subset=key).select(node, *key).distinct()
    least = known.groupBy(key).agg(F.min(node).alias("b"))
    return known.join(least, key).select(F.col(node).alias("a"), "b").where("a <> b")


def connected(links: DataFrame) -> DataFrame:
    """`node` and `least`, the smallest node that links (`a`, `b`) lead to, for every node
    that is not itself the smallest of its group.

    Every round first hangs each node's larger neighbours on its smallest one, then does
    the same for the smaller ones. Chains halve with each round, however long they are.
    """

    def hung(edges: DataFrame) -> DataFrame:
        """Each neighbour `v` of `u`, with `m`, the least of `u` and all its neighbours."""
        least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        return edges.join(least, "u")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = kept(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before, now = None, state(edges)
    while now[0] and now != before:
        both = edges.union(edges.select("v", "u"))
        large = hung(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = hung(large)
        edges = kept(small.select("v", "m").union(small.select("u", "m")).toDF("u", "v").where("u <> v").distinct())
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("least"))
