"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songcast.llm.common import saved


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Each directed edge (u, v) with `m`, the least of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _star_round(edges: DataFrame) -> DataFrame:
    """Hang larger neighbours on each node's least neighbour, then do the same
    for the smaller ones. Neither step changes what is connected."""
    both_ways = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _with_least_neighbour(both_ways).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = large.where("u <> v").distinct()
    small = _with_least_neighbour(large)
    return (
        small.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
        .where("u <> v")
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (the least node reachable) for every node of
    `edges` (columns a and b) that is not itself the least of its component.

    Alternates large-star and small-star rounds until nothing changes; the
    number of rounds grows with the logarithm of the graph's size. Loops and
    repeated edges have no effect.
    """
    current = saved(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    )
    state = _state(current)
    while state[0]:
        current = saved(_star_round(current))
        before, state = state, _state(current)
        if state == before:
            break
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
