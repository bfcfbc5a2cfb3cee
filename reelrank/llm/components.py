"""Connected components of a graph given as pairs, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize


def _downward(pairs: DataFrame) -> DataFrame:
    """Each undirected pair once, from the larger id (``hi``) to the smaller (``lo``)."""
    return pairs.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).filter("hi > lo").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected(pairs: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in the pairs (a, b).

    Each round links the larger neighbours of every id, then the smaller ones, to the smallest
    of them, until only stars around the smallest ids are left; the number of rounds grows with
    the logarithm of the number of ids.  Pairs of an id with itself add nothing.
    """
    edges = materialize(_downward(pairs), "edges")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.select(F.col("hi").alias("id"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
        least = both.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = both.filter("other > id").join(least, "id").select(F.col("other").alias("a"), F.col("least").alias("b"))
        large = _downward(large)
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi").select(F.explode(F.array(
            F.struct(F.col("lo").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("hi").alias("a"), F.col("least").alias("b")),
        )).alias("pair")).select("pair.*")
        edges = materialize(_downward(small), "edges")
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    )
