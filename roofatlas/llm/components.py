"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofatlas.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, of every linked node.

    ``links`` has columns ``a`` and ``b`` in any order and may repeat links.
    Each round hangs every neighbour on the smallest one known to its node,
    upwards and then downwards, until only stars are left; the number of
    rounds grows with the logarithm of a chain's length. Nodes of a star's
    centre are never gathered: a round only takes minima and joins them back.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        up = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = down.union(lowest).distinct()
