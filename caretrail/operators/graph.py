"""Connected components of a link table, in rounds that grow with the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node reachable. Nodes without a partner, links with a
    NULL end and links of a node to itself give no row; repeated links count once.

    Alternates two star steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then every node and its smaller neighbours
    join the smallest of them. Links stay one row each and chains shrink geometrically.
    Each round is checkpointed in the shared folder, so a lost executor costs one round.
    """
    stars = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _state(stars)
    while True:
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        narrow = wide.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), "m")
        stars = narrow.union(least).toDF("u", "v").distinct().checkpoint()
        before, state = state, _state(stars)
        if state == before:
            roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return stars.toDF("node", "component").union(roots)


def _state(stars: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
