"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_round(edges: DataFrame) -> DataFrame:
    """Hang every vertex on the smallest one that it sees; components stay as they are.

    ``edges`` have ``a > b``, and so has the result.  Only minima are aggregated, so a
    vertex with very many neighbours is never gathered in one place.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), "low").distinct()
    lowest = large.groupBy("a").agg(F.min("low").alias("b"))
    small = large.join(lowest, "a").select(F.col("low").alias("a"), "b").where("a > b")
    return lowest.unionByName(small).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``vertex`` and ``component``, its smallest member, for every vertex that has a link.

    Rounds go on until nothing changes; each is checkpointed, which keeps plans short.
    Edges with a null end are left out; no edges give no rows.
    """
    ends = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    current = ends.where(f"{a} is not null and {b} is not null and a > b").distinct().checkpoint()
    state = None
    while True:
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen[0] == 0 or seen == state:
            break
        state = seen
        current = star_round(current).checkpoint()
    roots = current.select(F.col("b").alias("vertex")).distinct()
    return current.toDF("vertex", "component").unionByName(
        roots.withColumn("component", F.col("vertex"))
    )
