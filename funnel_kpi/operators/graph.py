"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.sources.tables import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; component = its smallest node.

    Alternates two contractions until every edge points at its component's smallest node:
    first each node's larger neighbours are linked to the smallest node near it, then each
    node's smaller neighbours are. The number of rounds grows with the logarithm of the
    longest chain; hub nodes are only ever aggregated, never gathered. Edges with a missing
    end and loops are ignored; an empty graph has no nodes.
    """
    current = stored(
        spark,
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(),
    )
    before = None
    while True:
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            break
        before = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.where(F.col("v") > F.col("u"))
            .join(nearest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = stored(
            spark,
            small.where(F.col("u") != F.col("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v")))
            .distinct(),
        )
    own = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(own)
