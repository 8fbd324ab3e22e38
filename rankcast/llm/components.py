"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.workers import prepare


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    edges has long columns a and b; rows with a null and self-links count for
    nothing. Returns node, component. Each pass points nodes at the smallest
    neighbour of their neighbourhood, first the larger neighbours, then the
    smaller ones, until every component is a star. A pass reads and writes at
    most as many rows as there are edges, whatever the degree of a node, and
    is checkpointed, so that lost executors cost one pass.
    """
    prepare(edges.sparkSession)
    star = (edges.where("a != b")
            .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    before = None
    while True:
        state = star.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.sum(F.expr("v % 1000003"))).first()
        if state == before or not state[0]:
            return (star.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
                    .union(star.select("v", "v").distinct()).groupBy("node").agg(F.min("component").alias("component")))
        before = state
        both = star.union(star.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        star = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .union(least).distinct().checkpoint())
