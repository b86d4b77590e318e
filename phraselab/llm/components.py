"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselab.llm.tables import discard, saved


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of those."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    below = edges.join(least, "high").where("low > least").select("low", "least")
    return below.union(least).toDF("high", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node; a component is named by its smallest node.

    ``edges`` has two columns of numbers, in any order; loops and repeats do no
    harm.  Links are moved to ever smaller nodes until each component is a star.
    Every step is written out, so none is computed twice.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = saved(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "edges")
    state = None
    while True:
        moved = saved(_to_smallest_below(_to_smallest_neighbour(edges).distinct()).distinct(), "edges")
        discard(edges)
        edges = moved
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
