"""Connected components of a large graph, by alternating star operations.

Each round points every node's larger neighbours at the smallest node it
knows (large star), then its smaller ones (small star), until every component
is one star around its smallest node. The number of rounds grows with the
logarithm of the graph's size. Minima are combined before each shuffle, and
the joins can split a node with very many edges, so a hub costs no more than
its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.session import require_checkpoint_dir


def _mark(edges: DataFrame) -> tuple:
    """Tells one set of edges from another."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` that isn't the smallest.

    ``edges`` has two columns of one orderable type without nulls; direction,
    repeats and loops don't matter.
    """
    require_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    mark = _mark(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select("high", F.least("high", "least").alias("least"))
        large = both.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = small.unionByName(least.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
