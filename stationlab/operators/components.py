"""Connected components of an undirected graph with DataFrame joins.

The alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is
an aggregation and a join over the edge list, converging in O(log² n)
rounds to a star around each component's smallest node. Every round is
checkpointed so the lineage stays short, and a component's hub is spread
by adaptive skew handling rather than gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators.sizing import tasks_for
from stationlab.session import checkpoint_dir

# Rounds after which the loop stops with an error; a graph of 10^9 nodes
# needs far fewer.
MAX_ROUNDS = 200


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        both.join(mins, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = oriented.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    to_min = oriented.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = mins.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_to_min).where(F.col("u") != F.col("v")).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    return a.count() == b.count() and a.join(b, ["u", "v"], "left_anti").limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    Returns ``node`` and ``component``. Self-loops are ignored; isolated
    nodes without any edge do not appear.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    current = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    # Every task of a checkpoint writes a file, so rounds over few edges run in few tasks.
    tasks = tasks_for(current)
    for _ in range(MAX_ROUNDS):
        large = _large_star(current).coalesce(tasks).checkpoint()
        small = _small_star(large).coalesce(tasks).checkpoint()
        if _same_edges(small, current):
            current = small
            break
        current = small
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots).distinct()
