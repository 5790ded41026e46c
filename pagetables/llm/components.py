"""Connected components of an edge table by alternating star contraction.

Each round moves the neighbours of every node to the smallest of them, first for the
larger neighbours and then for the smaller ones, until each node hangs on the smallest
id of its component.  Only aggregates and joins are used, so no component meets in one
task.
"""

from __future__ import annotations

import gc

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.session import checkpoint_root


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``n`` positions reaches by the links (a[i], b[i])."""
    roots = np.arange(n)
    while True:
        low = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, roots[a], low)
        np.minimum.at(new, roots[b], low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so only once the driver's garbage collectors find the plans gone, which on a quiet driver
    can take longer than a job with many rounds lasts.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node in ``edges`` (columns a and b, undirected) but the smallest of each component.

    Loops, repeated edges and edges with a null end are allowed and change nothing.
    Every round is checkpointed, so plans stay short and lost executors cost one round.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("component", "id"))
        lowest = both.groupBy("id").agg(F.min(F.least("id", "component")).alias("low"))
        large = both.where("component > id").join(lowest, "id").select(F.col("component").alias("id"), F.col("low").alias("component"))
        lowest = large.groupBy("id").agg(F.min("component").alias("low"))
        moved = large.join(lowest, "id").where("component <> low").select(F.col("component").alias("id"), F.col("low").alias("component"))
        links = moved.union(lowest).distinct().checkpoint()
        seen = links.agg(F.count("*"), F.sum(F.hash("id", "component").cast("long"))).first()
        if seen == state:
            free_shuffles(edges.sparkSession)
            return links
        state = seen
