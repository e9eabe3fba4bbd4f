"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from issueclock.llm.scratch import ScratchDir

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, scratch: ScratchDir, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges ``(node, other)``, map each ``node`` to its component's smallest node, ``root``.

    Roots themselves are omitted. Each task first contracts its shard of the edges into stars, which
    saves iterations. The iteration count is logarithmic in the size of the largest component, and
    no task collects a node's adjacency list.
    """
    shard_id = pmod(xxhash64("node", "other"), lit(edges.count() // edges_per_task + 1))
    shards = edges.withColumn("share", shard_id).groupBy("share")
    edges = scratch.save(
        shards.applyInArrow(_build_local_stars, "node long, other long")
    )
    while not _is_star_forest(edges):
        symmetric = edges.unionByName(edges.toDF("other", "node"))
        min_neighbours = scratch.save(_find_min_neighbours(symmetric))
        large_star = (
            symmetric.filter("other > node")
            .join(min_neighbours, "node")
            .select("other", "least")
        )
        edges = scratch.save(_normalize_edges(large_star))

        min_neighbours = scratch.save(_find_min_neighbours(edges))
        small_star = edges.join(min_neighbours, "node").select("other", "least")
        edges = scratch.save(_normalize_edges(small_star.union(min_neighbours)))
    return edges.toDF("node", "root")


def _build_local_stars(edges: pa.Table) -> pa.Table:
    nodes, pairs = np.unique(
        np.concatenate([edges["node"], edges["other"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    pairs = pairs.reshape(2, -1)
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        pairs = roots[pairs]
    return pa.table({"node": nodes, "other": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.columns
    edges = pairs.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    )
    return edges.filter("node != other").distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min(least("node", "other")).alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both outgoing and incoming edges."""
    nodes = edges.select(posexplode(array("node", "other")).alias("is_target", "node"))
    stats = nodes.groupBy("node").agg(
        count("*").alias("edges"), F.min("is_target").alias("root")
    )
    return stats.filter("edges > 1 AND root = 0").isEmpty()
