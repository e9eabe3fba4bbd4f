"""Exact Jaccard similarity self-join using Voronoi partitioning with boundary windows.

Based on Quickjoin (Jacox and Samet, 2008) and MRSimJoin (Silva and Reed, 2012). Each set is
assigned to the region of its nearest pivot, and the triangle inequality determines which sets must
be replicated into another region's window. A region that fits in one task is joined locally; a
larger one is split recursively with new pivots. Each pair is compared at most once.

Unrelated documents are all at distance 1, so random pivots cannot separate them and every window
would contain every set. Initial pivots are therefore chosen from neighbourhoods of overlapping
sets, and a set is only compared against regions with which it shares one of its rarest members.

Each replica of a set has a ``tags`` bitmask. Replicas with a bit in common are not compared,
because that pair is handled elsewhere.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    array_union,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from issueclock.llm.arrays import run_start_mask
from issueclock.llm.scratch import ScratchDir

VISITOR, CORE = 1, 2
DELEGATIONS = 2
PIVOTS_PER_SPLIT = 6
MAX_MATRIX_CELLS = 1 << 22
# Widen windows by this tolerance so that floating-point rounding never drops a pair.
EPSILON = 1e-9


@dataclass(frozen=True)
class RegionLimits:
    """Limits on the sets and total members joined in one task. These never affect the result."""

    sets: int = 1024
    members: int = 2_000_000


def link_similar_sets(
    sets: DataFrame,
    percent: int,
    count_links: bool,
    limits: RegionLimits,
    scratch: ScratchDir,
) -> DataFrame:
    """Link sets whose Jaccard similarity, as a percentage, is at least ``percent``.

    Each row of ``sets`` has a unique ``node``, a ``weight`` (document count), its ``members``, a
    ``prefix`` of them that overlaps the prefix of every matching set, and a ``novelty`` score,
    which is lowest for sets whose members occur in many others.

    Returns edges ``(node, other)`` with the same connected components as the full similarity graph,
    and ``n_links``, which sums per node to the total weight of its matches. Without ``count_links``
    that sum is a lower bound, and sets that match their pivot are not compared with each other.
    """
    assignments, replicas = _assign_initial_regions(sets, percent, scratch)
    # Two sets within half the distance threshold of the same pivot are guaranteed to match.
    factor = 200 if count_links else 100
    in_core = expr(f"{factor} * (either - both) <= {100 - percent} * either")
    core = assignments.filter(in_core)
    core_weights = scratch.save(
        core.groupBy("pivot").agg(F.sum("weight").alias("total"))
    )
    n_links = col("total") - col("weight") if count_links else lit(0)
    edge_dfs = [core.join(core_weights, "pivot").select("node", "pivot", n_links)]

    assigned = assignments.select(
        "node", "pivot", when(in_core, CORE).otherwise(0).alias("tags")
    ).union(replicas.select("node", "pivot", lit(VISITOR)))
    assigned = assigned.select(
        col("pivot").cast("string").alias("region"), "node", "tags"
    )
    set_sizes = sets.select("node", "n_members")
    for depth in count(1):
        assigned = scratch.save(assigned.join(set_sizes, "node"))
        plan = scratch.save(_plan_regions(assigned, limits))
        assigned = assigned.join(plan, ["region", "tags"]).select(
            "region", "node", "tags", "fits"
        )
        region_sets = assigned.join(sets.select("node", "weight", "members"), "node")
        edge_dfs.append(
            region_sets.filter("fits")
            .groupBy("region")
            .applyInArrow(
                lambda region: _join_region(region, percent),
                "node long, other long, n_links long",
            )
        )
        if plan.filter("NOT fits").isEmpty():
            return scratch.save(
                reduce(DataFrame.union, edge_dfs).toDF("node", "other", "n_links")
            )
        assigned = _split(region_sets.filter("NOT fits"), percent, depth, scratch)


def _assign_initial_regions(
    sets: DataFrame, percent: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return each set's nearest pivot, and the other pivots whose windows contain the set."""
    postings = sets.select("node", "novelty", explode("prefix").alias("member"))
    # Members with the same posting list form a neighbourhood, led by its lowest-novelty set.
    neighbourhoods = postings.groupBy("member").agg(
        F.count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("neighbourhood"),
        F.min(struct("novelty", "node")).alias("leader"),
    )
    shared = scratch.save(neighbourhoods.filter("holders > 1"))
    memberships = postings.join(shared, "member").select(
        "node", "neighbourhood", "leader"
    )
    memberships = scratch.save(memberships.distinct())

    # Point each set at its lowest-novelty leader, then follow the pointers to get fewer pivots.
    leaders = scratch.save(
        memberships.groupBy("node").agg(F.min("leader")["node"].alias("pivot"))
    )
    node_pivots = leaders
    next_pivots = leaders.toDF("pivot", "next")
    for _ in range(DELEGATIONS):
        node_pivots = node_pivots.join(next_pivots, "pivot").selectExpr(
            "node", "next AS pivot"
        )
    local_pivots = (
        memberships.join(node_pivots, "node")
        .select("neighbourhood", "pivot")
        .distinct()
    )
    candidates = (
        memberships.join(local_pivots, "neighbourhood")
        .select("node", "pivot")
        .distinct()
    )
    nearest = F.min(struct("distance", "pivot", "both", "either", "weight")).alias(
        "nearest"
    )
    assignments = _with_jaccard_distance(candidates, sets).groupBy("node").agg(nearest)
    assignments = scratch.save(assignments.select("node", "nearest.*"))

    # When two regions share a neighbourhood, replicate sets from the smaller into the larger.
    regions = assignments.groupBy("pivot").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    assigned = memberships.join(assignments, "node").select(
        "node", "neighbourhood", "pivot"
    )
    local_regions = assigned.drop("node").distinct().join(regions, "pivot")
    region_pairs = local_regions.selectExpr(
        "neighbourhood", "pivot AS home", "size AS home_size"
    ).join(local_regions, "neighbourhood")
    window_candidates = (
        region_pairs.filter("size > home_size OR size = home_size AND pivot < home")
        .join(assigned.withColumnRenamed("pivot", "home"), ["neighbourhood", "home"])
        .select("node", "pivot", "radius")
        .distinct()
    )
    in_window = col("distance") <= col("radius") + _distance_threshold(percent)
    return assignments, _with_jaccard_distance(window_candidates, sets).filter(
        in_window
    )


def _with_jaccard_distance(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the node-pivot intersection size (``both``), union size (``either``) and distance."""
    joined = pairs.join(sets.select("node", "weight", "members"), "node").join(
        sets.select(col("node").alias("pivot"), col("members").alias("theirs")), "pivot"
    )
    return (
        joined.withColumn(
            "both", size(array_intersect("members", "theirs")).cast("long")
        )
        .withColumn("either", size("members") - col("both") + size("theirs"))
        .withColumn("distance", 1 - col("both") / col("either"))
        .drop("members", "theirs")
    )


def _plan_regions(assigned: DataFrame, limits: RegionLimits) -> DataFrame:
    """Return each region's tags with pairs left to compare, and whether it fits in one task."""
    tag_counts = assigned.groupBy("region", "tags").agg(
        F.count("*").alias("sets"), F.sum("n_members").alias("members")
    )
    regions = tag_counts.groupBy("region").agg(
        collect_list(struct("tags", "sets", "members")).alias("kinds")
    )
    pending = expr(
        "filter(kinds, a -> exists(kinds, b -> a.tags & b.tags = 0 AND (a != b OR a.sets > 1)))"
    )
    n_sets, n_members = (_total(pending[field]) for field in ("sets", "members"))
    fits = (n_sets <= PIVOTS_PER_SPLIT) | (n_sets <= limits.sets) & (
        n_members <= limits.members
    )
    return regions.select(
        "region", fits.alias("fits"), explode(pending["tags"]).alias("tags")
    )


def _split(
    region_sets: DataFrame, percent: int, depth: int, scratch: ScratchDir
) -> DataFrame:
    """Split each region into Voronoi cells, plus a window region for each pair of cells.

    A set can match across a boundary only if its distances to the two pivots differ by at most
    twice the distance threshold. If one cell holds over a third of a region, the sets are too
    similar for pivots to separate and are hash-partitioned. Either way every new region is smaller.
    """
    node_hash = xxhash64("node", lit(depth))
    sampled = region_sets.groupBy("region", pmod(node_hash, lit(PIVOTS_PER_SPLIT))).agg(
        min_by("members", node_hash).alias("pivot")
    )
    pivots = scratch.save(
        sampled.groupBy("region").agg(collect_list("pivot").alias("pivots"))
    )
    distances = transform(
        "pivots", lambda pivot: _jaccard_distance(col("members"), pivot)
    )
    with_distances = region_sets.join(pivots, "region").select(
        "region", "node", "tags", distances.alias("to")
    )
    nearest = expr("array_position(to, array_min(to))")
    with_distances = scratch.save(with_distances).withColumn("cell", nearest)
    cell_counts = with_distances.groupBy("region", "cell").count()
    balance_flags = cell_counts.groupBy("region").agg(
        expr("3 * max(count) <= sum(count) AS parted")
    )

    hash_cell = pmod(xxhash64(node_hash), lit(PIVOTS_PER_SPLIT)) + 1
    distance_gap = try_element_at("to", "across") - array_min("to")
    replicas = (
        with_distances.join(scratch.save(balance_flags), "region")
        .withColumn("cell", when(col("parted"), col("cell")).otherwise(hash_cell))
        .withColumn("across", explode(sequence(lit(1), lit(PIVOTS_PER_SPLIT))))
        .filter(~col("parted") | (distance_gap <= 2 * _distance_threshold(percent)))
    )
    side = expr(
        "CASE WHEN cell < across THEN 1L WHEN cell > across THEN 2L ELSE 0L END"
    )
    cell_pair = least("cell", "across"), greatest("cell", "across")
    return replicas.select(
        concat_ws("/", "region", *cell_pair).alias("region"),
        "node",
        shiftleft(side, 2 * depth).bitwiseOR(col("tags")).alias("tags"),
    )


def _join_region(region: pa.Table, percent: int) -> pa.Table:
    """Return each linked set's local component root and the total weight of its matches."""
    nodes, tags, weights = (
        np.asarray(region[name]) for name in ("node", "tags", "weight")
    )
    sizes = np.asarray(pc.list_value_length(region["members"])).astype(np.int64)
    intersections = _compute_intersection_sizes(
        np.asarray(pc.list_flatten(region["members"])), sizes
    )
    linked = 100 * intersections >= percent * (sizes[:, None] + sizes - intersections)
    linked &= tags[:, None] & tags == 0
    np.fill_diagonal(linked, False)

    roots = np.arange(len(nodes))
    while not np.array_equal(
        min_roots := np.where(linked, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    table = pa.table(
        {"node": nodes, "other": nodes[roots], "n_links": linked @ weights}
    )
    return table.filter(linked.any(axis=1))


def _compute_intersection_sizes(members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for pairs of different sets by multiplying indicator matrices."""
    order = np.argsort(members)
    run_starts = run_start_mask(members[order])
    is_shared = ~(run_starts & np.roll(run_starts, -1))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(run_starts[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    width = columns.max(initial=-1) + 1
    step = MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, width, step):
        chunk = slice(*columns.searchsorted([start, start + step]))
        indicator = np.zeros((len(sizes), min(step, width - start)), np.float32)
        indicator[rows[chunk], columns[chunk] - start] = 1
        intersections += (indicator @ indicator.T).astype(np.int64)
    return intersections


def _jaccard_distance(left: Column, right: Column) -> Column:
    union_size = size(array_union(left, right))
    return 2 - (size(left) + size(right)) / union_size


def _distance_threshold(percent: int) -> float:
    return 1 - percent / 100 + EPSILON


def _total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
