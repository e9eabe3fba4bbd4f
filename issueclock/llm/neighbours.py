"""Approximate nearest neighbour search by inner product, using a k-means tree index.

The tree is fitted on a bounded sample and sent to all tasks, which assign each vector to a leaf.
Adjacent leaves are packed into cells of roughly equal size, and large leaves span several cells.
Each query traverses the tree once and is routed to the cells containing the leaves it visits, so a
task only holds one cell and one lane (hash bucket) of queries at a time.

The search budget (number of leaves to visit) is calibrated empirically: exact search on a sample of
queries provides the ground truth, and the budget grows until that sample meets the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from issueclock.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    to_lists,
)
from issueclock.llm.columns import bounded_sample
from issueclock.llm.kmeans_tree import KMeansTree
from issueclock.llm.scratch import ScratchDir

DEFAULT_K = 20
BUDGET_GROWTH_FACTOR = 1.15
QUERIES_PER_STEP = 128
CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    Attributes:
        recall: Target recall for budget calibration.
        sample_values: Maximum size of the training sample, in vector components.
        leaf_size: Approximate number of sampled vectors per leaf.
        probes: Maximum number of queries used for calibration.
        task_values: Approximate number of indexed vector components per task. The same limit
            applies separately to query components.
    """

    recall: float = 0.95
    sample_values: int = 4_000_000
    leaf_size: int = 48
    probes: int = 256
    task_values: int = 500_000


class Calibration(NamedTuple):
    """The ``recall`` measured on sample queries when searching ``budget`` out of ``leaves``."""

    budget: int
    leaves: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the approximate top ``k`` per ``query_id``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The score is
    the inner product, summed sequentially in double precision, with ties broken by ascending id.
    A query never matches its own id, and returns all candidates if there are at most ``k``.

    Rows are dropped if the id is null, or the vector is null, all zeros, or contains a null or
    non-finite value. Shorter vectors are zero-padded. Rows with the same id are deduplicated in the
    result, keeping the highest score.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct()
    if vectors.isEmpty():
        return _top_k_per_query(
            vectors.sparkSession.createDataFrame([], CANDIDATE_SCHEMA), k
        ).drop("leaf")
    index = TreeIndex(vectors, settings)
    return index.search(queries, k, index.calibrate(queries, k).budget).drop("leaf")


class TreeIndex:
    """A k-means tree index over already validated vectors, reusable across query sets."""

    def __init__(self, vectors: DataFrame, settings: SearchSettings = SearchSettings()):
        spark = vectors.sparkSession
        width = vectors.agg(F.max(size("embedding"))).first()[0]
        sample_df = bounded_sample(
            vectors, max(settings.sample_values // width, 1), "vec_id"
        )
        sample_embeddings = sample_df.toArrow().sort_by("vec_id")["embedding"]
        tree = KMeansTree.fit(_to_matrix(sample_embeddings, width), settings.leaf_size)

        @arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.place(_to_matrix(embeddings, width)))

        assigned_df = ScratchDir(spark, "neighbours").save(
            vectors.withColumn("leaf", assign_leaf("embedding"))
        )
        leaf_counts = assigned_df.groupBy("leaf").count().toArrow()
        sizes = np.bincount(
            leaf_counts["leaf"], leaf_counts["count"], tree.leaves
        ).astype(np.int64)
        self.settings = settings
        self.layout = _LeafLayout(
            tree, width, sizes, max(settings.task_values // width, 1)
        )
        self.vectors = self.layout.with_cells(assigned_df)

    def calibrate(self, queries: DataFrame, k: int) -> Calibration:
        """Find the first budget whose sample recall, minus two standard errors, meets the target."""
        tree = self.layout.tree
        probes_df = bounded_sample(queries, self.settings.probes, "vec_id", "embedding")
        exact = self.search(probes_df, k, tree.leaves).toArrow()
        query_ids = np.asarray(exact["query_id"])
        leaves = np.asarray(exact["leaf"])
        probe_table = probes_df.toArrow()
        probe_ids = probe_table["vec_id"].to_pylist()
        probe_vectors = self.layout.matrix(probe_table)

        visit_ranks = []
        for probe_id, query in zip(probe_ids, probe_vectors, strict=True):
            if len(target_leaves := leaves[query_ids == probe_id]):
                visit_ranks.append(
                    np.argsort(tree.visit(query, tree.leaves))[target_leaves]
                )
        budget = 1
        while budget < tree.leaves and visit_ranks:
            recalls = np.array([np.mean(ranks < budget) for ranks in visit_ranks])
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(visit_ranks))
                >= self.settings.recall
            ):
                return Calibration(budget, tree.leaves, float(recalls.mean()))
            budget = math.ceil(budget * BUDGET_GROWTH_FACTOR)
        return Calibration(tree.leaves, tree.leaves, 1.0)

    def search(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        """Return each query's top ``k`` matches from its first ``budget`` leaves.

        More leaves are searched if those contain too few candidates.
        """
        layout = self.layout
        routed_queries, routed_vectors = self.meetings(queries, k, budget)
        candidates = (
            routed_queries.groupBy("cell", "lane")
            .cogroup(routed_vectors.groupBy("cell", "lane"))
            .applyInArrow(
                lambda left, right: layout.scan(left, right, k), CANDIDATE_SCHEMA
            )
        )
        return _top_k_per_query(candidates, k)

    def meetings(
        self, queries: DataFrame, k: int, budget: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the queries and vectors keyed by ``cell`` and ``lane`` for cogrouping.

        ``lane`` is a salt whose range grows with the cell's query count, spreading hot cells across
        tasks. Cells with no queries are not shuffled, so pruning the tree reduces shuffle volume as
        well as the number of inner products.
        """
        layout = self.layout
        scratch = ScratchDir(queries.sparkSession, "neighbour-search")
        schema = StructType(
            [*queries.schema, *StructType.fromDDL("cell long, leaves array<int>")]
        )
        routed_queries = scratch.save(
            queries.mapInArrow(partial(layout.route, k=k, budget=budget), schema)
        )
        num_lanes = ceil(count("*") / layout.cell_rows).alias("lanes")
        lane_counts = scratch.save(routed_queries.groupBy("cell").agg(num_lanes))
        hashed_lane = pmod(xxhash64("vec_id", "embedding"), col("lanes"))
        all_lanes = explode(sequence(lit(0), col("lanes") - 1))
        return (
            routed_queries.join(lane_counts, "cell")
            .withColumn("lane", hashed_lane)
            .drop("lanes"),
            self.vectors.join(lane_counts, "cell")
            .withColumn("lane", all_lanes)
            .drop("lanes"),
        )


@dataclass(frozen=True)
class _LeafLayout:
    """Partitioning of the concatenated leaves into cells of about ``cell_rows`` vectors."""

    tree: KMeansTree
    width: int
    sizes: np.ndarray
    cell_rows: int

    def matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _to_matrix(rows["embedding"], self.width)

    def with_cells(self, assigned_df: DataFrame) -> DataFrame:
        @arrow_udf("long")
        def assign_cell(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            leaf = np.asarray(leaves)
            position = (
                counts_to_offsets(self.sizes)[leaf]
                + np.asarray(hashes) % self.sizes[leaf]
            )
            return pa.array(position // self.cell_rows)

        return assigned_df.withColumn(
            "cell", assign_cell("leaf", xxhash64("vec_id", "embedding"))
        )

    def route(
        self, batches: Iterator[pa.RecordBatch], k: int, budget: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and ``cell``, listing the ``leaves`` to search in that cell."""
        tree = self.tree
        offsets = counts_to_offsets(self.sizes)
        first_cell = offsets[:-1] // self.cell_rows
        last_cell = (offsets[1:] - 1) // self.cell_rows
        cell_counts = np.where(self.sizes > 0, last_cell - first_cell + 1, 0)

        def select_leaves(query: np.ndarray) -> np.ndarray:
            visited = tree.visit(query, budget)
            while self.sizes[visited].sum() <= k and len(visited) < len(self.sizes):
                visited = tree.visit(query, 2 * len(visited))
            return np.sort(visited)

        for batch in batches:
            for start in range(0, len(batch), QUERIES_PER_STEP):
                chunk = batch.slice(start, QUERIES_PER_STEP)
                visited = [select_leaves(query) for query in self.matrix(chunk)]
                row = np.repeat(
                    np.arange(len(chunk)), [len(leaves) for leaves in visited]
                )
                leaf = np.concatenate(visited)
                cell = concat_ranges(first_cell[leaf], cell_counts[leaf])
                row = np.repeat(row, cell_counts[leaf])
                leaf = np.repeat(leaf, cell_counts[leaf])
                run_starts = np.flatnonzero(run_start_mask(row) | run_start_mask(cell))
                leaves = to_lists(
                    leaf.astype(np.int32), np.diff(run_starts, append=len(leaf))
                )
                routed = chunk.take(row[run_starts]).append_column(
                    "cell", pa.array(cell[run_starts])
                )
                yield routed.append_column("leaves", leaves)

    def scan(self, query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
        """Find each query's top ``k`` ids among its visited leaves within one cell."""
        vector_table = vector_table.sort_by("leaf")
        ids = np.asarray(vector_table["vec_id"])
        leaves = np.asarray(vector_table["leaf"])
        vectors = self.matrix(vector_table)
        # Over-fetch so that duplicate ids cannot push distinct ids out of the top k.
        limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start in range(0, len(query_table) if limit else 0, QUERIES_PER_STEP):
            chunk = query_table.slice(start, QUERIES_PER_STEP)
            query_ids = np.asarray(chunk["vec_id"])
            queries = self.matrix(chunk)
            products = _masked_inner_products(queries, chunk["leaves"], vectors, leaves)
            products[query_ids[:, None] == ids] = -np.inf
            rows, columns, scores = _select_top_products(
                products, queries, vectors, ids, limit
            )
            results.append((query_ids[rows], columns, scores))
        query_ids, columns, scores = map(np.concatenate, zip(*results, strict=True))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": ids[columns],
                "score": scores,
                "leaf": leaves[columns],
            }
        )


def _masked_inner_products(
    queries: np.ndarray,
    query_leaves: pa.ChunkedArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Compute query-vector inner products, with ``-inf`` for vectors in unvisited leaves."""
    visited = np.asarray(pc.list_flatten(query_leaves))
    order = np.argsort(visited, kind="stable")
    query_rows = np.repeat(np.arange(len(queries)), pc.list_value_length(query_leaves))[
        order
    ]
    run_starts = np.flatnonzero(run_start_mask(visited[order]))
    starts, ends = (
        leaves.searchsorted(visited[order[run_starts]], side)
        for side in ("left", "right")
    )
    products = np.full((len(queries), len(vectors)), -np.inf)
    for rows, start, end in zip(
        np.split(query_rows, run_starts[1:]), starts, ends, strict=True
    ):
        products[rows, start:end] = queries[rows] @ vectors[start:end].T
    return products


def _select_top_products(
    products: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    limit: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and exact score of the top ``limit`` inner products in each row.

    Rounding error in a matrix product varies by position. Candidates above the cutoff or within
    tolerance of it are rescored in a fixed summation order, so identical vectors get equal scores.
    """
    magnitude = np.abs(queries) @ np.abs(vectors).max(axis=0)
    tolerance = 4 * np.finfo(float).eps * vectors.shape[1] * magnitude
    cutoff = np.partition(products, -limit, axis=1)[:, -limit] - tolerance
    rows, columns = np.nonzero((products >= cutoff[:, None]) & (products > -np.inf))
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, vectors.T, strict=True):
        scores += query_component[rows] * vector_component[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    top_indices = order[np.arange(len(rows)) - rows.searchsorted(rows) < limit]
    return rows[top_indices], columns[top_indices], scores[top_indices]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_non_zero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a dense matrix, zero-padded or truncated to ``width`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = np.asarray(pc.list_value_length(embeddings))
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(embeddings)
    )
    return matrix[:, :width]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated_df = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), max_by("leaf", "score").alias("leaf")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    )
    return ranked_df.filter(col("rank") <= k)
