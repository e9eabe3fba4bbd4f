import math
from collections import defaultdict

import numpy as np

from issueclock.llm import queries
from issueclock.llm.kmeans_tree import KMeansTree
from issueclock.llm.neighbours import SearchSettings, TreeIndex, find_nearest_neighbours
from tests.support import create_df, read_rows, values

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def dot_product(left, right):
    total = 0.0
    for x, y in zip(left, right, strict=False):
        total += x * y
    return total


def answers(result):
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in values(
        result, "query_id", "rank", "vec_id", "score"
    ):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def recall(neighbours_by_query, rows, k=20):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.where(
            ids == query_id, -np.inf, (matrix * matrix[ids == query_id]).sum(axis=1)
        )
        hits += len(set(ids[np.lexsort((ids, -scores))[:k]]) & dict(neighbours).keys())
    return hits / (k * len(neighbours_by_query))


def make_clustered_rows():
    """Generate synthetic vectors with varying norms in 30 clusters. A third are identical."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 16))[rng.integers(30, size=4500)]
    matrix = (matrix + 0.3 * rng.normal(size=matrix.shape)) * rng.uniform(
        0.5, 2, (4500, 1)
    )
    matrix[::3] = 2 * matrix[0]
    return list(enumerate(matrix.astype(np.float32).tolist()))


def test_query_meets_recall_target_with_exact_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    result = queries.nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    neighbours_by_query = answers(result)
    assert neighbours_by_query.keys() == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == 20 and neighbours == sorted(
            neighbours, key=lambda pair: (-pair[1], pair[0])
        )
        assert all(
            score == dot_product(vectors[query_id], vectors[vec_id])
            for vec_id, score in neighbours
        )
    assert recall(neighbours_by_query, list(vectors.items())) >= 0.9


def test_calibration_generalizes_to_unseen_queries_across_many_cells(spark):
    rows = make_clustered_rows()
    vectors = create_df(spark, VECTORS_SCHEMA, rows)
    settings = SearchSettings(
        sample_values=30_000, leaf_size=16, probes=60, task_values=3000
    )
    index = TreeIndex(vectors, settings)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    calibration = index.calibrate(query_vectors, 20)
    assert calibration.budget < calibration.leaves / 3
    assert (
        recall(answers(index.search(query_vectors, 20, calibration.budget)), rows)
        >= 0.9
    )
    assert max(values(index.vectors.groupBy("cell").count(), "count")) < 300


def test_cell_replication_scales_with_query_load(spark):
    vectors = create_df(
        spark, VECTORS_SCHEMA, [row for row in make_clustered_rows() if row[0] % 3]
    )
    index = TreeIndex(vectors, SearchSettings(leaf_size=16, task_values=1600))
    routed_queries, candidates = index.meetings(vectors, k=1, budget=2)
    assert candidates.count() < 5 * vectors.count()
    assert max(values(routed_queries.groupBy("cell", "lane").count(), "count")) < 150
    _, candidates = index.meetings(vectors.filter("vec_id = 1"), k=1, budget=2)
    assert 0 < candidates.count() < vectors.count() / 5


def test_larger_leaf_budget_preserves_traversal_order():
    sample = np.array([vector for _, vector in make_clustered_rows()])
    tree = KMeansTree.fit(sample, 20)
    all_leaves = tree.visit(sample[1], tree.leaves)
    assert (
        sorted(all_leaves) == list(range(tree.leaves))
        and tree.visit(sample[1], 7) == all_leaves[:7]
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (3, [2.0]),
        (3, [1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(5, None), (6, []), (7, [0.0, 0.0]), (8, [1.0, None]), (None, [9.0, 9.0])]
    rows += [(9, [math.nan, 1.0]), (10, [-math.inf, 1.0])]
    vectors = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 AS score", "2 AS leaf"
    )
    assert answers(
        find_nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (2, 3)"))
    ) == {
        1: [(2, 2.0), (3, 2.0), (4, -1.0)],
        4: [(1, -1.0), (3, -1.0), (2, -2.0)],
    }
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    assert find_nearest_neighbours(empty_df, vectors).collect() == []
    assert find_nearest_neighbours(vectors, empty_df).collect() == []
