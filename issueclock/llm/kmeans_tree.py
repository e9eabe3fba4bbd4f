"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2014)."""

import heapq
from dataclasses import dataclass

import numpy as np

BRANCHING = 16
LLOYD_STEPS = 10
# How many standard deviations above its centroid the best leaf of a subtree is expected to score.
OPTIMISM_FACTOR = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree in which node 0 is the root and ``children[i]`` lists node ``i``'s children.

    ``leaf_of`` maps nodes to leaf ids, contiguous within each subtree, and is -1 for inner nodes.
    ``spreads`` holds the RMS per-dimension standard deviation of the vectors under each node.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]
    leaf_of: list[int]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: int) -> "KMeansTree":
        """Split a non-empty sample until each leaf is within ``leaf_size`` or all duplicates."""
        rng = np.random.default_rng(0)
        node_rows, children, leaves, stack = [np.arange(len(sample))], {}, [], [0]
        while stack:
            node = stack.pop()
            rows = node_rows[node]
            n_clusters = min(BRANCHING, -(-len(rows) // leaf_size))
            labels = _k_means(sample[rows], n_clusters, rng)
            clusters = [rows[labels == label] for label in np.unique(labels)]
            if len(clusters) == 1:
                leaves.append(node)
                continue
            children[node] = range(len(node_rows), len(node_rows) + len(clusters))
            node_rows += clusters
            stack += children[node]
        leaf_ids = {node: leaf_id for leaf_id, node in enumerate(leaves)}
        return cls(
            np.array([sample[rows].mean(axis=0) for rows in node_rows]),
            np.array([np.sqrt(sample[rows].var(axis=0).mean()) for rows in node_rows]),
            [children.get(node, range(0)) for node in range(len(node_rows))],
            [leaf_ids.get(node, -1) for node in range(len(node_rows))],
        )

    @property
    def leaves(self) -> int:
        return max(self.leaf_of) + 1

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nearest = _nearest_centroids(vectors[rows], self.centres[children])
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaf_ids[rows] = self.leaf_of[node]
        return leaf_ids

    def visit(self, query: np.ndarray, budget: int) -> list[int]:
        """Return the first ``budget`` leaves reached by best-bin-first search."""
        direction = query / np.abs(query).max()
        spread_weight = OPTIMISM_FACTOR * np.linalg.norm(direction)
        # The tree is small, so one product for all its nodes is cheaper than one for each step.
        priorities = (
            -(self.centres @ direction + spread_weight * self.spreads)
        ).tolist()
        queue, visited = [(priorities[0], 0)], []
        while queue and len(visited) < budget:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                for child in children:
                    heapq.heappush(queue, (priorities[child], child))
            else:
                visited.append(self.leaf_of[node])
        return visited


def _k_means(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's cluster label. Initial centroids are distinct even if vectors repeat."""
    _, unique_idx = np.unique(
        vectors @ rng.normal(size=vectors.shape[1]), return_index=True
    )
    centroids = vectors[rng.permutation(unique_idx)[:n_clusters]]
    for _ in range(LLOYD_STEPS if len(centroids) > 1 else 0):
        labels = _nearest_centroids(vectors, centroids)
        membership = (np.unique(labels)[:, None] == labels).astype(float)
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return _nearest_centroids(vectors, centroids)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
