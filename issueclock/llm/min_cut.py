"""Minimum s-t cut for binary labelling, using augmenting paths."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of source-side nodes for the minimum cut with the smallest source side.

    A positive terminal is a capacity from the source to that node, and a negative one a capacity
    from the node to the sink. Edges are undirected ``(node, node, capacity)`` tuples.

    Flow is pushed from one node at a time along shortest paths. If a BFS cannot reach the sink, the
    nodes it visited form a closed set that later searches skip, so long pages take roughly linear
    time.
    """
    supply = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    closed = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not closed[start]:
            parents, queue = {start: start}, [start]
            for node in queue:
                if supply[node] < 0:
                    _augment(supply, residual, parents, node)
                    break
                for neighbour, capacity in residual[node].items():
                    if capacity and neighbour not in parents and not closed[neighbour]:
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    closed[node] = True
    return closed


def _augment(
    supply: list[int], residual: list[dict[int, int]], parents: dict[int, int], end: int
) -> None:
    path, node = [], end
    while parents[node] != node:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        supply[node], -supply[end], *(residual[tail][head] for tail, head in path)
    )
    supply[node] -= flow
    supply[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
