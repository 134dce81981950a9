"""Minimum-cost binary labelling of the nodes of a small graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def label_by_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that maximise the total gain of the True nodes minus the weight of the cut edges.

    A positive gain is a capacity from the source to the node, and a negative gain is one from the node to the sink.
    Edges ``(a, b, weight)`` are undirected. Nodes reachable from the source in the final residual graph are
    labelled True, which gives the optimal labelling with the fewest True nodes.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight
    reachable = [False] * len(excess)
    # Augment single-edge paths first, which leaves little work for the breadth-first searches.
    for node, neighbours in enumerate(residual):
        for neighbour in neighbours:
            if excess[node] > 0 > excess[neighbour]:
                _augment([(node, neighbour)], node, neighbour, excess, residual)
    for start in range(len(excess)):
        while excess[start] > 0 and not reachable[start]:
            parents, end = _find_augmenting_path(start, excess, residual, reachable)
            if end is None:
                # These nodes cannot reach the sink, so no later augmenting path passes through them.
                for node in parents:
                    reachable[node] = True
            else:
                path, node = [], end
                while node != start:
                    path.append((parents[node], node))
                    node = parents[node]
                _augment(path, start, end, excess, residual)
    return reachable


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], reachable: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not reachable[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _augment(
    path: list[tuple[int, int]],
    start: int,
    end: int,
    excess: list[int],
    residual: list[dict],
) -> None:
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
