"""Minimum s-t cut solver for a single page's block graph."""

from collections import Counter, deque
from collections.abc import Iterable, Sequence


def min_cut_labels(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut over terminal and pairwise edges.

    A positive terminal capacity is an edge from the source, and a negative one is an edge to the sink. Each
    node's excess is pushed along shortest augmenting paths until it is exhausted. If the sink is unreachable,
    all visited nodes are permanently assigned to the source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    residual = [Counter() for _ in terminal_capacities]
    for u, v, weight in edges:
        residual[u][v] += weight
        residual[v][u] += weight
    on_source_side = [False] * len(excess)
    for start_node in range(len(excess)):
        while excess[start_node] > 0 and not on_source_side[start_node]:
            predecessors = {start_node: start_node}
            queue = deque([start_node])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            if queue:
                _augment(excess, residual, predecessors, queue[0])
            else:
                for node in predecessors:
                    on_source_side[node] = True
    return on_source_side


def _augment(
    excess: list[int],
    residual: list[Counter],
    predecessors: dict[int, int],
    deficit_node: int,
) -> None:
    path, node = [], deficit_node
    while predecessors[node] != node:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        excess[node],
        -excess[deficit_node],
        *(residual[tail][head] for tail, head in path)
    )
    excess[node] -= flow
    excess[deficit_node] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
