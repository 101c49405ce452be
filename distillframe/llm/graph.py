"""Approximate nearest-neighbour graph index for one shard of vectors (Subramanya et al., "DiskANN", 2019).

Points are inserted in batches. A greedy search of the partial graph finds candidate neighbours for each
point, and robust pruning keeps a directionally diverse subset. Searches are vectorized across the batch.
Node lists are padded with -1.
"""

from typing import NamedTuple

import numpy as np

from distillframe.llm.numeric import run_starts

_BATCH = 256
_ENTRY_POINTS = 32
_NUM_LARGEST_NORM_VECTORS = 128
_EMPTY = np.iinfo(np.int64).max


class Graph(NamedTuple):
    """Directed adjacency lists and search entry points. Every node is reachable from an entry point."""

    neighbours: np.ndarray
    entries: np.ndarray


def build_graph(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> Graph:
    """Build an inner-product search graph over distinct vectors, with at most `max_degree` edges per node.

    The inner product depends on both direction and norm. Edges are therefore based on direction only, and
    the entry points include the largest-norm vectors as well as random ones.
    """
    points, norms = _normalize_vectors(vectors)
    squared_norms = np.sum(points**2, axis=1, keepdims=True)
    ones = np.ones((len(points), 1), np.float32)
    # Augment the vectors so that the dot product of a target and a probe is their squared distance.
    targets = np.hstack([points, ones, squared_norms])
    probes = np.hstack([-2 * points, squared_norms, ones])
    insert_order = np.random.default_rng(0).permutation(len(points))
    # Let reverse edges exceed the degree limit by 50% before pruning, which avoids most of the pruning work.
    prune_threshold = max_degree + max_degree // 2
    edges = np.full((len(points), 2 * max_degree + max_degree // 2), -1, np.int32)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        edges[nodes] = -1
        for chunk in _batch_slices(len(nodes)):
            edges[nodes[chunk], :max_degree] = robust_prune(
                probes, targets, nodes[chunk], candidates[chunk], max_degree, alpha
            )

    n_inserted = 1
    while len(batch := insert_order[n_inserted : n_inserted + min(n_inserted, _BATCH)]):
        partial_graph = Graph(
            edges[:, :prune_threshold], insert_order[: min(n_inserted, _ENTRY_POINTS)]
        )
        prune(batch, beam_search(partial_graph, targets, probes[batch], beam_width)[1])
        _add_reverse_edges(edges, batch, max_degree)
        overfull_nodes = np.flatnonzero(edges[:, prune_threshold] >= 0)
        prune(overfull_nodes, edges[overfull_nodes])
        n_inserted += len(batch)
    overfull_nodes = np.flatnonzero(edges[:, max_degree] >= 0)
    prune(overfull_nodes, edges[overfull_nodes])

    largest_norm_nodes = np.argsort(-norms, kind="stable")[:_NUM_LARGEST_NORM_VECTORS]
    graph = Graph(
        edges[:, :max_degree],
        np.union1d(insert_order[:_ENTRY_POINTS], largest_norm_nodes),
    )
    return graph._replace(
        entries=np.union1d(graph.entries, _find_unreachable_nodes(graph))
    )


def search_graph(
    graph: Graph, vectors: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the approximate top `beam_width` nodes for each query, by descending inner product."""
    targets = (vectors / np.abs(vectors).max()).astype(np.float32)
    probes, _ = _normalize_vectors(-queries)
    return np.vstack(
        [
            beam_search(graph, targets, probes[chunk], beam_width)[0]
            for chunk in _batch_slices(len(probes))
        ]
    )


def beam_search(
    graph: Graph, targets: np.ndarray, probes: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize `dot(probe, target)` for each probe. Return the final beams and all expanded nodes.

    Each beam entry packs the cost, node id and a low "expanded" bit into one key, so a plain sort orders by cost.
    """
    visited = np.zeros((len(probes), len(targets) + 1), bool)
    visited[:, np.r_[graph.entries, -1]] = True
    entry_keys = _keys(probes @ targets[graph.entries].T, graph.entries)
    beams = np.sort(
        np.hstack([entry_keys, np.full((len(probes), beam_width), _EMPTY)])
    )[:, :beam_width]
    expanded = []
    while len(active := np.flatnonzero((is_unexpanded := beams & 1 == 0).any(axis=1))):
        best_slots = is_unexpanded[active].argmax(axis=1)
        beams[active, best_slots] |= 1
        expanded.append(np.full(len(probes), -1))
        expanded[-1][active] = _unpack_node_ids(beams[active, best_slots])
        candidates = graph.neighbours[expanded[-1][active]]
        keys = _keys(
            (targets.take(candidates, axis=0) @ probes[active, :, None])[..., 0],
            candidates,
        )
        keys[visited[active[:, None], candidates]] = _EMPTY
        visited[active[:, None], candidates] = True
        beams[active] = np.sort(np.hstack([beams[active], keys]))[:, :beam_width]
    return _unpack_node_ids(beams), np.stack(expanded, axis=1)


def robust_prune(
    probes: np.ndarray,
    targets: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `max_degree` neighbours from each node's distinct candidates, nearest first.

    A candidate is pruned once it is `alpha` times closer to a selected neighbour than to the node. Candidates
    at least as close to the node as to every selected neighbour take priority, so that a dense cluster cannot
    fill the adjacency list.
    """
    rows = np.arange(len(nodes))
    candidates = candidates[:, (candidates >= 0).any(axis=0)]
    candidate_vectors = targets[candidates]
    distances = np.maximum((candidate_vectors @ probes[nodes, :, None])[..., 0], 0)
    pairwise_distances = probes[candidates] @ candidate_vectors.transpose(0, 2, 1)
    dist_to_selected = np.where(candidates >= 0, np.float32(np.inf), np.float32(-1))
    penalized_distances = distances + distances.max(axis=1, keepdims=True)
    selected = np.full((len(nodes), max_degree), -1)
    for slot in range(max_degree):
        priority = np.where(
            dist_to_selected >= distances, distances, penalized_distances
        )
        priority[alpha**2 * dist_to_selected < distances] = np.inf
        best_idx = priority.argmin(axis=1)
        selected[:, slot] = np.where(
            priority[rows, best_idx] < np.inf, candidates[rows, best_idx], -1
        )
        np.minimum(
            dist_to_selected, pairwise_distances[rows, best_idx], out=dist_to_selected
        )
        dist_to_selected[rows, best_idx] = -1
    return selected


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float32 unit vectors and the original L2 norms."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    return (vectors / norms[:, None]).astype(np.float32), norms


def _add_reverse_edges(
    edges: np.ndarray, new_nodes: np.ndarray, max_degree: int
) -> None:
    """Add up to `max_degree` reverse edges to each node, preferring the new nodes that ranked it highest."""
    dst = edges[new_nodes, :max_degree].T.ravel()
    src = np.tile(new_nodes, max_degree)
    order = np.argsort(dst, kind="stable")[np.count_nonzero(dst < 0) :]
    dst, src, group_starts = dst[order], src[order], run_starts(dst[order])
    group_sizes = np.diff(group_starts, append=len(dst))
    rank_in_group = np.arange(len(dst)) - np.repeat(group_starts, group_sizes)
    slots = (
        np.repeat((edges[dst[group_starts]] >= 0).sum(axis=1), group_sizes)
        + rank_in_group
    )
    within_limit = rank_in_group < max_degree
    edges[dst[within_limit], slots[within_limit]] = src[within_limit]


def _find_unreachable_nodes(graph: Graph) -> np.ndarray:
    visited = np.r_[np.zeros(len(graph.neighbours), bool), True]
    frontier = graph.entries
    while len(frontier):
        visited[frontier] = True
        neighbours = np.unique(graph.neighbours[frontier])
        frontier = neighbours[~visited[neighbours]]
    return np.flatnonzero(~visited)


def _keys(costs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = costs.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _unpack_node_ids(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1


def _batch_slices(count: int) -> list[slice]:
    return [slice(start, start + _BATCH) for start in range(0, count, _BATCH)]
