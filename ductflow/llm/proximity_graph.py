"""A flat, robust-pruned proximity graph over one shard of unit vectors (Subramanya et al., 2019).

The graph is stored as a matrix with one adjacency list per row, padded with ``NO_NODE``.
Construction and search process points in batches so the inner loops are vectorised in NumPy.
"""

import math
from collections.abc import Iterator

import numpy as np

from ductflow.llm.vectors import find_separated_centres

NO_NODE = -1

_NUM_MEDOIDS = 8
_POINT_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-4


def double_angle_cosine(cosine: float) -> float:
    """Return the minimum cosine of two vectors that each have at least ``cosine`` with a third."""
    return math.cos(min(2 * math.acos(cosine), math.pi)) - _ROUNDING_TOLERANCE


def find_medoids(points: np.ndarray, threshold: float) -> np.ndarray:
    """Return search entry points: the index of the point nearest each of a few cluster centres."""
    centres = find_separated_centres(
        points, _NUM_MEDOIDS, double_angle_cosine(threshold)
    )
    return np.unique((points @ centres.T).argmax(axis=0))


def build_graph(
    points: np.ndarray, threshold: float, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph in growing batches: find candidates, prune them, and add reverse edges.

    Reverse edges are skipped for a point whose search finds a near duplicate. A cluster of near
    duplicates therefore acts as a single node and cannot trap greedy search. Range search still
    reaches them by traversing their edges backwards.
    """
    medoids = find_medoids(points, threshold)
    points = points.astype(np.float32)
    graph = np.full((len(points), degree), NO_NODE)
    shuffled = np.random.default_rng(0).permutation(len(points))
    order = np.concatenate([medoids, shuffled[~np.isin(shuffled, medoids)]])
    offset = 0
    while offset < len(order):
        batch = order[
            offset : offset + min(max(offset, len(medoids)), _POINT_BATCH_SIZE)
        ]
        offset += len(batch)
        entry_points = np.tile(medoids, (len(batch), 1))
        candidates, _ = greedy_search(
            points, graph, points[batch], entry_points, beam_width
        )
        graph[batch] = robust_prune(points, batch, candidates, degree, alpha)
        nearest_cosines = _compute_cosines(points, points[batch], graph[batch, :1])[
            :, 0
        ]
        _add_reverse_edges(points, graph, batch[nearest_cosines < threshold], alpha)
    return graph


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``beam_width`` nearest nodes found from ``entry_points``, and cosines."""
    beam = np.full((len(queries), beam_width), NO_NODE)
    cosines = np.full(beam.shape, -np.inf, np.float32)
    unexpanded = np.zeros(beam.shape, bool)
    visited = np.zeros((len(queries), len(points) + 1), bool)
    rows = np.arange(len(queries))
    frontier = entry_points
    while len(rows):
        frontier = np.where(visited[rows[:, None], frontier], NO_NODE, frontier)
        visited[rows[:, None], frontier] = True
        merged = np.hstack(
            [cosines[rows], _compute_cosines(points, queries[rows], frontier)]
        )
        top_indices = np.argsort(-merged, axis=1)[:, :beam_width]
        top_indices += merged.shape[1] * np.arange(len(rows))[:, None]
        cosines[rows] = merged.take(top_indices)
        beam[rows] = np.hstack([beam[rows], frontier]).take(top_indices)
        unexpanded[rows] = np.hstack([unexpanded[rows], frontier != NO_NODE]).take(
            top_indices
        )

        rows = rows[unexpanded[rows].any(axis=1)]
        nearest = unexpanded[rows].argmax(axis=1)
        unexpanded[rows, nearest] = False
        frontier = graph[beam[rows, nearest]]
    return beam, cosines


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node.

    Repeatedly keep the nearest candidate and drop any ``alpha`` times closer to it than to the node.
    """
    candidates = np.where(candidates == nodes[:, None], NO_NODE, candidates)
    distances = 1 - _compute_cosines(points, points[nodes], candidates)
    vectors = points[candidates]
    pairwise = alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
    neighbours = np.full((len(nodes), degree), NO_NODE)
    rows = np.arange(len(nodes))
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        chosen = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], NO_NODE
        )
        distances[
            (pairwise[rows, nearest] <= distances) | (candidates == chosen[:, None])
        ] = np.inf
        neighbours[:, slot] = chosen
    return neighbours


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray | None,
    threshold: float,
    beam_width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and point indices whose double-precision cosine is at least ``threshold``.

    Greedy search from the medoids locates each query's neighbourhood. The search then expands along
    edges in both directions, with no depth limit, from every point within twice the threshold
    angle. If ``queries`` is None, each point is used as a query and as its own extra entry point.
    """
    query_vectors = points if queries is None else queries
    medoids = find_medoids(points, threshold)
    points_f32 = points.astype(np.float32)
    expand_threshold = double_angle_cosine(threshold)
    for offset in range(0, len(query_vectors), _POINT_BATCH_SIZE):
        batch = np.arange(offset, min(offset + _POINT_BATCH_SIZE, len(query_vectors)))
        self_nodes = (batch if queries is None else np.full(len(batch), NO_NODE))[
            :, None
        ]
        entry_points = np.hstack(
            [np.where(medoids == self_nodes, NO_NODE, medoids), self_nodes]
        )
        queries_f32 = query_vectors[batch].astype(np.float32)
        beam, cosines = greedy_search(
            points_f32, graph, queries_f32, entry_points, beam_width
        )
        is_close = (cosines >= expand_threshold) & (beam != self_nodes)
        batch = batch[is_close.any(axis=1)]

        visited = np.zeros(len(points), bool)
        frontier = np.unique(beam[is_close])
        while len(frontier):
            visited[frontier] = True
            scores = query_vectors[batch] @ points[frontier].T
            query_indices, point_indices = np.nonzero(scores >= threshold)
            yield batch[query_indices], frontier[point_indices]
            adjacent = _get_adjacency_mask(
                graph, frontier[(scores >= expand_threshold).any(axis=0)]
            )
            frontier = np.flatnonzero(adjacent & ~visited)


def _get_adjacency_mask(graph: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the points with an edge to or from any of ``nodes``."""
    sources, targets = np.zeros((2, len(graph) + 1), bool)
    sources[nodes] = targets[graph[nodes]] = True
    return targets[:NO_NODE] | sources[graph].any(axis=1)


def _compute_cosines(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    dot_products = (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes == NO_NODE, -np.inf, dot_products)


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, sources: np.ndarray, alpha: float
) -> None:
    """Add edges back to each source from its neighbours, pruning nodes over the degree limit."""
    degree = graph.shape[1]
    targets = graph[sources].ravel()
    sources = np.repeat(sources, degree)
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == NO_NODE) :]
    nodes, group_starts, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    round_ids, slot = np.divmod(np.arange(len(order)) - group_starts[row], degree)
    for round_id in np.unique(round_ids):
        new_edges = np.full((len(nodes), degree), NO_NODE)
        in_round = round_ids == round_id
        new_edges[row[in_round], slot[in_round]] = sources[order][in_round]
        merged = -np.sort(-np.hstack([graph[nodes], new_edges]), axis=1)
        overflow_rows = np.flatnonzero(merged[:, degree] != NO_NODE)
        for rows in np.array_split(
            overflow_rows, len(overflow_rows) // _POINT_BATCH_SIZE + 1
        ):
            merged[rows, :degree] = robust_prune(
                points, nodes[rows], merged[rows], degree, alpha
            )
        graph[nodes] = merged[:, :degree]
