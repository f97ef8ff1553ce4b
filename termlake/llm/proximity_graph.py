"""Build a directed proximity graph for one shard using greedy search and robust pruning.

Based on Subramanya et al., "DiskANN" (2019). Points are inserted in batches of doubling size, as in
Manohar et al., "ParlayANN" (2024), so that every step is vectorized over a whole batch.

``neighbours`` has one row of out-edges per point. Empty slots hold the sentinel ``len(points)``, an invalid node id.
"""

import numpy as np

from termlake.llm.arrays import index_within_group, is_group_start

# A beam entry is packed into a sortable uint64: distance in the high bits, then the node id and a visited flag.
_POINT_BITS = 20
_TAG_MASK = np.uint64((2 << _POINT_BITS) - 1)
_EMPTY_SLOT = np.iinfo(np.uint64).max

MAX_POINTS = (1 << _POINT_BITS) - 1
SEARCHES_PER_STEP = 256


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return distances.view(np.uint64) & ~_TAG_MASK | nodes.astype(np.uint64) << 1


def _decode_node_ids(entries: np.ndarray, sentinel: int) -> np.ndarray:
    return np.minimum((entries & _TAG_MASK) >> 1, sentinel).astype(np.int32)


def beam_search(
    points: np.ndarray,
    neighbours: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a greedy search for each query and return the ``width`` nearest points found and all points visited.

    Each step expands the nearest unvisited point in the beam, until none remain.
    """
    sentinel = len(points)
    seen = np.zeros((len(queries), sentinel + 1), bool)
    seen[:, sentinel] = True
    beams = np.full((len(queries), width), _EMPTY_SLOT)
    visited = []
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        rows, slots = np.nonzero(~seen[active[:, None], candidates])
        new_nodes = candidates[rows, slots]
        query_ids = active[rows]
        seen[query_ids, new_nodes] = True
        entries = np.full(candidates.shape, _EMPTY_SLOT)
        entries[rows, slots] = _entries(
            _squared_norms(points[new_nodes] - queries[query_ids]), new_nodes
        )
        beams[active] = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :width]

        unvisited = beams[active] & 1 == 0
        has_unvisited = unvisited.any(axis=1)
        active = active[has_unvisited]
        nearest = unvisited[has_unvisited].argmax(axis=1)
        beams[active, nearest] |= 1
        visited.append(np.full(len(queries), sentinel, np.int32))
        visited[-1][active] = _decode_node_ids(beams[active, nearest], sentinel)
        candidates = neighbours[visited[-1][active]]
    return _decode_node_ids(beams, sentinel), np.stack(visited, axis=1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours in diverse directions from each node's distinct candidates.

    Candidates are selected nearest first, skipping any that are closer to a selected neighbour than to the node.
    Remaining slots go to candidates for which no selected neighbour is closer by a factor of ``relaxation``.
    Applying the strict rule first stops a dense cluster from displacing the long-range edges that leave it.
    """
    sentinel = len(points)
    rows = np.arange(len(nodes))
    deltas = points[np.minimum(candidates, sentinel - 1)] - points[nodes, None]
    sq_norms = _squared_norms(deltas)
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    dist_to_node = np.where(
        (candidates == sentinel) | (candidates == nodes[:, None]), np.inf, sq_norms
    )
    dist_to_selected = np.full(dist_to_node.shape, np.inf)
    selected = np.full((len(nodes), degree), sentinel, np.int32)
    for slot in range(degree):
        strict = np.where(dist_to_selected > dist_to_node, dist_to_node, np.inf)
        relaxed = np.where(
            dist_to_selected * relaxation**2 > dist_to_node, dist_to_node, np.inf
        )
        eligible = np.where(
            np.isfinite(strict.min(axis=1, keepdims=True)), strict, relaxed
        )
        best = eligible.argmin(axis=1)
        found = np.isfinite(eligible[rows, best])
        selected[found, slot] = candidates[rows, best][found]
        dist_to_node[rows, best] = np.inf
        dist_to_selected = np.minimum(
            dist_to_selected,
            sq_norms + sq_norms[rows, best, None] - 2 * dot_products[rows, best],
        )
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    neighbours: np.ndarray,
    nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add reverse edges to the new nodes in place, pruning any neighbour list that exceeds its capacity."""
    sentinel, capacity = neighbours.shape
    rows, slots = np.nonzero(neighbours[nodes] != sentinel)
    sources = nodes[rows]
    targets = neighbours[nodes[rows], slots]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    is_first = is_group_start(targets)
    positions = index_within_group(targets)
    reverse_edges = np.full(
        (is_first.sum(), positions.max(initial=0) + 1), sentinel, np.int32
    )
    reverse_edges[np.cumsum(is_first) - 1, positions] = sources

    targets = targets[is_first]
    candidates = np.sort(np.hstack([neighbours[targets], reverse_edges]), axis=1)
    neighbours[targets] = candidates[:, :capacity]
    counts = (candidates != sentinel).sum(axis=1)
    over_capacity = np.argsort(-counts, kind="stable")[: (counts > capacity).sum()]
    for start in range(0, len(over_capacity), SEARCHES_PER_STEP):
        batch = over_capacity[start : start + SEARCHES_PER_STEP]
        pruned = robust_prune(
            points,
            targets[batch],
            candidates[batch, : counts[batch[0]]],
            degree,
            relaxation,
        )
        neighbours[targets[batch], :degree], neighbours[targets[batch], degree:] = (
            pruned,
            sentinel,
        )


def _find_entry_points(neighbours: np.ndarray, medoid: int) -> np.ndarray:
    """Return the medoid plus any additional entry points needed to make every point reachable."""
    reached = np.arange(len(neighbours) + 1) == len(neighbours)
    entry_points = []
    while not reached.all():
        entry_points.append(reached.argmin() if entry_points else medoid)
        frontier = np.array(entry_points[-1:])
        while len(frontier):
            reached[frontier] = True
            frontier = np.unique(neighbours[frontier])
            frontier = frontier[~reached[frontier]]
    return np.array(entry_points)


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, relaxation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct points and return its ``neighbours`` array and search entry points.

    A point is pruned back to ``degree`` edges once it has more than 1.5 times that many.
    """
    point_count = len(points)
    if point_count > MAX_POINTS:
        raise ValueError(f"a graph holds at most {MAX_POINTS} points")
    neighbours = np.full((point_count, degree + degree // 2), point_count, np.int32)
    medoid = _squared_norms(points - points.mean(axis=0)).argmin()
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(point_count, dtype=np.int32), medoid)
    )
    while len(pending):
        nodes, pending = np.split(
            pending, [min(point_count - len(pending), SEARCHES_PER_STEP)]
        )
        _, visited = beam_search(
            points, neighbours, np.array([medoid]), points[nodes], beam_width
        )
        neighbours[nodes, :degree] = robust_prune(
            points, nodes, visited, degree, relaxation
        )
        _add_reverse_edges(points, neighbours, nodes, degree, relaxation)
    return neighbours, _find_entry_points(neighbours, medoid)
