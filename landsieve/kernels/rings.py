"""Assemble boundary edges into valid polygons, and validate stored polygons."""

from __future__ import annotations

import numpy as np

from landsieve.kernels.areas import area_deg2
from landsieve.kernels.edges import Edges, changes, iter_crossings, expand_counts, split
from landsieve.kernels.overlay import (
    compute_winding_numbers,
    find_edge_intersections,
    odd,
    simple_ring_orientation,
    snap,
    undirected_key,
)

# Collinearity tolerances: a vertex's distance (degrees) from the line through its neighbours, and its turn
# angle (radians). Distance alone is not enough, as two nearly coincident vertices pass that check at any angle.
STRAIGHT, LEAST_TURN = 1e-13, 1e-9
# Validity checks are exact; this only absorbs the rounding error of one cross product.
EXACT_TOLERANCE = 1e-16

VALIDITY_ERRORS = (
    None,
    "ring encloses no area",
    "edges cross",
    "edge is retraced or shared",
    "ring touches itself",
    "rings are misplaced or cut the interior apart",
)
VALID, FLAT, CROSSING, RETRACED, SELF_TOUCHING, MISPLACED = range(len(VALIDITY_ERRORS))


def trace_rings(edges: Edges) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Sort a region's boundary edges by polygon, ring (shell first) and position in the ring.

    Returns the sorted edges and each edge's ring id and polygon id, numbered across the whole batch.
    Areas that touch only at a point become separate polygons, and no ring touches itself.
    """
    edges = snap(edges, 0.0) if edges.tail is None else edges
    is_path_start = np.bincount(edges.tail)[edges.tail] > 1
    is_path_start[1:] |= edges.tail[1:] != edges.head[:-1]
    is_path_start[:1] = True
    first = np.flatnonzero(is_path_start)
    path_lengths = np.diff(first, append=edges.size)
    direction = edges.end - edges.start
    last = first + path_lengths - 1
    order, ring_ids = _assemble_rings(
        edges.tail[first], edges.head[last], direction[first], direction[last]
    )
    path_idx, edge_idx = expand_counts(path_lengths[order], first[order])
    edges = edges.take(edge_idx)
    ring_ids = ring_ids[path_idx]

    area = area_deg2(edges._replace(owner=ring_ids), 0)
    ring_shell = _assign_shells(edges._replace(tag=ring_ids), area)
    order = np.argsort((2 * ring_shell + (area < 0))[ring_ids], kind="stable")
    ring_ids = ring_ids[order]
    return (
        edges.take(order),
        np.cumsum(changes(ring_ids)) - 1,
        np.cumsum(changes(ring_shell[ring_ids])) - 1,
    )


def find_enclosing_rings(
    rings: Edges, owner: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point index and ring ``tag`` for every ring that contains a point with the same owner."""

    def filter_odd_counts(keys: np.ndarray) -> np.ndarray:
        unique_keys, counts = np.unique(keys, return_counts=True)
        return unique_keys[counts % 2 == 1]

    pair_keys = [
        filter_odd_counts(
            ((point_idx << 32) + rings.tag[edge_idx])[x < points.real[point_idx]]
        )
        for edge_idx, point_idx, x in iter_crossings(rings, owner, points.imag)
    ]
    return np.divmod(filter_odd_counts(np.concatenate(pair_keys)), 1 << 32)


def corner_mask(edges: Edges, ring_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the traced edges that start at a non-collinear vertex or where rings touch."""
    ring_starts = np.flatnonzero(changes(ring_ids))
    previous = np.arange(edges.size) - 1
    previous[ring_starts] = ring_starts + np.diff(ring_starts, append=edges.size) - 1
    delta = edges.end - edges.start
    turn = delta * delta[previous].conj()
    collinear = np.abs(turn.imag) <= np.minimum(
        STRAIGHT * np.abs(delta + delta[previous]), LEAST_TURN * turn.real
    )
    return ~collinear | (np.bincount(edges.tail)[edges.tail] > 1)


def faults(
    edges: Edges, ring_owner: np.ndarray, ring_shell: np.ndarray, n: int
) -> np.ndarray:
    """Return the first Simple Features violation of each of n multipolygons, as an index into VALIDITY_ERRORS.

    ``edges.tag`` identifies the stored rings; ``ring_shell`` is the first ring of each ring's polygon.
    """
    error_codes = np.full(n, VALID)

    def record_error(owners, code):
        error_codes[owners[error_codes[owners] == VALID]] = code

    def find_owners_with_duplicates(key):
        order = np.argsort(key)
        return edges.owner[order[~changes(key[order])]]

    edges = edges.take(edges.start != edges.end)
    record_error(
        ring_owner[np.bincount(edges.tag, minlength=len(ring_owner)) < 3], FLAT
    )
    edges = snap(edges.of(simple_ring_orientation(edges, n) == 0), 0.0)
    edge_idx, points, crossing_owners = find_edge_intersections(edges, EXACT_TOLERANCE)
    record_error(crossing_owners, CROSSING)
    touches = error_codes[edges.owner[edge_idx]] == VALID
    edges = snap(split(edges, edge_idx[touches], points[touches]), 0.0)
    record_error(find_owners_with_duplicates(undirected_key(edges)), RETRACED)
    record_error(
        find_owners_with_duplicates((edges.tag << 32) + edges.tail), SELF_TOUCHING
    )

    # The remaining rings are simple. They are placed correctly if tracing their region reproduces them.
    edges = edges.take(
        ((error_codes == VALID) & (np.bincount(ring_owner, minlength=n) > 1))[
            edges.owner
        ]
    )
    edges, ring_ids, polygon_ids = trace_rings(
        compute_winding_numbers(edges, np.ones((2, edges.size), int)).boundary(odd)
    )
    same_ring = edges.tag == edges.tag[changes(ring_ids)][ring_ids]
    same_shell = ring_shell[edges.tag] == edges.tag[changes(polygon_ids)][polygon_ids]
    record_error(edges.owner[~(same_ring & same_shell)], MISPLACED)
    return error_codes


def _assemble_rings(
    tail: np.ndarray, head: np.ndarray, start_dir: np.ndarray, end_dir: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link unbranched paths into rings by their end nodes and directions. Return the path order and ring ids."""
    # Turning inwards at branch nodes keeps a walk on one polygon; turning outwards then separates its rings.
    walk_ids, _ = _find_cycles(
        _find_successors(tail, head, start_dir, end_dir, turn=-1)
    )
    walk_node_keys = np.concatenate([tail, head]) + (np.tile(walk_ids, 2) << 32)
    tail, head = np.unique(walk_node_keys, return_inverse=True)[1].reshape(2, -1)
    cycle_min, steps_to_min = _find_cycles(
        _find_successors(tail, head, start_dir, end_dir, turn=1)
    )
    order = np.argsort((cycle_min << 32) - steps_to_min)
    return order, np.cumsum(changes(cycle_min[order])) - 1


def _assign_shells(rings: Edges, area: np.ndarray) -> np.ndarray:
    """Map each hole to its smallest enclosing shell, and each shell to itself."""
    ring_starts = np.flatnonzero(changes(rings.tag))
    owner = rings.owner[ring_starts]
    shells = np.flatnonzero(area > 0)
    ring_shell = np.arange(len(area))
    low, high = (
        np.searchsorted(owner[shells], owner, side=side) for side in ("left", "right")
    )
    has_one_shell = (area < 0) & (high - low == 1)
    ambiguous_holes = np.flatnonzero((area < 0) & (high - low > 1))
    ring_shell[has_one_shell] = shells[low[has_one_shell]]
    if len(ambiguous_holes):
        midpoints = (
            rings.start[ring_starts[ambiguous_holes]]
            + rings.end[ring_starts[ambiguous_holes]]
        ) / 2
        is_candidate = (area > 0) & np.isin(owner, owner[ambiguous_holes])
        hole_idx, enclosing = find_enclosing_rings(
            rings.take(is_candidate[rings.tag]), owner[ambiguous_holes], midpoints
        )
        by_area = np.lexsort((area[enclosing], hole_idx))
        smallest = by_area[changes(hole_idx[by_area])]
        ring_shell[ambiguous_holes[hole_idx[smallest]]] = enclosing[smallest]
    return ring_shell


def _find_successors(
    tail: np.ndarray,
    head: np.ndarray,
    start_dir: np.ndarray,
    end_dir: np.ndarray,
    turn: int,
) -> np.ndarray:
    """Return the next path at each path's end node: counterclockwise if ``turn`` is 1, clockwise if it is -1."""
    nodes = np.concatenate([tail, head])
    by_angle = np.lexsort((np.angle(np.concatenate([start_dir, -end_dir])), nodes))
    nodes, incoming = nodes[by_angle], np.flatnonzero(by_angle >= len(tail))
    low, high = (
        np.searchsorted(nodes, nodes[incoming], side=side) for side in ("left", "right")
    )
    successor = np.empty(len(tail), int)
    successor[by_angle[incoming] - len(tail)] = by_angle[
        low + (incoming - low + turn) % (high - low)
    ]
    return successor


def _find_cycles(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each permutation element's cycle minimum and the number of steps to it, using pointer doubling."""
    cycle_min = np.arange(len(successor))
    steps = np.zeros(len(successor), int)
    stride = 1
    while (improved := cycle_min[successor] < cycle_min).any():
        steps = np.where(improved, steps[successor] + stride, steps)
        cycle_min = np.minimum(cycle_min, cycle_min[successor])
        successor = successor[successor]
        stride = 2 * stride
    return cycle_min, steps
