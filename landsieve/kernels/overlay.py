"""Row-wise union, intersection, difference and grid splitting for a batch of regions.

Edges are split at their intersections (noded) to form a planar graph, then labelled with each
operand's winding number on both sides. The boundary of a boolean operation is the set of edges
with the result on exactly one side. Output edges are oriented with the interior on their left.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from landsieve.kernels.edges import (
    SNAP_TOLERANCE,
    Edges,
    bounds,
    changes,
    connected_components,
    iter_crossings,
    expand_counts,
    find_intersecting_boxes,
    merge_edges,
    presence_mask,
    regroup,
    split,
    total,
)

NODING_PASSES = 100
# Upper bounds, in degrees, on vertex displacement from floating-point error and snapping, respectively.
ROUNDING, NEAR = 1e-12, 1e-6
# Regions with more neighbours than this form dense clusters, which are unioned in small groups. On a
# cell border, n regions split each other's edges into n^2 segments, all of which the sweep then pairs.
PILE_NEIGHBOURS = 8
PILE_STEP = 4


class Overlay(NamedTuple):
    """Planar graph edges with the left and right winding numbers of both operands."""

    edges: Edges
    left: np.ndarray
    right: np.ndarray

    def boundary(
        self, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Edges:
        """Return the boundary of the region whose two winding numbers satisfy ``predicate``."""
        on_right = predicate(*self.right)
        is_boundary = predicate(*self.left) != on_right
        return _reverse_edges(self.edges.take(is_boundary), on_right[is_boundary])


def odd(a, b):
    return a % 2 == 1


def either(a, b):
    return (a > 0) | (b > 0)


def both(a, b):
    return (a > 0) & (b > 0)


def first_only(a, b):
    return (a > 0) & (b <= 0)


def overlay(a: Edges, b: Edges | None = None) -> Overlay:
    """Compute the overlay of the closed rings of one or two operands for each owner."""
    edges = _node_edges(a) if b is None else _node_edges(a, b)

    # Deduplicate edges that connect the same two nodes, summing their signed directions.
    key = undirected_key(edges)
    order = np.argsort(key, kind="stable")
    is_first = changes(key[order])
    canonical_idx = np.empty(edges.size, int)
    canonical_idx[order] = order[is_first][np.cumsum(is_first) - 1]
    direction = np.where(edges.tail == edges.tail[canonical_idx], 1, -1)
    winding_delta = np.array(
        [
            total(canonical_idx, direction * (edges.tag == k), edges.size)
            for k in (0, 1)
        ],
        int,
    )
    keep = winding_delta.any(axis=0)
    return compute_winding_numbers(edges.take(keep), winding_delta[:, keep])


def overlay_within(a: Edges, b: Edges, n: int) -> Overlay:
    """Compute an overlay that is valid only inside ``a``, so only edges in or west of its bounds are needed."""
    edge_boxes = b.boxes()
    a_bounds = bounds(a, n)[:, b.owner]
    return overlay(
        a,
        b.take(
            (edge_boxes[:2] <= a_bounds[2:] + NEAR).all(axis=0)
            & (edge_boxes[3] >= a_bounds[1] - NEAR)
        ),
    )


def compute_winding_numbers(edges: Edges, delta: np.ndarray) -> Overlay:
    """Compute the winding numbers on both sides of each edge in a planar graph.

    ``delta`` is the left minus the right winding number, per operand and edge. Winding numbers are
    constant along an unbranched path, so casting one westward ray per path is enough.
    """
    degree = np.bincount(np.concatenate([edges.tail, edges.head]))
    is_path_start = degree[edges.tail] != 2
    is_path_start[1:] |= edges.tail[1:] != edges.head[:-1]
    is_path_start[:1] = True
    path_starts = np.flatnonzero(is_path_start)
    start = edges.start[path_starts]
    end = edges.end[path_starts]
    origin = (start + end) / 2
    eastward_delta = np.where(edges.end.imag < edges.start.imag, delta, -delta)

    winding = np.zeros((2, len(path_starts)), int)
    for edge, ray, x in iter_crossings(edges, edges.owner[path_starts], origin.imag):
        hit = (x < origin.real[ray]) & (edge != path_starts[ray])
        winding += np.array(
            [
                total(ray[hit], row[edge[hit]], len(path_starts))
                for row in eastward_delta
            ],
            int,
        )

    # A ray gives the winding number west of its edge, or north of it if the edge is horizontal.
    is_horizontal = (start.imag <= origin.imag) == (end.imag <= origin.imag)
    measured_left = np.where(
        is_horizontal, end.real > start.real, end.imag > start.imag
    )
    left = np.repeat(
        winding + ~measured_left * delta[:, path_starts],
        np.diff(path_starts, append=edges.size),
        axis=1,
    )
    return Overlay(edges, left, left - delta)


def even_odd_boundary(rings: Edges, n: int) -> Edges:
    """Return the boundary of each owner's region under the even-odd fill rule."""
    rings = rings.take(rings.start != rings.end)
    orientation = simple_ring_orientation(rings, n)
    simple = rings.of(orientation != 0)
    return merge_edges(
        _reverse_edges(simple, orientation[simple.owner] < 0),
        overlay(rings.of(orientation == 0)).boundary(odd),
    )


def simple_ring_orientation(rings: Edges, n: int) -> np.ndarray:
    """Return 1 (counterclockwise) or -1 (clockwise) for owners that form a star-shaped ring, else 0.

    The edges must wind monotonically around their centre exactly once. Such a ring is simple and
    wider than the snap tolerance everywhere. Most shapes qualify and can skip the overlay.
    """
    offsets = np.flatnonzero(changes(rings.owner))
    counts = np.diff(offsets, append=rings.size)
    centre = np.repeat(np.add.reduceat(rings.start, offsets) / counts, counts)
    start = rings.start - centre
    end = rings.end - centre
    cross_product = start.real * end.imag - start.imag * end.real
    margin = (
        2
        * SNAP_TOLERANCE
        * np.maximum.reduceat(np.abs(start.real) + np.abs(start.imag), offsets)
    )
    orientation = np.zeros(n, int)
    orientation[rings.owner[offsets]] += (
        np.minimum.reduceat(cross_product, offsets) > margin
    )
    orientation[rings.owner[offsets]] -= (
        np.maximum.reduceat(cross_product, offsets) < -margin
    )
    winding_count = np.bincount(
        rings.owner[(start.imag < 0) & (end.imag >= 0)], minlength=n
    )
    return orientation * (winding_count == 1)


def union_regions(members: Edges, row: np.ndarray, tidy: bool = False) -> Edges:
    """Union the regions in each row, where region k belongs to ``row[k]``.

    Regions connected through intersecting bounding boxes are overlaid together. Isolated regions
    are overlaid only if ``tidy`` is set, to remove slivers below the snap tolerance left by cutting.
    A dense cluster of n regions has about n^2 edge crossings, so clusters are first unioned in
    small groups, with each step eliminating most edges.
    """
    is_first = changes(members.owner)
    members, row = (
        members._replace(owner=np.cumsum(is_first) - 1),
        row[members.owner[is_first]],
    )
    while True:
        i, j = find_intersecting_boxes(row, bounds(members, len(row)), SNAP_TOLERANCE)
        neighbour_counts = np.bincount(np.concatenate([i, j]), minlength=len(row))
        is_dense = neighbour_counts > PILE_NEIGHBOURS
        dense_idx = np.flatnonzero(is_dense)
        rank = expand_counts(np.bincount(row[dense_idx]))[1]
        if not (rank >= PILE_STEP).any():
            break
        root = np.arange(len(row))
        root[dense_idx] = dense_idx[np.arange(len(dense_idx)) - rank % PILE_STEP]
        unique_roots, group_ids = np.unique(root, return_inverse=True)
        members = _union_selected(members, is_dense, group_ids)
        row = row[unique_roots]
    unioned = _union_selected(
        members, (neighbour_counts > 0) | tidy, connected_components(len(row), i, j)
    )
    return unioned._replace(owner=row[unioned.owner])


def _union_selected(members: Edges, mask: np.ndarray, group: np.ndarray) -> Edges:
    """Union regions by ``group``, the new owner. Regions excluded by ``mask`` must be in singleton groups."""
    singletons, selected = (
        regroup(part, group[part.owner])
        for part in (members.of(~mask), members.of(mask))
    )
    return merge_edges(Edges(*singletons[:4]), overlay(selected).boundary(either))


def touches(a: Edges, b: Edges, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-owner masks for whether the two boundaries share a segment and whether they share a point."""

    def filter_by_bounds(edges: Edges, other: Edges) -> Edges:
        boxes = edges.boxes()
        extent = bounds(other, n)[:, edges.owner]
        return edges.take(
            (
                (boxes[:2] <= extent[2:] + SNAP_TOLERANCE)
                & (extent[:2] <= boxes[2:] + SNAP_TOLERANCE)
            ).all(axis=0)
        )

    edges = _node_edges(filter_by_bounds(a, b), filter_by_bounds(b, a))
    a = edges.take(edges.tag == 0)
    b = edges.take(edges.tag == 1)
    shares_segment = np.isin(undirected_key(a), undirected_key(b))
    shares_point = np.isin([a.tail, a.head], [b.tail, b.head]).any(axis=0)
    return presence_mask(a.owner[shares_segment], n), presence_mask(
        a.owner[shares_point], n
    )


def cut_to_cells(edges: Edges, side: np.ndarray) -> tuple[Edges, np.ndarray]:
    """Split regions along a square grid by repeated bisection. ``side`` is the cell size per owner.

    Returns the fragments, each with its own owner ID, and the source owner of each fragment.
    Slivers narrower than the snap tolerance are dropped.
    """
    edges = Edges(*edges[:4])
    source = np.arange(len(side))
    fragments, sources = [], []
    while not fragments or edges.size:
        boxes = bounds(edges, len(source))
        low = np.floor(boxes[:2] / side[source])
        high = np.ceil(boxes[2:] / side[source])
        above_tolerance = (boxes[2:] - boxes[:2] >= SNAP_TOLERANCE).all(axis=0)
        fits_cell = (high - low <= 1).all(axis=0)
        done = edges.of(above_tolerance & fits_cell)
        fragment_ids = (
            sum(map(len, sources)) + np.cumsum(above_tolerance & fits_cell) - 1
        )
        fragments.append(done._replace(owner=fragment_ids[done.owner]))
        sources.append(source[above_tolerance & fits_cell])

        needs_split = above_tolerance & ~fits_cell
        edges = edges.of(needs_split)
        axis = np.argmax(high - low, axis=0)[needs_split]
        line = ((low + high) // 2)[axis, np.flatnonzero(needs_split)] * side[
            source[needs_split]
        ]
        edges = _bisect_regions(
            edges._replace(owner=(np.cumsum(needs_split) - 1)[edges.owner]), axis, line
        )
        source = np.repeat(source[needs_split], 2)

    source = np.concatenate(sources)
    order = np.argsort(source, kind="stable")
    fragment_ids = np.argsort(order)
    return (
        merge_edges(
            *(part._replace(owner=fragment_ids[part.owner]) for part in fragments)
        ),
        source[order],
    )


def _bisect_regions(edges: Edges, axis: np.ndarray, line: np.ndarray) -> Edges:
    """Split owner k at coordinate ``line[k]`` on ``axis[k]`` into owners 2k and 2k + 1."""
    # Rotate by 90 degrees where needed so that every cut is vertical. The rotation is exact.
    rotation = np.where(axis == 1, -1j, 1)
    start, end, cut_x = (
        edges.start * rotation[edges.owner],
        edges.end * rotation[edges.owner],
        line[edges.owner],
    )
    # Snap vertices within rounding error onto the cut line to avoid creating slivers.
    start, end = (
        np.where(np.abs(point.real - cut_x) <= ROUNDING, cut_x + 1j * point.imag, point)
        for point in (start, end)
    )
    crossing_idx = np.flatnonzero((start.real - cut_x) * (end.real - cut_x) < 0)
    west = np.minimum(start[crossing_idx], end[crossing_idx])
    east = np.maximum(start[crossing_idx], end[crossing_idx])
    y = west.imag + (cut_x[crossing_idx] - west.real) / (east.real - west.real) * (
        east.imag - west.imag
    )
    edges = split(
        edges._replace(start=start, end=end), crossing_idx, cut_x[crossing_idx] + 1j * y
    )

    offset = (edges.start.real - line[edges.owner]) + (
        edges.end.real - line[edges.owner]
    )
    edges = edges._replace(owner=2 * edges.owner + (offset > 0)).take(offset != 0)

    def find_indices_on_line(points):
        index = np.flatnonzero(points.real == line[edges.owner // 2])
        return index[
            np.argsort(edges.owner[index] + 1j * points.imag[index], kind="stable")
        ]

    # Close each half by connecting the k-th edge ending on the line to the k-th edge starting on it.
    incoming = find_indices_on_line(edges.end)
    outgoing = find_indices_on_line(edges.start)
    closing_edges = edges.take(incoming)._replace(
        start=edges.end[incoming], end=edges.start[outgoing]
    )
    edges = merge_edges(
        edges, closing_edges.take(closing_edges.start != closing_edges.end)
    )
    inverse_rotation = rotation.conj()[edges.owner // 2]
    return edges._replace(
        start=edges.start * inverse_rotation, end=edges.end * inverse_rotation
    )


def snap(edges: Edges, tolerance: float) -> Edges:
    """Merge each owner's vertices that lie within ``tolerance``, and drop edges that collapse."""
    path_ends = np.ones(edges.size, bool)
    path_ends[:-1] = (edges.end[:-1] != edges.start[1:]) | (
        edges.owner[:-1] != edges.owner[1:]
    )
    path_ends = np.flatnonzero(path_ends)
    points = np.concatenate([edges.start, edges.end[path_ends]])
    group = np.concatenate([edges.owner, edges.owner[path_ends]])
    order = np.arange(len(points))
    for coordinate in (points.real, points.imag):
        key = group + 1j * coordinate[order]
        key_order = np.argsort(key, kind="stable")
        key, order = key[key_order], order[key_order]
        is_group_start = changes(key.real)
        is_group_start[1:] |= np.diff(key.imag) > tolerance
        group = np.cumsum(is_group_start) - 1
    node_ids = np.empty(len(points), int)
    node_ids[order] = group
    tail = node_ids[: edges.size]
    head = node_ids[1 : edges.size + 1].copy()
    head[path_ends] = node_ids[edges.size :]
    node_coords = points[order[is_group_start]]
    return Edges(
        edges.owner, node_coords[tail], node_coords[head], edges.tag, tail, head
    ).take(tail != head)


def find_edge_intersections(
    edges: Edges, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find intersections between snapped edges, excluding shared endpoints.

    Returns the indices of the edges to split, the split points, and the owners that have a proper
    crossing rather than just a T-junction.
    """
    i, j = find_intersecting_boxes(edges.owner, edges.boxes(), tolerance)
    vectors = edges.end - edges.start
    lengths = np.abs(vectors)
    indices, points, offsets = [], [], []
    may_cross = np.ones(len(i), bool)
    for edge, other in ((i, j), (j, i)):
        start = edges.start[edge]
        conjugate = vectors[edge].conj()
        threshold = tolerance * lengths[edge]
        tail, head = edges.tail[edge], edges.head[edge]
        for vertex, node in (
            (edges.start[other], edges.tail[other]),
            (edges.end[other], edges.head[other]),
        ):
            offset = ((vertex - start) * conjugate).imag
            is_distinct_node = (node != tail) & (node != head)
            near = np.flatnonzero((np.abs(offset) <= threshold) & is_distinct_node)
            max_distance = np.maximum(
                np.abs(vertex[near] - start[near]),
                np.abs(vertex[near] - edges.end[edge[near]]),
            )
            near = near[max_distance < lengths[edge[near]]]
            indices.append(edge[near])
            points.append(vertex[near])
            offsets.append(offset)
            may_cross &= is_distinct_node
            may_cross[near] = False

    crossing_idx = np.flatnonzero(
        may_cross & (offsets[0] * offsets[1] < 0) & (offsets[2] * offsets[3] < 0)
    )
    i = i[crossing_idx]
    j = j[crossing_idx]
    start_offset = offsets[2][crossing_idx]
    end_offset = offsets[3][crossing_idx]
    crossings = edges.start[i] + vectors[i] * (
        start_offset / (start_offset - end_offset)
    )
    return (
        np.concatenate([*indices, i, j]),
        np.concatenate([*points, crossings, crossings]),
        edges.owner[i],
    )


def undirected_key(edges: Edges) -> np.ndarray:
    """Return an integer key that uniquely identifies each snapped edge's node pair, ignoring direction."""
    return (np.minimum(edges.tail, edges.head) << 32) + np.maximum(
        edges.tail, edges.head
    )


def _node_edges(*operands: Edges) -> Edges:
    """Tag edges by operand, then snap and split them until they intersect only at endpoints.

    Snapping can create new intersections, so an owner has converged only when a pass finds none.
    """
    edges = merge_edges(
        *(
            part._replace(tag=np.full(part.size, k, np.int8))
            for k, part in enumerate(operands)
        )
    )
    noded_parts, node_offset = [], 0
    for _ in range(NODING_PASSES):
        edge_count = edges.size
        edges = snap(edges, SNAP_TOLERANCE)
        split_idx, points, _ = find_edge_intersections(edges, SNAP_TOLERANCE)
        is_pending = np.isin(edges.owner, edges.owner[split_idx])
        converged = edges.take(~is_pending)
        noded_parts.append(
            converged._replace(
                tail=converged.tail + node_offset, head=converged.head + node_offset
            )
        )
        if not len(split_idx):
            return merge_edges(*noded_parts)
        node_offset += 2 * edge_count
        edges = split(
            edges.take(is_pending), (np.cumsum(is_pending) - 1)[split_idx], points
        )
    raise ArithmeticError(
        f"the edges near {points[0].real}, {points[0].imag} do not come to rest within {SNAP_TOLERANCE} degrees"
    )


def _reverse_edges(edges: Edges, mask: np.ndarray) -> Edges:
    """Reverse both the direction and order of the selected edges, so that paths stay contiguous."""
    if not mask.any():
        return edges
    run_starts = np.flatnonzero(changes(2 * edges.owner + mask))
    run_lengths = np.diff(run_starts, append=edges.size)
    idx = np.arange(edges.size)
    edges = edges.take(
        np.where(
            mask, np.repeat(2 * run_starts + run_lengths - 1, run_lengths) - idx, idx
        )
    )
    start = np.where(mask, edges.end, edges.start)
    end = np.where(mask, edges.start, edges.end)
    nodes = (
        ()
        if edges.tail is None
        else np.where(mask, [edges.head, edges.tail], [edges.tail, edges.head])
    )
    return Edges(edges.owner, start, end, edges.tag, *nodes)
