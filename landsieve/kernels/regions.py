"""Build regions from Arrow columns and evaluate their spatial relationships."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from landsieve.kernels import rings
from landsieve.kernels.areas import area_m2, shared_m2, trapezoid_sum
from landsieve.kernels.arrow import (
    nest,
    null_unless,
    read_outlines,
    read_shapes,
    slice_by_vertex_count,
    unnest,
    vertex_counts,
    write_outlines,
)
from landsieve.kernels.edges import (
    SNAP_TOLERANCE,
    Edges,
    bounds,
    changes,
    connected_components,
    find_crossings,
    expand_counts,
    find_intersecting_boxes,
    presence_mask,
    total,
)
from landsieve.kernels.overlay import NEAR, even_odd_boundary, touches, union_regions

# A probe is a small rotated triangle, so a sliver caused by rounding error cannot contain all its corners.
PROBE_CORNERS = NEAR * np.exp(1j * np.array([1, 3, 5]))
PROBES_PER_PASS = 64


def from_shapes(shapes: pa.Array, sliver_m2: float | None = None) -> Edges:
    """Convert shapes to region boundaries using the even-odd fill rule.

    If ``sliver_m2`` is set, apply the rule per polygon and union the polygons larger than that area.
    """
    edges, ring_polygon, polygon_row = read_shapes(shapes)
    if sliver_m2 is None:
        return even_odd_boundary(edges, len(shapes))
    polygons = even_odd_boundary(
        edges._replace(owner=ring_polygon[edges.tag]), len(polygon_row)
    )
    return union_regions(
        polygons.of(area_m2(polygons, len(polygon_row)) > sliver_m2), polygon_row
    )


def from_stacks(outline_lists: pa.Array, tidy: bool = False) -> Edges:
    """Union each list of outlines. ``tidy`` must be set if the resulting parts will be counted or written."""
    members, row = unnest(outline_lists)
    return union_regions(read_outlines(members), row, tidy)


def build_patches(
    outline_lists: pa.Array, tidy: bool = True
) -> tuple[Edges, np.ndarray]:
    """Union each list and return its edges, owned by connected part (patch), and each patch's row index."""
    edges, _, patch_ids = rings.trace_rings(from_stacks(outline_lists, tidy))
    return edges._replace(owner=patch_ids), edges.owner[changes(patch_ids)]


def find_patch_members(
    patches: pa.Array, row: np.ndarray, outline_lists: pa.Array
) -> pa.Array:
    """For each patch, return the indices of the outlines in its source list that overlap it."""
    members, member_row = unnest(outline_lists)
    boxes = [
        bounds(read_outlines(outlines), len(outlines))
        for outlines in (patches, members)
    ]
    patch, member = _find_overlapping_boxes(row, boxes[0], member_row, boxes[1])
    # An outline whose bounding box matches only one patch must belong to that patch.
    overlaps = np.bincount(member)[member] == 1
    overlaps[~overlaps] = (
        _measure_pairs(shared_m2, patches, members, patch[~overlaps], member[~overlaps])
        > 0
    )
    return nest(
        pa.array(member - member_row.searchsorted(row[patch])).filter(overlaps),
        patch[overlaps],
        len(patches),
    )


def pair_with_covers(
    subjects: pa.Array, cover_lists: pa.Array, dissolve: bool
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield slices of subject outlines, each paired with same-row covers by bounding box overlap.

    Unmatched outlines are yielded as null. If ``dissolve`` is set, covers are first unioned into patches.
    """
    (outlines, row), (covers, cover_row) = unnest(subjects), unnest(cover_lists)
    box = bounds(read_outlines(outlines), len(row))
    subject_idx, cover_idx = _find_overlapping_boxes(
        row, box, cover_row, bounds(read_outlines(covers), len(cover_row))
    )
    if dissolve:
        is_matched = presence_mask(cover_idx, len(cover_row))
        edges, cover_row = build_patches(
            nest(covers.filter(is_matched), cover_row[is_matched], len(cover_lists)),
            tidy=False,
        )
        covers = write_outlines(edges, len(cover_row))
        subject_idx, cover_idx = _find_overlapping_boxes(
            row, box, cover_row, bounds(edges, len(cover_row))
        )
    outlines = null_unless(presence_mask(subject_idx, len(row)), outlines)
    for chunk in slice_by_vertex_count(
        vertex_counts(outlines)
        + total(subject_idx, vertex_counts(covers)[cover_idx], len(row))
    ):
        pairs = slice(*np.searchsorted(subject_idx, [chunk.start, chunk.stop]))
        yield outlines[chunk], nest(
            covers.take(cover_idx[pairs]),
            subject_idx[pairs] - chunk.start,
            chunk.stop - chunk.start,
        )


def estimate_covered_m2(
    outlines: pa.Array,
    covers: pa.Array,
    i: np.ndarray,
    j: np.ndarray,
    outline_m2: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each outline's covered area and its error bound from pairs ``(i[k], j[k])``; NaN if unknown."""
    overlap_m2 = _measure_pairs(trapezoid_sum, outlines, covers, i, j)
    lower_bound = np.zeros(len(outline_m2))
    np.fmax.at(lower_bound, i, overlap_m2)
    upper_bound = np.minimum(total(i, overlap_m2, len(outline_m2)), outline_m2)
    return (lower_bound + upper_bound) / 2, (upper_bound - lower_bound) / 2


def find_validity_errors(shapes: pa.Array) -> np.ndarray:
    """Return each shape's validation result as an index into ``rings.VALIDITY_ERRORS``."""
    edges, ring_polygon, polygon_row = read_shapes(shapes)
    return rings.faults(
        edges,
        polygon_row[ring_polygon],
        np.searchsorted(ring_polygon, ring_polygon),
        len(shapes),
    )


def label_overlap_components(members: pa.Array, row: np.ndarray) -> np.ndarray:
    """Label each outline with the smallest index in its connected component of same-row overlaps.

    Candidate neighbours are tested in small batches, skipping pairs already in the same component.
    """
    labels = np.arange(len(row))
    pairs = np.array(
        find_intersecting_boxes(row, bounds(read_outlines(members), len(row)), 0.0)
    )
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    batch_size = 1
    while pairs.size:
        in_batch = expand_counts(np.bincount(pairs[0]))[1] < batch_size
        overlaps = _measure_pairs(shared_m2, members, members, *pairs[:, in_batch]) > 0
        labels = connected_components(
            len(row), *labels[pairs[:, in_batch][:, overlaps]]
        )[labels]
        pairs = pairs[:, ~in_batch & (labels[pairs[0]] != labels[pairs[1]])]
        batch_size = min(2 * batch_size, 32)
    return labels


def overlap_matrix(
    outlines: pa.Array,
    others: pa.Array,
    row: np.ndarray,
    column: np.ndarray,
    candidate_mask: np.ndarray,
) -> np.ndarray:
    """Return a boolean matrix of the candidate region pairs that overlap.

    ``row`` and ``column`` map outlines to regions. Regions containing the same probe overlap, so in
    a dense cluster one probe can resolve thousands of pairs. Probes are sampled from unresolved
    pairs while that is cost-effective, then the remaining pairs are tested by intersection area.
    """
    a = read_outlines(outlines)
    b = read_outlines(others)
    box_a = bounds(a, len(row))
    box_b = bounds(b, len(column))
    i, j = _find_overlapping_boxes(0 * row, box_a, 0 * column, box_b)
    matches = np.zeros_like(candidate_mask)
    rng = np.random.default_rng(0)
    prev_count = np.inf
    while True:
        unresolved = (candidate_mask & ~matches)[row[i], column[j]]
        i, j = i[unresolved], j[unresolved]
        if min(len(i), prev_count - len(i)) <= len(row) + len(column):
            break
        sample_idx = rng.integers(len(i), size=PROBES_PER_PASS)
        prev_count = len(i)
        boxes = np.array([box_a[:, i[sample_idx]], box_b[:, j[sample_idx]]])
        x, y = rng.uniform(boxes[:, :2].max(axis=0), boxes[:, 2:].min(axis=0))
        matches |= (
            _containment_matrix(a, row, x + 1j * y)
            @ _containment_matrix(b, column, x + 1j * y).T
            > 0
        )
    overlaps = _measure_pairs(shared_m2, outlines, others, i, j) > 0
    matches[row[i[overlaps]], column[j[overlaps]]] = True
    return matches & candidate_mask


def touch_matrices(
    outlines: pa.Array,
    others: pa.Array,
    row: np.ndarray,
    column: np.ndarray,
    candidate_mask: np.ndarray,
) -> np.ndarray:
    """Return two matrices laid out like ``overlap_matrix``: shared boundary segments and shared boundary points."""
    padded_boxes = bounds(
        read_outlines(outlines), len(row)
    ) + 2 * SNAP_TOLERANCE * np.array([[-1], [-1], [1], [1]])
    pairs = np.array(
        _find_overlapping_boxes(
            0 * row,
            padded_boxes,
            0 * column,
            bounds(read_outlines(others), len(column)),
        )
    )
    i, j = pairs[:, candidate_mask[row[pairs[0]], column[pairs[1]]]]
    touch_type, pair_idx = np.nonzero(_measure_pairs(touches, outlines, others, i, j))
    matches = np.zeros((2, *candidate_mask.shape), bool)
    matches[touch_type, row[i[pair_idx]], column[j[pair_idx]]] = True
    return matches


def _containment_matrix(
    edges: Edges, region: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return a region-by-probe matrix with 1 where the region contains the probe. Owner k belongs to ``region[k]``."""
    corners = (probes[:, None] + PROBE_CORNERS).ravel()
    n = region.max() + 1
    edge, corner, x = find_crossings(
        edges._replace(owner=np.zeros(edges.size)), np.zeros(len(corners)), corners.imag
    )
    crossing_keys = (region[edges.owner[edge]] * len(corners) + corner)[
        x < corners.real[corner]
    ]
    inside = np.bincount(crossing_keys, minlength=n * len(corners)) % 2
    return inside.reshape(n, len(probes), -1).all(axis=2).astype(np.float32)


def _measure_pairs(
    measure: Callable,
    outlines: pa.Array,
    others: pa.Array,
    i: np.ndarray,
    j: np.ndarray,
) -> np.ndarray:
    """Apply ``measure`` to each pair ``(outlines[i[k]], others[j[k]])``, one slice at a time."""
    return np.hstack(
        [
            measure(
                read_outlines(outlines.take(i[chunk])),
                read_outlines(others.take(j[chunk])),
                len(i[chunk]),
            )
            for chunk in slice_by_vertex_count(
                vertex_counts(outlines)[i] + vertex_counts(others)[j]
            )
        ]
    )


def _find_overlapping_boxes(
    row: np.ndarray, box: np.ndarray, other_row: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join ``box`` to ``other`` on row and return the index pairs whose bounding boxes overlap."""
    offsets = np.searchsorted(other_row, row)
    i, j = expand_counts(
        np.searchsorted(other_row, row, side="right") - offsets, offsets
    )
    for axis in (0, 1):
        overlap_idx = np.flatnonzero(
            (box[axis][i] < other[axis + 2][j]) & (other[axis][j] < box[axis + 2][i])
        )
        i, j = i[overlap_idx], j[overlap_idx]
    return i, j
