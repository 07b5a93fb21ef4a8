"""Region measurements that do not require an overlay: penetration depth and geometry hashes."""

from __future__ import annotations

import numpy as np

from landsieve.kernels.edges import (
    Edges,
    find_crossings,
    expand_counts,
    longitude_at,
    presence_mask,
)

# Relative tolerance used when checking whether a point reaches a depth threshold.
DEPTH_TOLERANCE = 0.01
DISTANCES_PER_PASS = 200_000


def max_penetration_depth(
    region: Edges, boundary: Edges, n: int, depths: np.ndarray
) -> np.ndarray:
    """Return the largest value in ``depths`` that some point in ``region`` reaches, measured from ``boundary``.

    ``depths`` must be ascending. Returns 0 if none is reached. Uses branch and bound on trapezoids:
    the distance to a single edge is convex, so its maximum over a trapezoid occurs at a corner.
    """
    edge_counts = np.bincount(boundary.owner, minlength=n)
    edge_offsets = np.cumsum(edge_counts) - edge_counts
    thresholds = np.append(depths, np.inf)
    num_reached = len(depths) * (presence_mask(region.owner, n) & (edge_counts == 0))
    stack = [_split_into_trapezoids(region)]
    while stack:
        owner, quads = stack.pop()
        is_active = num_reached[owner] < len(depths)
        owner, quads = owner[is_active], quads[is_active]
        if len(owner) > 1 and edge_counts[owner].sum() > DISTANCES_PER_PASS:
            stack += [(owner[half::2], quads[half::2]) for half in (0, 1)]
        elif len(owner):
            quad_idx, edge_idx = expand_counts(edge_counts[owner], edge_offsets[owner])
            distance = _distance_to_segment(
                quads.T[:, quad_idx], boundary.start[edge_idx], boundary.end[edge_idx]
            )
            quad_offsets = np.cumsum(edge_counts[owner]) - edge_counts[owner]
            lower_bound = np.minimum.reduceat(distance, quad_offsets, axis=1).max(
                axis=0
            )
            upper_bound = np.minimum.reduceat(distance.max(axis=0), quad_offsets)
            np.maximum.at(
                num_reached,
                owner,
                np.searchsorted(
                    depths * (1 - DEPTH_TOLERANCE), lower_bound, side="right"
                ),
            )
            needs_split = upper_bound >= thresholds[num_reached[owner]]
            stack.append(
                (np.tile(owner[needs_split], 2), _bisect_quads(quads[needs_split]))
            )
    return np.append(0.0, depths)[num_reached]


def signature(edges: Edges, n: int) -> np.ndarray:
    """Compute a 128-bit hash of each region's corners, independent of its boundary representation.

    Each edge adds the hash of its end point and subtracts the hash of its start point. Both are
    seeded with the edge direction, so the terms for collinear vertices cancel out.
    """
    vectors = edges.end - edges.start
    direction = vectors / np.abs(vectors) * 2**24
    hashes = np.zeros((n, 2), np.uint64)
    for lane in (0, 1):
        seed = _mix_hash(np.full(edges.size, lane, np.uint64), direction)
        term = _mix_hash(seed, edges.end * 2**30) - _mix_hash(seed, edges.start * 2**30)
        np.add.at(hashes[:, lane], edges.owner, term)
    return hashes


def _mix_hash(state: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Round a point to integer coordinates and mix it into the hash state using SplitMix64 constants."""
    for value in (point.real, point.imag):
        state = state * np.uint64(0x9E3779B97F4A7C15) + np.rint(value).astype(
            np.int64
        ).view(np.uint64)
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state


def _split_into_trapezoids(region: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Split regions at their vertex latitudes and return each trapezoid's owner and four corners."""
    key = np.unique(region.owner + 1j * region.start.imag)
    edge_idx, band, south_x = find_crossings(region, key.real, key.imag)
    north_y = key.imag[band + 1]
    south = south_x + 1j * key.imag[band]
    north = (
        longitude_at(region.start[edge_idx], region.end[edge_idx], north_y)
        + 1j * north_y
    )
    order = np.argsort(band + 1j * (south.real + north.real), kind="stable")
    west, east = order[0::2], order[1::2]
    return region.owner[edge_idx[west]], np.column_stack(
        [south[west], south[east], north[east], north[west]]
    )


def _bisect_quads(quads: np.ndarray) -> np.ndarray:
    """Bisect convex quadrilaterals through the midpoints of the longest side and its opposite side."""
    longest_side = np.abs(np.roll(quads, -1, axis=1) - quads).argmax(axis=1)
    a, b, c, d = np.take_along_axis(
        quads, (longest_side[:, None] + np.arange(4)) % 4, axis=1
    ).T
    mid_ab, mid_cd = (a + b) / 2, (c + d) / 2
    return np.concatenate(
        [
            np.column_stack([a, mid_ab, mid_cd, d]),
            np.column_stack([mid_ab, b, c, mid_cd]),
        ]
    )


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    offset, vector = point - start, end - start
    return np.abs(offset - np.clip((offset * (1 / vector)).real, 0, 1) * vector)
