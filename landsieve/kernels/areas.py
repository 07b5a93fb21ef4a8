"""Planar and ellipsoidal areas of regions and their intersections."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from landsieve.kernels.edges import (
    SNAP_TOLERANCE,
    Edges,
    bounds,
    changes,
    expand_counts,
    total,
)
from landsieve.kernels.overlay import both, first_only, overlay_within

# The GRS80 ellipsoid of EPSG:4674: semi-major axis in metres and squared eccentricity.
SEMI_MAJOR = 6378137.0
ECCENTRICITY_SQUARED = 0.00669438002290

# Gauss-Legendre quadrature rules on [0, 1], as (node, weight) pairs.
SHORT_RULE, LONG_RULE = (
    [
        ((node + 1) / 2, weight / 2)
        for node, weight in zip(*np.polynomial.legendre.leggauss(points))
    ]
    for points in (2, 12)
)
LONG_EDGE = 0.01

# Smaller areas are treated as zero. For scale, a square as wide as the snap tolerance is about 1e-8 m^2.
ROUNDING_M2 = 1e-9
# Above this many latitude-overlapping edge pairs per edge, an overlay is cheaper than the trapezoid sum.
PAIRS_PER_EDGE = 24


def m2_per_deg2(latitude: np.ndarray | float) -> np.ndarray:
    cosine = np.cos(np.radians(latitude))
    scale = np.radians(SEMI_MAJOR) ** 2 * (1 - ECCENTRICITY_SQUARED)
    return scale * cosine / (1 - ECCENTRICITY_SQUARED * (1 - cosine**2)) ** 2


def area_deg2(edges: Edges, n: int) -> np.ndarray:
    """Return the planar area to the left of each owner's edges."""
    delta = edges.end - edges.start
    return total(edges.owner, (_local_x(edges) + delta.real / 2) * delta.imag, n)


def area_m2(edges: Edges, n: int) -> np.ndarray:
    """Return the ellipsoidal area to the left of each owner's edges, which are straight in lon/lat coordinates."""
    delta = edges.end - edges.start
    return total(
        edges.owner,
        _trapezoid_m2(_local_x(edges), delta.real, edges.start.imag, delta.imag),
        n,
    )


def shared_m2(a: Edges, b: Edges, n: int) -> np.ndarray:
    """Return the intersection area per owner, or exactly 0 if the overlap is no thicker than the snap tolerance."""
    return _remove_area_noise({both: trapezoid_sum(a, b, n)}, a, b)[0]


def split_area_m2(a: Edges, b: Edges, n: int) -> np.ndarray:
    """Return the areas of ``a`` inside and outside ``b`` as two rows, with the same precision as ``shared_m2``."""
    inside = trapezoid_sum(a, b, n)
    return _remove_area_noise({both: inside, first_only: area_m2(a, n) - inside}, a, b)


def _remove_area_noise(
    areas_by_op: dict[Callable, np.ndarray], a: Edges, b: Edges
) -> np.ndarray:
    """Round negligible areas to zero, then recompute with an overlay only for owners with a possible sliver or NaN."""
    areas = np.array(list(areas_by_op.values()))
    areas[np.abs(areas) < ROUNDING_M2] = 0
    n = areas.shape[1]
    perimeter = sum(
        total(edges.owner, np.abs(edges.end - edges.start), n) for edges in (a, b)
    )
    needs_overlay = ~(
        (areas == 0) | (areas > SNAP_TOLERANCE * perimeter * m2_per_deg2(0))
    ).all(axis=0)
    if needs_overlay.any():
        overlaid = overlay_within(a.of(needs_overlay), b.of(needs_overlay), n)
        areas[:, needs_overlay] = [
            area_m2(overlaid.boundary(op), n)[needs_overlay] for op in areas_by_op
        ]
    return areas


def trapezoid_sum(a: Edges, b: Edges, n: int) -> np.ndarray:
    """Return the intersection area without building its geometry, or NaN for owners with too many edge pairs.

    A region is the area west of its northward edges minus the area west of its southward edges, so the
    intersection of two regions is a signed sum of the trapezoids between their edges at shared latitudes.
    """
    bbox_a, bbox_b = bounds(a, n), bounds(b, n)
    b = b.take(np.minimum(b.start.real, b.end.real) < bbox_a[2][b.owner])
    a, b = _orient_north(a, bbox_b), _orient_north(b, bbox_a)

    # If two edges overlap in latitude, one starts within the other's latitude range.
    keys_a = a.owner + 1j * a.start.imag
    keys_b = b.owner + 1j * b.start.imag
    first_b = np.searchsorted(keys_b, keys_a)
    first_a = np.searchsorted(keys_a, keys_b, side="right")
    pair_counts_a = np.searchsorted(keys_b, a.owner + 1j * a.end.imag) - first_b
    pair_counts_b = np.searchsorted(keys_a, b.owner + 1j * b.end.imag) - first_a
    too_many_pairs = (
        total(a.owner, pair_counts_a - PAIRS_PER_EDGE, n)
        + total(b.owner, pair_counts_b - PAIRS_PER_EDGE, n)
        > 0
    )
    i, j = np.concatenate(
        [
            expand_counts(pair_counts_a * ~too_many_pairs[a.owner], first_b),
            expand_counts(pair_counts_b * ~too_many_pairs[b.owner], first_a)[::-1],
        ],
        axis=1,
    )

    slope_a, slope_b = (
        (edges.end - edges.start).real / (edges.end - edges.start).imag
        for edges in (a, b)
    )
    slope_a = slope_a[i]
    slope_b = slope_b[j]
    start_a = a.start[i]
    start_b = b.start[j]
    south = np.maximum(start_a.imag, start_b.imag)
    height = np.minimum(a.end.imag[i], b.end.imag[j]) - south
    bottom_width = (
        start_a.real
        - start_b.real
        + slope_a * (south - start_a.imag)
        - slope_b * (south - start_b.imag)
    )
    top_width = bottom_width + (slope_a - slope_b) * height

    # Count only the part where a's edge lies east of b's.
    crossed = np.flatnonzero(bottom_width * top_width < 0)
    crossing_height = (
        height[crossed]
        * bottom_width[crossed]
        / (bottom_width[crossed] - top_width[crossed])
    )
    south[crossed] += crossing_height * (bottom_width[crossed] < 0)
    height[crossed] = np.where(
        bottom_width[crossed] < 0, height[crossed] - crossing_height, crossing_height
    )
    bottom_width = np.maximum(bottom_width, 0)
    top_width = np.maximum(top_width, 0)
    trapezoid_areas = _trapezoid_m2(
        bottom_width, top_width - bottom_width, south, height
    )
    return np.where(
        too_many_pairs,
        np.nan,
        -total(a.owner[i], a.tag[i] * b.tag[j] * trapezoid_areas, n),
    )


def _orient_north(edges: Edges, bbox: np.ndarray) -> Edges:
    """Select non-horizontal edges that overlap their owner's ``bbox`` in latitude and orient them northward.

    The result is sorted by owner and start latitude. Reversed edges are tagged -1, all others 1.
    """
    ymin = np.minimum(edges.start.imag, edges.end.imag)
    ymax = np.maximum(edges.start.imag, edges.end.imag)
    idx = np.flatnonzero(
        (ymin < ymax) & (ymin < bbox[3][edges.owner]) & (ymax > bbox[1][edges.owner])
    )
    idx = idx[np.argsort(edges.owner[idx] + 1j * ymin[idx], kind="stable")]
    start, end = edges.start[idx], edges.end[idx]
    northward = start.imag < end.imag
    return Edges(
        edges.owner[idx],
        np.where(northward, start, end),
        np.where(northward, end, start),
        np.where(northward, 1, -1),
    )


def _trapezoid_m2(
    width: np.ndarray, width_delta: np.ndarray, y: np.ndarray, height: np.ndarray
) -> np.ndarray:
    """Return the ellipsoidal area of trapezoids that are ``width`` degrees wide at latitude ``y``.

    Two-point Gaussian quadrature gives full precision for heights of up to a kilometre.
    """

    def integrate(rule, width, width_delta, y, height):
        return height * sum(
            weight * (width + t * width_delta) * m2_per_deg2(y + t * height)
            for t, weight in rule
        )

    area = integrate(SHORT_RULE, width, width_delta, y, height)
    long_idx = np.flatnonzero(np.abs(height) > LONG_EDGE)
    if len(long_idx):
        area[long_idx] = integrate(
            LONG_RULE,
            width[long_idx],
            width_delta[long_idx],
            y[long_idx],
            height[long_idx],
        )
    return area


def _local_x(edges: Edges) -> np.ndarray:
    """Return longitudes relative to each owner's first vertex, which keeps area sums well conditioned."""
    first_idx = np.flatnonzero(changes(edges.owner))
    return edges.start.real - np.repeat(
        edges.start.real[first_idx], np.diff(first_idx, append=edges.size)
    )
