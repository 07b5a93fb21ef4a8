"""Line segments for a batch of regions, stored as parallel arrays.

Points are complex numbers, ``longitude + 1j * latitude``, in degrees. NumPy sorts complex numbers
by real part first, so ``owner + 1j * coordinate`` also serves as an exact composite sort key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Slivers and gaps narrower than this tolerance, in degrees, are treated as rounding error.
SNAP_TOLERANCE = 1e-9
# Number of box pairs or edge-scanline crossings processed per pass, to limit memory usage.
PAIRS_PER_PASS = 500_000
CROSSINGS_PER_PASS = 100_000


class Edges(NamedTuple):
    """Directed edges, sorted by the batch row (``owner``) they belong to.

    ``tag`` identifies an edge's source ring or operand. ``tail`` and ``head`` hold the node IDs
    of its endpoints after snapping.
    """

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    tag: np.ndarray
    tail: np.ndarray | None = None
    head: np.ndarray | None = None

    @property
    def size(self) -> int:
        return len(self.owner)

    def take(self, index: np.ndarray) -> Edges:
        """Select edges by position or by a boolean mask."""
        if index.dtype == bool:
            if index.all():
                return self
            index = np.flatnonzero(index)
        return Edges(*(None if column is None else column[index] for column in self))

    def of(self, owner_mask: np.ndarray) -> Edges:
        """Filter edges using a boolean mask over owners."""
        return self.take(owner_mask[self.owner])

    def boxes(self) -> np.ndarray:
        """Return bounding boxes as rows xmin, ymin, xmax and ymax, with one column per edge."""
        x = (self.start.real, self.end.real)
        y = (self.start.imag, self.end.imag)
        return np.array(
            [np.minimum(*x), np.minimum(*y), np.maximum(*x), np.maximum(*y)]
        )


def merge_edges(*parts: Edges) -> Edges:
    """Concatenate edge sets and stable-sort the result by owner."""
    parts = [part for part in parts if part.size] or parts[:1]
    edges = (
        parts[0]
        if len(parts) == 1
        else Edges(
            *(
                (
                    None
                    if any(column is None for column in columns)
                    else np.concatenate(columns)
                )
                for columns in zip(*parts)
            )
        )
    )
    return regroup(edges, edges.owner)


def regroup(edges: Edges, owner: np.ndarray) -> Edges:
    """Assign a new owner to each edge and sort by owner."""
    edges = edges._replace(owner=owner)
    return (
        edges
        if (owner[1:] >= owner[:-1]).all()
        else edges.take(np.argsort(owner, kind="stable"))
    )


def expand_counts(
    counts: np.ndarray, start: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index i ``counts[i]`` times and enumerate its repeats from ``start``."""
    parent = np.repeat(np.arange(len(counts)), counts)
    return parent, np.arange(len(parent)) - (np.cumsum(counts) - counts - start)[parent]


def slice_by_load(load: np.ndarray, limit: int) -> list[slice]:
    """Split indices into one or more slices, each with a total load of up to roughly ``limit``."""
    offsets = [0, *np.flatnonzero(np.diff(np.cumsum(load) // limit)) + 1, len(load)]
    return list(map(slice, offsets, offsets[1:]))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def total(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum values per owner."""
    return np.bincount(owner, values, n).astype(float, copy=False)


def presence_mask(owner: np.ndarray, n: int) -> np.ndarray:
    """Return a mask indicating which of the n owners appear in ``owner``."""
    return np.bincount(owner, minlength=n) > 0


def bounds(edges: Edges, n: int) -> np.ndarray:
    """Return one bounding box column (xmin, ymin, xmax, ymax) per owner, or zeros if it has no edges."""
    boxes = np.zeros((4, n))
    offsets = np.flatnonzero(changes(edges.owner))
    for axis, values in enumerate((edges.start.real, edges.start.imag)):
        boxes[axis, edges.owner[offsets]] = np.minimum.reduceat(values, offsets)
        boxes[axis + 2, edges.owner[offsets]] = np.maximum.reduceat(values, offsets)
    return boxes


def split(edges: Edges, edge_idx: np.ndarray, points: np.ndarray) -> Edges:
    """Split edge ``edge_idx[k]`` at ``points[k]``. An edge may be split at multiple points."""
    order = np.argsort(
        edge_idx + 1j * np.abs(points - edges.start[edge_idx]), kind="stable"
    )
    parent = np.repeat(
        np.arange(edges.size), np.bincount(edge_idx, minlength=edges.size) + 1
    )
    start = edges.start[parent]
    end = edges.end[parent]
    split_idx = edge_idx[order] + np.arange(len(edge_idx))
    end[split_idx] = start[split_idx + 1] = points[order]
    return Edges(edges.owner[parent], start, end, edges.tag[parent])


def find_intersecting_boxes(
    owner: np.ndarray, boxes: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs of boxes that share an owner and are within ``margin`` of each other.

    Uses a west-to-east sweep line. Owners with many boxes are partitioned into horizontal strips,
    so the cost scales with the number of nearby pairs instead of quadratically with the box count.
    """
    west, south, east, north = boxes[0], boxes[1], boxes[2] + margin, boxes[3] + margin
    offsets = np.flatnonzero(changes(owner))
    counts = np.diff(offsets, append=len(owner))
    min_y = np.minimum.reduceat(south, offsets)
    extent = np.maximum.reduceat(north, offsets) - min_y + SNAP_TOLERANCE
    mean_height = np.add.reduceat(north - south, offsets) / counts
    strip_height = np.repeat(
        np.maximum(8 * extent / np.sqrt(counts), 2 * mean_height), counts
    )
    min_y = np.repeat(min_y, counts)
    first_strip = ((south - min_y) / strip_height).astype(int)
    box_idx, strip_offset = expand_counts(
        ((north - min_y) / strip_height).astype(int) - first_strip + 1
    )

    strip = (np.repeat(offsets, counts) + first_strip)[box_idx] + strip_offset
    key = strip + 1j * west[box_idx]
    order = np.argsort(key, kind="stable")
    box_idx, is_first_strip = box_idx[order], strip_offset[order] == 0
    stop = np.searchsorted(key[order], strip[order] + 1j * east[box_idx], side="right")
    next_idx = np.arange(1, len(box_idx) + 1)
    south, north = south[box_idx], north[box_idx]

    def sweep(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        i, j = expand_counts(stop[chunk] - next_idx[chunk], next_idx[chunk])
        i += chunk.start
        keep = np.flatnonzero(
            (south[i] <= north[j])
            & (south[j] <= north[i])
            & (is_first_strip[i] | is_first_strip[j])
        )
        return box_idx[i[keep]], box_idx[j[keep]]

    return tuple(
        map(
            np.concatenate,
            zip(*map(sweep, slice_by_load(stop - next_idx, PAIRS_PER_PASS))),
        )
    )


def find_crossings(
    edges: Edges, owner: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect edges with their owner's horizontal scanlines.

    Returns the edge index, scanline index and longitude of each crossing. Edges include their
    lower endpoint and exclude their upper endpoint, so a vertex on a scanline is counted once.
    """
    return tuple(map(np.concatenate, zip(*iter_crossings(edges, owner, y))))


def iter_crossings(
    edges: Edges, owner: np.ndarray, y: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``find_crossings`` results in chunks, as shapes with many holes have far more crossings than edges."""
    key = owner + 1j * y
    order = np.argsort(key, kind="stable")
    key = key[order]
    low = np.searchsorted(
        key, edges.owner + 1j * np.minimum(edges.start.imag, edges.end.imag)
    )
    high = np.searchsorted(
        key, edges.owner + 1j * np.maximum(edges.start.imag, edges.end.imag)
    )
    for chunk in slice_by_load(high - low, CROSSINGS_PER_PASS):
        edge_idx, position = expand_counts(high[chunk] - low[chunk], low[chunk])
        edge_idx = edge_idx + chunk.start
        line_idx = order[position]
        yield edge_idx, line_idx, longitude_at(
            edges.start[edge_idx], edges.end[edge_idx], y[line_idx]
        )


def longitude_at(start: np.ndarray, end: np.ndarray, y: np.ndarray) -> np.ndarray:
    return start.real + (y - start.imag) / (end.imag - start.imag) * (
        end.real - start.real
    )


def connected_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of n nodes with the smallest node ID in its component, given links from ``src`` to ``dst``."""
    root = np.arange(n)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root
