"""Conversions between Arrow columns and edge arrays.

A *shape* is the storage format: nested lists of polygons, rings and vertices. An *outline* is the
intermediate format passed between operators: a region boundary with the interior on its left,
packed as little-endian coordinate pairs. Each path in an outline is terminated by a NaN point.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landsieve.kernels.edges import Edges, changes, slice_by_load, presence_mask
from landsieve.kernels.rings import corner_mask, trace_rings

POINT = np.dtype("<c16")
# Batches are processed in slices of roughly this many vertices to limit memory usage per task.
VERTICES_PER_SLICE = 100_000


def apply_in_slices(kernel: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply a row-wise kernel to each slice of a batch and concatenate the results."""
    columns = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    chunks = slice_by_vertex_count(sum(vertex_counts(column) for column in columns))
    return pa.concat_arrays(
        [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
    )


def slice_by_vertex_count(counts: np.ndarray) -> list[slice]:
    """Split rows into one or more slices based on their vertex counts."""
    return slice_by_load(counts, VERTICES_PER_SLICE)


def vertex_counts(column: pa.Array) -> np.ndarray:
    """Estimate the vertex count per row of a shape, outline or scalar column."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy() // POINT.itemsize
    if not pa.types.is_list(column.type):
        return np.zeros(len(column), int)
    if pa.types.is_struct(column.type.value_type):
        return pc.list_value_length(column).fill_null(0).to_numpy()
    elements, row = unnest(column)
    return np.bincount(row, vertex_counts(elements), len(column)).astype(int)


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column, returning its elements and their row indices."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def nest(elements: pa.Array, row: np.ndarray, n: int) -> pa.Array:
    """Build a list column of n rows. Elements must be sorted by row."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(n + 1)).astype(np.int32), elements
    )


def struct(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def null_unless(keep: np.ndarray, values: pa.Array) -> pa.Array:
    return values.take(pa.array(np.arange(len(values)), mask=~keep))


def read_shapes(shapes: pa.Array) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Return the edges tagged by ring, each ring's polygon index and each polygon's row index."""
    polygons, polygon_row = unnest(shapes)
    rings, ring_polygon = unnest(polygons)
    vertices, ring_ids = unnest(rings)
    x, y = (
        pc.struct_field(vertices, name).to_numpy(zero_copy_only=False) for name in "xy"
    )
    points = x + 1j * y
    if not np.isfinite(points).all():
        raise ValueError("a shape has a missing or infinite coordinate")
    idx = np.flatnonzero(ring_ids[1:] == ring_ids[:-1])
    edges = Edges(
        polygon_row[ring_polygon][ring_ids[idx]],
        points[idx],
        points[idx + 1],
        ring_ids[idx],
    )
    is_ring_start = changes(edges.tag)
    if (edges.start[is_ring_start] != edges.end[np.roll(is_ring_start, -1)]).any():
        raise ValueError("a shape has a ring that does not end on its first vertex")
    return edges, ring_polygon, polygon_row


def write_shapes(boundaries: Edges, n: int) -> pa.Array:
    """Convert region boundaries to valid multipolygons with counterclockwise shells."""
    edges, ring_ids, polygon_ids = trace_rings(boundaries)
    ring_polygon = polygon_ids[changes(ring_ids)]
    polygon_row = edges.owner[changes(polygon_ids)]
    is_corner = corner_mask(edges, ring_ids)
    rings = build_rings(*_close_rings(edges.start[is_corner], ring_ids[is_corner]))
    return build_shapes(rings, ring_polygon, polygon_row, n)


def write_text(shapes: pa.Array, single_as_polygon: bool) -> pa.Array:
    """Serialize shapes to WKT. Arrow formats doubles several times faster than Spark's cast."""

    def format_coordinates(values: pa.Array) -> pa.Array:
        if pa.types.is_struct(values.type):
            return pc.binary_join_element_wise(
                *(pc.struct_field(values, name).cast(pa.string()) for name in "xy"), " "
            )
        elements, row = unnest(values)
        joined = pc.binary_join(
            nest(format_coordinates(elements), row, len(values)), ", "
        )
        return pc.binary_join_element_wise("(", joined, ")", "")

    polygons = format_coordinates(shapes)
    count = pc.list_value_length(shapes)
    wkt = pc.binary_join_element_wise(
        "MULTIPOLYGON", pc.if_else(pc.equal(count, 0), "EMPTY", polygons), " "
    )
    if not single_as_polygon:
        return wkt
    polygon_wkt = pc.binary_join_element_wise(
        "POLYGON", pc.utf8_slice_codeunits(polygons, 1, -1), " "
    )
    return pc.if_else(pc.equal(count, 1), polygon_wkt, wkt)


def build_rings(points: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a ring column from a flat array of points and the number of points per ring."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, struct(x=points.real, y=points.imag))


def build_shapes(
    rings: pa.Array, ring_polygon: np.ndarray, polygon_row: np.ndarray, n: int
) -> pa.Array:
    """Group rings into a shape column of n rows without modifying them."""
    return nest(nest(rings, ring_polygon, len(polygon_row)), polygon_row, n)


def rows_to_binary(matrix: np.ndarray, dtype: str) -> pa.Array:
    """Pack each matrix row or vector element into a binary value, encoded as ``dtype``."""
    values = matrix.astype(dtype)
    binary_type = pa.binary(values.itemsize * math.prod(values.shape[1:]))
    return pa.Array.from_buffers(
        binary_type, len(values), [None, pa.py_buffer(values.tobytes())]
    ).cast(pa.binary())


def concat_binary_by_row(parts: pa.Array, row: np.ndarray, n: int) -> pa.Array:
    """Concatenate parts into a binary column of n rows. Parts must be sorted by row."""
    return pc.binary_join(nest(parts, row, n), b"")


def are_valid_rings(points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Check whether each decoded ring has at least four points, is closed and is within lon/lat range."""
    ends = np.cumsum(lengths)
    padded = np.append(points, 0)
    out_of_range = ~((np.abs(points.real) <= 180) & (np.abs(points.imag) <= 90))
    has_out_of_range = presence_mask(
        np.searchsorted(ends, np.flatnonzero(out_of_range), side="right"), len(lengths)
    )
    return (
        (lengths >= 4)
        & (padded[ends - lengths] == padded[ends - 1])
        & ~has_out_of_range
    )


def read_outlines(outlines: pa.Array, tag: int = 0) -> Edges:
    """Decode a column of outlines or outline lists into edges, using the row index as the owner."""
    if pa.types.is_list(outlines.type):
        members, row = unnest(outlines)
        edges = read_outlines(members, tag)
        return edges._replace(owner=row[edges.owner])
    outlines = outlines.cast(pa.large_binary())
    _, offsets, data = outlines.buffers()
    offsets = np.frombuffer(offsets, np.int64)[outlines.offset :][: len(outlines) + 1]
    points = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], POINT)
    row = np.repeat(np.arange(len(outlines)), np.diff(offsets) // POINT.itemsize)
    is_vertex = ~np.isnan(points.real)
    idx = np.flatnonzero(is_vertex[1:] & is_vertex[:-1])
    return Edges(
        row[idx], points[idx], points[idx + 1], np.full(len(idx), tag, np.int8)
    )


def write_outlines(edges: Edges, n: int) -> pa.Array:
    """Encode edges as one outline per owner. Empty regions produce zero-length values."""
    is_path_end = np.ones(edges.size, bool)
    is_path_end[:-1] = (edges.end[:-1] != edges.start[1:]) | (
        edges.owner[:-1] != edges.owner[1:]
    )
    positions = np.append(0, np.cumsum(1 + 2 * is_path_end))
    points = np.full(positions[-1], np.nan, POINT)
    points[positions[:-1]] = edges.start
    points[positions[:-1][is_path_end] + 1] = edges.end[is_path_end]
    offsets = (
        positions[np.searchsorted(edges.owner, np.arange(n + 1))] * POINT.itemsize
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(points)]
    )


def _close_rings(
    points: np.ndarray, ring_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Close each ring by appending its first point. Return the points and ring lengths."""
    lengths = np.bincount(ring_ids)
    ends = np.cumsum(lengths)
    return np.insert(points, ends, points[ends - lengths]), lengths + 1
