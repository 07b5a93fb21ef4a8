"""Encode, decode and measure well-known binary (WKB) geometry. Database exports may include an SRID (EWKB)."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landsieve.functions.columns import column_function
from landsieve.functions.shapes import BOX, SHAPE, BOX_FIELDS
from landsieve.kernels import arrow
from landsieve.kernels.areas import area_m2
from landsieve.kernels.edges import bounds, expand_counts, presence_mask
from landsieve.kernels.regions import from_shapes

# WKB 2D geometry type codes, and the EWKB flag indicating that an SRID follows.
POINT, LINE, POLYGON, MULTIPOINT, MULTILINE, MULTIPOLYGON, COLLECTION = range(1, 8)
SRID_FLAG = 0x20000000
BYTE_ORDERS = {0: ">", 1: "<"}

ANY_TYPE = range(POINT, COLLECTION + 1)
MEMBER_TYPES = {
    MULTIPOINT: [POINT],
    MULTILINE: [LINE],
    MULTIPOLYGON: [POLYGON],
    COLLECTION: ANY_TYPE,
}


@column_function(f"struct<status:string,reason:string,shape:{SHAPE}>")
def decode(values):
    """Decode WKB into a ``status``, an error ``reason`` and a ``shape`` with all polygons, including nested ones.

    The status is ok, no_polygon (the shape is empty), no_geom or undecodable (the shape is null).
    """
    return _decode(values)


@column_function(f"struct<status:string,area_m2:double,box:{BOX}>")
def measure(values):
    """Return the decode ``status``, area and bounding box of each WKB value. The box is null without vertices."""
    decoded, n = _decode(values), len(values)
    shapes = decoded.field("shape")
    edges, _, _ = arrow.read_shapes(shapes)
    box = arrow.null_unless(
        presence_mask(edges.owner, n),
        arrow.struct(**dict(zip(BOX_FIELDS, bounds(edges, n)))),
    )
    return arrow.struct(
        status=decoded.field("status"), area_m2=area_m2(from_shapes(shapes), n), box=box
    )


@column_function("binary")
def encode(shapes):
    """Encode each shape as a little-endian WKB multipolygon, preserving nulls."""

    def encode_lists(lists: pa.Array, *geom_types: int) -> pa.Array:
        """Serialize each list as a WKB header, a member count and its members. Rings have no header."""
        members, row = arrow.unnest(lists)
        if geom_types:
            header = struct.pack("<BI", 1, geom_types[0])
            parts = encode_lists(members, *geom_types[1:])
        else:
            header = b""
            parts = arrow.rows_to_binary(np.column_stack(members.flatten()), "<f8")
        count = arrow.rows_to_binary(np.bincount(row, minlength=len(lists)), "<u4")
        return pc.binary_join_element_wise(
            header, count, arrow.concat_binary_by_row(parts, row, len(lists)), b""
        )

    return pc.if_else(
        shapes.is_valid(), encode_lists(shapes, MULTIPOLYGON, POLYGON), None
    )


def _decode(values: pa.Array) -> pa.Array:
    n = len(values)
    polygons_by_row = [[] for _ in range(n)]
    reasons = np.full(n, None)
    for row, value in enumerate(values.to_pylist()):
        try:
            polygons_by_row[row] = [] if value is None else _parse_polygons(value)
        except ValueError as error:
            reasons[row] = str(error)

    polygons, polygon_row = _flatten(polygons_by_row)
    rings, ring_polygon = _flatten(polygons)
    points = np.concatenate([np.empty(0, complex), *rings])
    ring_lengths = np.array(list(map(len, rings)), int)
    invalid_rows = polygon_row[
        ring_polygon[~arrow.are_valid_rings(points, ring_lengths)]
    ]
    reasons[invalid_rows] = "a ring is too short, not closed or out of range"

    is_null = values.is_null().to_numpy(zero_copy_only=False)
    is_invalid = reasons.astype(bool)
    status = np.select(
        [is_null, is_invalid, presence_mask(polygon_row, n)],
        ["no_geom", "undecodable", "ok"],
        "no_polygon",
    )
    shapes = arrow.build_shapes(
        arrow.build_rings(points, ring_lengths), ring_polygon, polygon_row, n
    )
    return arrow.struct(
        status=status,
        reason=pa.array(reasons, pa.string()),
        shape=arrow.null_unless(~is_null & ~is_invalid, shapes),
    )


def _flatten(lists: list[list]) -> tuple[list, np.ndarray]:
    return [item for items in lists for item in items], expand_counts(
        np.array(list(map(len, lists)), int)
    )[0]


def _parse_polygons(data: bytes) -> list[list[np.ndarray]]:
    offset = 0

    def read_bytes(size: int) -> bytes:
        nonlocal offset
        offset += size
        if offset > len(data):
            raise ValueError("the value is cut off")
        return data[offset - size : offset]

    def read_uint32() -> int:
        return struct.unpack(byte_order + "I", read_bytes(4))[0]

    # Each stack entry holds the allowed geometry types and the number of geometries left to read.
    polygons, stack = [], [(ANY_TYPE, 1)]
    while stack:
        allowed_types, remaining = stack.pop()
        if not remaining:
            continue
        stack.append((allowed_types, remaining - 1))
        byte_order = BYTE_ORDERS.get(read_bytes(1)[0])
        if not byte_order:
            raise ValueError("unknown byte order")
        geom_type = read_uint32()
        if geom_type & SRID_FLAG:
            geom_type ^= SRID_FLAG
            read_bytes(4)
        if geom_type not in allowed_types:
            raise ValueError(f"unexpected geometry type {geom_type}")
        if geom_type == POLYGON:
            polygons.append(
                [
                    np.frombuffer(read_bytes(16 * read_uint32()), byte_order + "c16")
                    for _ in range(read_uint32())
                ]
            )
        elif geom_type in MEMBER_TYPES:
            stack.append((MEMBER_TYPES[geom_type], read_uint32()))
        else:
            read_bytes(16 * (1 if geom_type == POINT else read_uint32()))
    if offset != len(data):
        raise ValueError("bytes follow the geometry")
    return [polygon for polygon in polygons if polygon]
