"""Builders for test geometries, tables and archives. Input coordinates are in units of about 110 m."""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

# The origin is aligned to a cell corner, and a cell of the default grid is 32 units wide.
ORIGIN, UNIT = (-60.0, -10.0), 2.0**-10
SHAPE_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
)


def ring(*points: tuple[float, float]) -> list:
    return [
        (ORIGIN[0] + x * UNIT, ORIGIN[1] + y * UNIT) for x, y in (*points, points[0])
    ]


def rect_ring(west: float, south: float, east: float, north: float) -> list:
    """Return a counterclockwise rectangular ring."""
    return ring((west, south), (east, south), (east, north), (west, north))


def box(west: float, south: float, east: float, north: float) -> list:
    """Return a multipolygon containing a single rectangle."""
    return [[rect_ring(west, south, east, north)]]


def random_lattice_shape(
    rng: np.random.Generator, step: complex = 1, offset: complex = 0
) -> list:
    """Generate a random multipolygon on a lattice small enough that edges often cross, touch and coincide."""

    def make_ring() -> list:
        corner, (width, height) = complex(*rng.integers(0, 5, 2)), rng.integers(1, 4, 2)
        points = corner + np.array([0, width, width + 1j * height, 1j * height])
        if rng.random() < 0.6:
            points = rng.integers(0, 7, (rng.integers(3, 7), 2)) @ [1, 1j]
        transformed = (offset + points[:: rng.choice([1, -1])]) * step
        return ring(*((point.real, point.imag) for point in transformed.tolist()))

    def make_random_list(factory) -> list:
        return [factory() for _ in range(rng.choice([1, 1, 1, 2, 3]))]

    return make_random_list(lambda: make_random_list(make_ring))


def stored(shape: list | None) -> list | None:
    return shape and [
        [[{"x": x, "y": y} for x, y in points] for points in polygon]
        for polygon in shape
    ]


def shape_array(shapes: Sequence[list | None]) -> pa.Array:
    return pa.array(list(map(stored, shapes)), SHAPE_TYPE)


def shp(records: Sequence[list | None]) -> bytes:
    """Serialize records as a .shp file. Each record is a list of rings, or None for a null shape."""
    body = b""
    for record_number, rings in enumerate(records, 1):
        content = struct.pack("<i", 0)
        if rings is not None:
            *ring_offsets, n_points = accumulate(map(len, rings), initial=0)
            content = struct.pack(
                f"<i32xii{len(rings)}i", 5, len(rings), n_points, *ring_offsets
            )
            content += b"".join(
                struct.pack("<dd", *point) for points in rings for point in points
            )
        body += struct.pack(">ii", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def dbf(
    fields: dict[str, Sequence[str]],
    deleted: Sequence[int] = (),
    encoding: str = "utf-8",
) -> bytes:
    """Serialize text fields as a .dbf file, setting the deletion flag at the 1-based record positions in ``deleted``."""
    rows, width = list(zip(*fields.values())), 20
    header = struct.pack(
        "<B3xIHH20x", 3, len(rows), 33 + 32 * len(fields), 1 + width * len(fields)
    )
    header += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), b"C", width) for name in fields
        )
        + b"\r"
    )
    return header + b"".join(
        (b"*" if record_number in deleted else b" ")
        + b"".join(value.encode(encoding).ljust(width) for value in row)
        for record_number, row in enumerate(rows, 1)
    )


def make_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_mask_archive(*features: tuple[str, list]) -> bytes:
    """Build a valid zipped shapefile from (class name, counterclockwise ring) pairs."""
    fields = {"class_name": [name for name, _ in features]}
    return make_zip(
        {
            "mask.shp": shp([[points[::-1]] for _, points in features]),
            "mask.dbf": dbf(fields),
        }
    )
