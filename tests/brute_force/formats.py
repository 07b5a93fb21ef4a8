"""Non-vectorized parsers for well-known binary (WKB) and zipped shapefiles. A ring is a list of (x, y) points."""

from __future__ import annotations

import io
import struct
import zipfile
import zlib

DECODE_ERRORS = (ValueError, KeyError, IndexError, struct.error)


def require(condition: bool) -> None:
    if not condition:
        raise ValueError("malformed")


def is_ring(ring: list) -> bool:
    return (
        len(ring) >= 4
        and ring[0] == ring[-1]
        and all(abs(x) <= 180 and abs(y) <= 90 for x, y in ring)
    )


def encloses(ring: list, x: float, y: float) -> bool:
    edges = zip(ring, ring[1:])
    crossings = (
        x1 + (y - y1) / (y2 - y1) * (x2 - x1)
        for (x1, y1), (x2, y2) in edges
        if (y1 > y) != (y2 > y)
    )
    return sum(crossing_x > x for crossing_x in crossings) % 2 == 1


def signed_area(ring: list) -> float:
    x0, y0 = ring[0]
    return (
        sum(
            (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)
            for (x1, y1), (x2, y2) in zip(ring, ring[1:])
        )
        / 2
    )


def from_wkb(wkb: bytes) -> list | None:
    """Return the polygons in a WKB value, or None if it cannot be decoded."""
    stream = io.BytesIO(wkb)

    def read_geometry(expected_type: int | None = None) -> list:
        byte_order = {b"\0": ">", b"\1": "<"}[stream.read(1)]

        def read_uint32() -> int:
            return struct.unpack(byte_order + "I", stream.read(4))[0]

        def read_points(count: int) -> list:
            return [
                struct.unpack(byte_order + "dd", stream.read(16)) for _ in range(count)
            ]

        has_srid, geom_type = divmod(read_uint32(), 0x20000000)
        require(
            has_srid <= 1 and 1 <= geom_type <= 7 and expected_type in (None, geom_type)
        )
        if has_srid:
            read_uint32()
        if geom_type <= 2:
            read_points(1 if geom_type == 1 else read_uint32())
            return []
        if geom_type == 3:
            rings = [read_points(read_uint32()) for _ in range(read_uint32())]
            require(all(map(is_ring, rings)))
            return [rings] if rings else []
        return [
            polygon
            for _ in range(read_uint32())
            for polygon in read_geometry(geom_type - 3 if geom_type < 7 else None)
        ]

    try:
        polygons = read_geometry()
    except DECODE_ERRORS:
        return None
    return None if stream.read(1) else polygons


def to_wkb(polygons: list, byte_order: str = "<") -> bytes:
    def encode_sequence(parts: list[bytes]) -> bytes:
        return struct.pack(byte_order + "I", len(parts)) + b"".join(parts)

    def encode_geometry(geom_type: int, parts: list[bytes]) -> bytes:
        return struct.pack(
            byte_order + "BI", byte_order == "<", geom_type
        ) + encode_sequence(parts)

    def encode_ring(ring: list) -> bytes:
        return encode_sequence(
            [struct.pack(byte_order + "dd", *point) for point in ring]
        )

    return encode_geometry(
        6, [encode_geometry(3, list(map(encode_ring, polygon))) for polygon in polygons]
    )


def from_archive(content: bytes | None) -> tuple[str, list[dict] | None]:
    """Return a zipped shapefile's status and, if it is readable, its non-deleted records."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error, EOFError, *DECODE_ERRORS):
        return "not_zip", None
    shp, dbf, cpg = (
        [data for name, data in members.items() if name.lower().endswith(ext)]
        for ext in (".shp", ".dbf", ".cpg")
    )
    if len(shp) != 1 or len(dbf) != 1:
        return "missing_member", None
    try:
        shapes = list(_parse_shp(shp[0]))
        columns, rows = _parse_dbf(
            dbf[0], "latin-1" if cpg and b"8859" in cpg[0] else "utf-8"
        )
        require(len(shapes) == len(rows))
    except DECODE_ERRORS:
        return "corrupt", None
    if "class_name" not in columns:
        return "no_class", None
    return "ok", [
        dict(row, record_no=k, geom=shape)
        for k, (row, shape) in enumerate(zip(rows, shapes), 1)
        if row
    ]


def _parse_shp(data: bytes):
    require(struct.unpack(">7i", data[:28])[::6] == (9994, len(data) / 2))
    stream = io.BytesIO(data[100:])
    while header := stream.read(8):
        record = stream.read(2 * struct.unpack(">ii", header)[1])
        (shape_type,) = struct.unpack("<i", record[:4])
        require(shape_type in (0, 5))
        if not shape_type:
            yield None
            continue
        n_rings, n_points = struct.unpack("<ii", record[36:44])
        offsets = struct.unpack(f"<{n_rings}i", record[44 : 44 + 4 * n_rings])
        points = list(struct.iter_unpack("<dd", record[44 + 4 * n_rings :]))
        rings = [
            points[start:end] for start, end in zip(offsets, [*offsets[1:], n_points])
        ]
        require(len(points) == n_points and all(map(is_ring, rings)))
        yield _rings_to_polygons(rings)


def _rings_to_polygons(rings: list) -> list:
    shells = [[ring] for ring in rings if signed_area(ring) < 0]
    orphan_holes = []
    for ring in (ring for ring in rings if signed_area(ring) >= 0):
        enclosing = [
            polygon
            for polygon in shells
            if all(_covers(polygon[0], *point) for point in ring)
        ]
        if enclosing:
            max(enclosing, key=lambda polygon: signed_area(polygon[0])).append(ring)
        else:
            orphan_holes.append([ring])
    return shells + orphan_holes


def _covers(ring: list, x: float, y: float) -> bool:
    return encloses(ring, x, y) or any(
        (x - x1) * (y2 - y1) == (y - y1) * (x2 - x1)
        and (x - x1) * (x - x2) <= 0
        and (y - y1) * (y - y2) <= 0
        for (x1, y1), (x2, y2) in zip(ring, ring[1:])
    )


def _parse_dbf(data: bytes, encoding: str) -> tuple[list[str], list[dict | None]]:
    n_records, header_size, record_size = struct.unpack("<IHH", data[4:12])
    widths = {
        data[offset : offset + 11].rstrip(b"\0").decode().lower(): data[offset + 16]
        for offset in range(32, header_size - 1, 32)
    }
    require(
        record_size == 1 + sum(widths.values())
        and len(data) >= header_size + n_records * record_size
    )
    stream, rows = io.BytesIO(data[header_size:]), []
    for _ in range(n_records):
        is_deleted = stream.read(1) == b"*"
        row = {
            name: stream.read(width).decode(encoding).rstrip(" ") or None
            for name, width in widths.items()
        }
        rows.append(None if is_deleted else row)
    return list(widths), rows
