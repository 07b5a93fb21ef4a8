"""Read and write zipped polygon shapefiles according to the ESRI and dBASE specifications.

A zip archive is not splittable, so a single task streams its raw records in or out. Geometry
decoding and encoding are separate column functions that can run in parallel across partitions.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest
from typing import BinaryIO

import numpy as np
import pyarrow.compute as pc

from landsieve.functions.columns import column_function
from landsieve.functions.shapes import SHAPE
from landsieve.kernels import arrow
from landsieve.kernels.areas import area_deg2
from landsieve.kernels.edges import (
    SNAP_TOLERANCE,
    Edges,
    bounds,
    changes,
    expand_counts,
    presence_mask,
)
from landsieve.kernels.rings import find_enclosing_rings

# Constants defined by the .shp and .dbf formats.
FILE_CODE, VERSION, HEADER_BYTES = 9994, 1000, 100
NULL_SHAPE = 0
POLYGON = 5
POLYGON_Z = 15
POLYGON_M = 25
DBASE_III = 3
END_OF_FIELDS = b"\r"
END_OF_FILE = b"\x1a"
LIVE = b" "
DELETED = b"*"
# Byte offsets of the ring count, point count and ring start indices within a polygon record.
RING_COUNT_AT = 36
POINT_COUNT_AT = 40
RING_STARTS_AT = 44
# Maximum .shp or .dbf size that other tools can read.
MEMBER_BYTES = 2**31 - 1

# Approximate batch size for decompressing and validating zip members.
BATCH_BYTES = 4 * 2**20

# Aliases for ISO-8859-1 in a .cpg file, uppercased and with punctuation removed.
LATIN_1_NAMES = (b"ISO88591", b"88591", b"LATIN1")

# WKT definition of EPSG:4674 for the .prj file.
PROJECTION = (
    'GEOGCS["GCS_SIRGAS_2000",DATUM["D_SIRGAS_2000",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433],AUTHORITY["EPSG",4674]]'
)

ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    struct.error,
)


class UnreadableArchiveError(Exception):
    """Raised with a status (not_zip, missing_member, corrupt or no_class) and a reason."""


@dataclass(frozen=True)
class Layout:
    """Shapefile header metadata. ``widths`` and ``are_numbers`` have one entry per item in ``fields``."""

    n_records: int
    record_bytes: int
    extent: Sequence[float]
    fields: Sequence[str]
    widths: Sequence[int]
    are_numbers: Sequence[bool]


def read_zip(
    content: bytes | None, fields: Sequence[str]
) -> tuple[int, Iterable[dict[str, list]]]:
    """Validate an entire archive and return its record count and record batches, excluding deleted records.

    Each batch has the columns ``record_no`` (1-based), ``record`` (raw .shp bytes) and the requested
    ``fields``, whose names must be lowercase. Missing fields are null and extra fields are ignored.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        for member in archive.infolist():
            with archive.open(member) as stream:
                while stream.read(BATCH_BYTES):
                    pass
    except ZIP_ERRORS as error:
        raise UnreadableArchiveError(
            "not_zip", str(error) or "the archive is cut off"
        ) from error
    shp, dbf, cpg = (
        [
            member
            for member in archive.infolist()
            if member.filename.lower().endswith(extension)
        ]
        for extension in (".shp", ".dbf", ".cpg")
    )
    if len(shp) != 1 or len(dbf) != 1:
        raise UnreadableArchiveError(
            "missing_member", f"found {len(shp)} .shp and {len(dbf)} .dbf members"
        )
    is_latin1 = (
        bool(cpg)
        and archive.open(cpg[0]).read(BATCH_BYTES).upper().translate(None, b"-_ \r\n")
        in LATIN_1_NAMES
    )
    encoding = "iso-8859-1" if is_latin1 else "utf-8"

    def open_batches() -> tuple[dict[str, slice], Iterator[dict[str, list]]]:
        field_slices, rows = _read_dbf(
            io.BufferedReader(archive.open(dbf[0])), encoding
        )
        records = _read_shp(io.BufferedReader(archive.open(shp[0])), shp[0].file_size)
        selected_slices = {field: field_slices.get(field, slice(0)) for field in fields}
        return field_slices, (
            _batch_to_columns(batch, selected_slices, encoding)
            for batch in _batch_records(records, rows)
        )

    try:
        (field_slices, batches), batch_sizes = open_batches(), []
        for batch in batches:
            batch_sizes.append(len(batch["record"]))
    except (ValueError, struct.error) as error:
        raise UnreadableArchiveError("corrupt", str(error)) from error
    if "class_name" not in field_slices:
        raise UnreadableArchiveError("no_class", "the .dbf has no class_name field")
    return sum(batch_sizes), [batch] if len(batch_sizes) == 1 else open_batches()[1]


def write_zip(
    output: BinaryIO,
    name: str,
    layout: Layout,
    records: Iterable[bytes],
    sizes: Iterable[int],
    values: Iterable[Sequence[bytes]],
) -> None:
    """Stream a zip of ``name``.shp, .shx, .dbf, .prj and .cpg. Raises ValueError if too large for the format.

    The encoded ``records``, their ``sizes`` and their attribute ``values`` are each consumed once, in that order.
    """
    shp_bytes = HEADER_BYTES + 8 * layout.n_records + layout.record_bytes
    row_bytes = 1 + sum(layout.widths)
    dbf_header_bytes = 33 + 32 * len(layout.fields)
    if max(shp_bytes, dbf_header_bytes + row_bytes * layout.n_records) >= MEMBER_BYTES:
        raise ValueError(f"{name} has more data than a shapefile can hold")

    def pack_header(size: int) -> bytes:
        return struct.pack(">i20xi", FILE_CODE, size // 2) + struct.pack(
            "<ii4d32x", VERSION, POLYGON, *layout.extent
        )

    def generate_shx() -> Iterator[bytes]:
        yield pack_header(HEADER_BYTES + 8 * layout.n_records)
        offset = HEADER_BYTES
        for size in sizes:
            yield struct.pack(">ii", offset // 2, size // 2)
            offset += 8 + size

    def generate_dbf() -> Iterator[bytes]:
        yield struct.pack(
            "<4BIHH20x",
            DBASE_III,
            100,
            1,
            1,
            layout.n_records,
            dbf_header_bytes,
            row_bytes,
        )
        for field, width, is_numeric in zip(
            layout.fields, layout.widths, layout.are_numbers
        ):
            yield struct.pack(
                "<11sc4xH14x", field.encode(), b"N" if is_numeric else b"C", width
            )
        yield END_OF_FIELDS
        pad_funcs = [
            bytes.rjust if is_numeric else bytes.ljust
            for is_numeric in layout.are_numbers
        ]
        for row in values:
            yield LIVE + b"".join(
                pad(value, width)
                for pad, value, width in zip(pad_funcs, row, layout.widths)
            )
        yield END_OF_FILE

    shp_records = (
        struct.pack(">ii", record_no, len(record) // 2) + record
        for record_no, record in enumerate(records, 1)
    )
    members = {
        "shp": chain([pack_header(shp_bytes)], shp_records),
        "shx": generate_shx(),
        "dbf": generate_dbf(),
        "prj": [PROJECTION.encode()],
        "cpg": [b"UTF-8"],
    }
    with zipfile.ZipFile(output, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for extension, chunks in members.items():
            with archive.open(f"{name}.{extension}", "w") as member:
                member.writelines(chunks)


@column_function(SHAPE)
def decode(records):
    """Decode each .shp record into a shape, or null if it has no rings.

    Clockwise rings are shells. Any other ring becomes a hole in its smallest enclosing shell, or a
    shell itself if none encloses it.
    """
    points, ring_lengths, ring_row = _parse_rings(records.to_pylist())
    rings = arrow.build_rings(points, ring_lengths)
    ring_idx = np.arange(len(ring_row))
    edges, _, _ = arrow.read_shapes(
        arrow.build_shapes(rings, ring_idx, ring_row, len(records))
    )
    ring_shell = _find_enclosing_shells(
        edges.take(edges.start != edges.end), len(ring_row)
    )
    order = np.lexsort((ring_shell != ring_idx, ring_shell))
    is_shell = changes(ring_shell[order])
    shapes = arrow.build_shapes(
        rings.take(order),
        np.cumsum(is_shell) - 1,
        ring_row[order][is_shell],
        len(records),
    )
    return arrow.null_unless(presence_mask(ring_row, len(records)), shapes)


@column_function("binary")
def encode(shapes):
    """Encode each valid shape as a .shp record with clockwise shells and counterclockwise holes."""
    edges, ring_polygon, polygon_row = arrow.read_shapes(shapes)
    is_clockwise = area_deg2(edges._replace(owner=edges.tag), len(ring_polygon)) < 0
    (vertices, vertex_ring), ring_row, n_rows = (
        arrow.unnest(shapes.flatten().flatten()),
        polygon_row[ring_polygon],
        len(shapes),
    )
    ring_lengths = np.bincount(vertex_ring, minlength=len(ring_row))
    vertex_idx = np.arange(len(vertex_ring))
    ring_starts = np.cumsum(ring_lengths) - ring_lengths
    order = np.where(
        (is_clockwise == changes(ring_polygon))[vertex_ring],
        vertex_idx,
        (2 * ring_starts + ring_lengths - 1)[vertex_ring] - vertex_idx,
    )
    counts = np.column_stack(
        [
            np.bincount(ring_row, minlength=n_rows),
            np.bincount(ring_row[vertex_ring], minlength=n_rows),
        ]
    )
    records = pc.binary_join_element_wise(
        struct.pack("<i", POLYGON),
        arrow.rows_to_binary(bounds(edges, n_rows).T, "<f8"),
        arrow.rows_to_binary(counts, "<i4"),
        arrow.concat_binary_by_row(
            arrow.rows_to_binary(
                ring_starts - ring_starts[ring_row.searchsorted(ring_row)], "<i4"
            ),
            ring_row,
            n_rows,
        ),
        arrow.concat_binary_by_row(
            arrow.rows_to_binary(np.column_stack(vertices.flatten())[order], "<f8"),
            ring_row[vertex_ring],
            n_rows,
        ),
        b"",
    )
    return pc.if_else(
        presence_mask(ring_row, n_rows), records, struct.pack("<i", NULL_SHAPE)
    )


def _read_shp(stream: BinaryIO, size: int) -> Iterator[bytes]:
    file_code, n_words = struct.unpack(">i20xi72x", stream.read(HEADER_BYTES))
    _require(
        file_code == FILE_CODE and 2 * n_words == size,
        "the .shp header does not match the file",
    )
    remaining_bytes = size - HEADER_BYTES
    while remaining_bytes > 0:
        length = 2 * struct.unpack(">4xI", stream.read(8))[0]
        remaining_bytes -= 8 + length
        if remaining_bytes < 0:
            raise ValueError("the .shp is cut off")
        yield stream.read(length)


def _batch_records(
    records: Iterator[bytes], rows: Iterator[bytes]
) -> Iterator[list[tuple[int, bytes, bytes]]]:
    """Yield (record number, .shp record, .dbf row) tuples in batches of about ``BATCH_BYTES``."""
    batch, batch_bytes = [], 0
    for record_no, (record, row) in enumerate(zip_longest(records, rows), 1):
        if record is None or row is None:
            raise ValueError("the .shp and the .dbf differ in their numbers of records")
        batch.append((record_no, record, row))
        batch_bytes += len(record) + len(row)
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _batch_to_columns(
    batch: list[tuple[int, bytes, bytes]], field_slices: dict[str, slice], encoding: str
) -> dict[str, list]:
    points_and_lengths = _parse_rings([record for _, record, _ in batch])[:2]
    _require(
        arrow.are_valid_rings(*points_and_lengths),
        "a ring is too short, not closed or out of range",
    )
    active = [entry for entry in batch if not entry[2].startswith(DELETED)]
    return {
        "record_no": [record_no for record_no, _, _ in active],
        "record": [record for _, record, _ in active],
    } | {
        name: [
            row[span].rstrip(b" \0").decode(encoding) or None for _, _, row in active
        ]
        for name, span in field_slices.items()
    }


def _parse_rings(records: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse .shp records into a flat array of points, the length of each ring and each ring's record index."""
    data = b"".join(records) + bytes(arrow.POINT.itemsize)
    sizes = np.array([len(record) for record in records], int)
    offsets = np.cumsum(sizes) - sizes
    # Views with a one-byte stride, for reading a uint32 or a point at any byte offset.
    uint_view, point_view = (
        np.ndarray(sizes.sum(), dtype, data, strides=1)
        for dtype in ("<u4", arrow.POINT)
    )

    _require(sizes >= 4, "a .shp record is empty")
    _require(
        np.isin(uint_view[offsets], (NULL_SHAPE, POLYGON, POLYGON_Z, POLYGON_M)),
        "a .shp record is no polygon",
    )
    non_null_rows = np.flatnonzero(uint_view[offsets] != NULL_SHAPE)
    offsets, sizes = offsets[non_null_rows], sizes[non_null_rows]
    _require(sizes >= RING_STARTS_AT, "a .shp record is cut off")
    n_rings, n_points = (
        uint_view[offsets + field_offset].astype(int)
        for field_offset in (RING_COUNT_AT, POINT_COUNT_AT)
    )
    point_offsets = offsets + RING_STARTS_AT + 4 * n_rings
    _require(
        point_offsets + arrow.POINT.itemsize * n_points <= offsets + sizes,
        "a .shp record is cut off",
    )

    ring_record, ring_no = expand_counts(n_rings)
    ring_starts = uint_view[offsets[ring_record] + RING_STARTS_AT + 4 * ring_no].astype(
        int
    )
    ring_lengths = (
        np.where(
            ring_no == n_rings[ring_record] - 1,
            n_points[ring_record],
            np.roll(ring_starts, -1),
        )
        - ring_starts
    )
    _require(ring_lengths >= 0, "a .shp record has its rings out of order")
    _require(
        np.bincount(ring_record, ring_lengths, len(non_null_rows)) == n_points,
        "a .shp record has points outside its rings",
    )
    point_record, point_no = expand_counts(n_points)
    return (
        point_view[point_offsets[point_record] + arrow.POINT.itemsize * point_no],
        ring_lengths,
        non_null_rows[ring_record],
    )


def _find_enclosing_shells(edges: Edges, n_rings: int) -> np.ndarray:
    """Map each ring to its smallest enclosing clockwise ring, or to itself if it is clockwise or not enclosed."""
    signed_area = area_deg2(edges._replace(owner=edges.tag), n_rings)
    # An edge starts inside or on a shell if a probe point just left or right of its start is inside.
    hole_edges = edges.take(signed_area[edges.tag] >= 0)
    direction = (hole_edges.end - hole_edges.start) / np.abs(
        hole_edges.end - hole_edges.start
    )
    probes = hole_edges.start[:, None] + SNAP_TOLERANCE * direction[:, None] * np.array(
        [10 + 1j, 10 - 1j]
    )
    probe_idx, shell_idx = find_enclosing_rings(
        edges.take(signed_area[edges.tag] < 0),
        np.repeat(hole_edges.owner, 2),
        probes.ravel(),
    )
    edge_idx, shell_idx = np.unique([probe_idx // 2, shell_idx], axis=1)
    (ring_idx, shell_idx), n_edges_inside = np.unique(
        [hole_edges.tag[edge_idx], shell_idx], axis=1, return_counts=True
    )
    is_contained = n_edges_inside == np.bincount(hole_edges.tag)[ring_idx]
    ring_shell = np.arange(n_rings)
    for hole, candidate in sorted(
        zip(ring_idx[is_contained], shell_idx[is_contained]),
        key=lambda pair: signed_area[pair[1]],
    ):
        ring_shell[hole] = candidate
    return ring_shell


def _read_dbf(
    stream: BinaryIO, encoding: str
) -> tuple[dict[str, slice], Iterator[bytes]]:
    """Parse the .dbf header and return each field's byte slice within a row, and an iterator of raw rows."""
    n_records, header_bytes, record_bytes = struct.unpack_from(
        "<4xIHH", header := stream.read(32)
    )
    header += stream.read(max(0, header_bytes - 32))
    field_slices, row_width, offset = {}, 1, 32
    while header[offset : offset + 1] != END_OF_FIELDS and offset < header_bytes:
        name, field_type, length = struct.unpack_from("<11sc4xH", header, offset)
        # Only character fields use the second length byte; other types store their decimal count there.
        length = length if field_type == b"C" else length % 256
        field_slices[name.split(b"\0")[0].strip().decode(encoding).lower()] = slice(
            row_width, row_width + length
        )
        row_width, offset = row_width + length, offset + 32
    _require(
        offset < header_bytes == len(header) and row_width == record_bytes,
        "the .dbf header does not match its fields",
    )

    def read_row() -> bytes:
        if len(row := stream.read(row_width)) < row_width:
            raise ValueError("the .dbf is cut off")
        return row

    return field_slices, (read_row() for _ in range(n_records))


def _require(condition: np.ndarray | bool, fault: str) -> None:
    if not np.all(condition):
        raise ValueError(fault)
