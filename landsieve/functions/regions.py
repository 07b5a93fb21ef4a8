"""Arrow column functions for the geometry that happens inside a task.

The *region* of a shape is the ground inside an odd number of its rings. Where ``sliver_m2`` is
given, the shape is read as a mask feature instead: that rule applies to each polygon alone, and
the region is the union of the polygons larger than ``sliver_m2``.

Callers pass columns or column names; the bodies receive them as Arrow arrays.
"""

from __future__ import annotations

from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from landsieve.functions.columns import ColumnFunction, column_function
from landsieve.functions.shapes import BOX, SHAPE
from landsieve.kernels import probes, rings
from landsieve.kernels.areas import area_deg2, area_m2, shared_m2, split_area_m2
from landsieve.kernels.arrow import (
    nest,
    read_outlines,
    struct,
    unnest,
    write_outlines,
    write_shapes,
    write_text,
)
from landsieve.kernels.edges import (
    SNAP_TOLERANCE,
    Edges,
    bounds,
    changes,
    expand_counts,
    find_intersecting_boxes,
    merge_edges,
    presence_mask,
    regroup,
    split,
    total,
)
from landsieve.kernels.overlay import (
    PILE_NEIGHBOURS,
    both,
    cut_to_cells,
    either,
    first_only,
    overlay,
    overlay_within,
    touches,
)
from landsieve.kernels.regions import (
    estimate_covered_m2,
    find_validity_errors,
    find_patch_members,
    from_shapes,
    from_stacks,
    label_overlap_components,
    build_patches,
    pair_with_covers,
)

FRAGMENT = f"box:{BOX},area_m2:double,vertices:bigint,outline:binary"
PLACED_FRAGMENT = f"{FRAGMENT},cell_x:int,cell_y:int,cell_level:int"
SEAM = "struct<vertical:boolean,line:double,begin:double,end:double>"


class ContactType(IntEnum):
    """How two regions meet, from weakest to strongest."""

    NONE = 0
    POINT = 1
    EDGE = 2
    OVERLAP = 3


def measure_per_cell(
    measure: ColumnFunction,
    subjects: str,
    stack: str,
    dissolve: bool = True,
    **options: object,
) -> Column:
    """Apply a measure of an outline and its covers to a list of outlines that lie under one stack."""
    function = ColumnFunction(f"array<{measure.returns}>", _measure_cell)
    return function(
        subjects, stack, measure=measure.kernel, dissolve=dissolve, **options
    )


@column_function("struct<area_m2:double,planar_deg2:double>")
def measure(shapes, sliver_m2=None):
    """The area of a shape's region on the ellipsoid and in the plane; 0 if it is null or empty."""
    region = from_shapes(shapes, sliver_m2)
    return struct(
        area_m2=area_m2(region, len(shapes)), planar_deg2=area_deg2(region, len(shapes))
    )


def area_ha(shape: Column | str, sliver_m2: float | None = None) -> Column:
    return measure(shape, sliver_m2=sliver_m2)["area_m2"] / 1e4


@column_function("string")
def wkt(shapes, single_as_polygon=False):
    """A shape in well-known text, with every digit that its coordinates need."""
    return write_text(shapes, single_as_polygon)


@column_function("struct<fault:string,repaired_m2:double>")
def inspect(shapes, sliver_m2=None):
    """Why a shape is no valid simple-feature multipolygon, and then the area of its region.

    The fault is null for a valid, empty or null shape.
    """
    fault = find_validity_errors(shapes)
    area = np.zeros(len(shapes))
    invalid = fault != rings.VALID
    area[invalid] = area_m2(
        from_shapes(shapes.filter(invalid), sliver_m2), invalid.sum()
    )
    return struct(fault=pa.array(rings.VALIDITY_ERRORS).take(fault), repaired_m2=area)


@column_function(SHAPE)
def repair(shapes):
    """A valid multipolygon of an invalid shape's region; null for a shape that needs no repair."""
    invalid = find_validity_errors(shapes) != rings.VALID
    repaired = write_shapes(from_shapes(shapes.filter(invalid)), invalid.sum())
    return repaired.take(pa.array(np.cumsum(invalid) - 1, mask=~invalid))


@column_function(SHAPE)
def valid_shape(shapes):
    """As ``made_valid``, for a shape that goes on to another column function: both then share one worker."""
    invalid = find_validity_errors(shapes) != rings.VALID
    n = len(shapes)
    repaired = write_shapes(from_shapes(shapes.filter(invalid)), invalid.sum()).cast(
        shapes.type
    )
    return pa.concat_arrays([shapes, repaired]).take(
        np.where(invalid, n + np.cumsum(invalid) - 1, np.arange(n))
    )


def make_valid(shape: Column | str) -> Column:
    """The shape itself if it is valid, else its repair."""
    return coalesce(repair(shape), shape)


@column_function(
    f"struct<signature:struct<high:bigint,low:bigint>,box:{BOX},area:double,perimeter:double>"
)
def describe(shapes):
    """A signature of a shape's region that ignores how it is written, and its size in degrees; 0 if empty."""
    region, n = from_shapes(shapes), len(shapes)
    high, low = probes.signature(region, n).view(np.int64).T
    area = area_deg2(region, n)
    perimeter = total(region.owner, np.abs(region.end - region.start), n)
    return struct(
        signature=struct(high=high, low=low),
        box=_bounding_box(region, n),
        area=area,
        perimeter=perimeter,
    )


@column_function("boolean")
def same_region(shapes, others):
    """Whether two shapes' regions differ by nothing thicker than the noise."""
    differences = overlay(from_shapes(shapes), from_shapes(others)).boundary(
        np.not_equal
    )
    return pa.array(~presence_mask(differences.owner, len(shapes)))


@column_function(f"array<struct<is_first:boolean,{PLACED_FRAGMENT}>>")
def cut_shape(shapes, level, sliver_m2=None, vast_level=None):
    """The parts of a shape's region in the cells of a grid, or of ``vast_level`` if it is wider than those."""
    region = from_shapes(shapes, sliver_m2)
    levels = np.full(len(shapes), level)
    if vast_level is not None:
        box = bounds(region, len(shapes))
        levels[(box[2:] - box[:2]).max(axis=0) > 0.5**vast_level] = vast_level
    parts, row = _cut(region, levels)
    return nest(struct(is_first=changes(row), **parts), row, len(shapes))


@column_function(f"array<struct<{PLACED_FRAGMENT}>>")
def cut_outline(outlines, levels):
    """The parts of an outline in the cells of a finer grid."""
    parts, row = _cut(read_outlines(outlines), levels.to_numpy())
    return nest(struct(**parts), row, len(outlines))


@column_function("boolean")
def fills_cell(outlines, levels):
    """Whether a fragment is the whole of its cell."""
    return pa.array(
        area_deg2(read_outlines(outlines), len(outlines)) >= 0.25 ** levels.to_numpy()
    )


@column_function("struct<shared_m2:double>")
def shared_area(outlines, others):
    """The area in both of two outlines. It is exactly 0 unless they overlap by more than the noise."""
    return struct(
        shared_m2=shared_m2(
            read_outlines(outlines), read_outlines(others), len(outlines)
        )
    )


@column_function("struct<inside_m2:double,outside_m2:double>")
def split_area(outlines, covers, disjoint=True):
    """The area of an outline inside and outside another, or a list of others.

    Either is exactly 0 where nothing thicker than the noise lies on that side.
    """
    cover = read_outlines(covers) if disjoint else from_stacks(covers)
    inside, outside = split_area_m2(read_outlines(outlines), cover, len(outlines))
    return struct(inside_m2=inside, outside_m2=outside)


@column_function("struct<both_m2:double,first_m2:double,second_m2:double>")
def compare(outlines, others):
    """The area in both of two outlines, in the first only and in the second only."""
    a = read_outlines(outlines)
    b = read_outlines(others)
    n = len(outlines)
    (shared, first), (_, second) = split_area_m2(a, b, n), split_area_m2(b, a, n)
    return struct(both_m2=shared, first_m2=first, second_m2=second)


@column_function("struct<inside_m2:double,clipped:binary>")
def clip(outlines, covers, outside=False):
    """The area of an outline inside its disjoint covers, and the outline of its part inside or outside."""
    subject = read_outlines(outlines)
    cover = read_outlines(covers)
    n = len(outlines)
    areas = split_area_m2(subject, cover, n)
    wanted, unwanted = (areas[::-1] if outside else areas) > 0
    parted = overlay_within(
        subject.of(wanted & unwanted), cover.of(wanted & unwanted), n
    )
    clipped = merge_edges(
        subject.of(wanted & ~unwanted), parted.boundary(first_only if outside else both)
    )
    return struct(inside_m2=areas[0], clipped=write_outlines(clipped, n))


@column_function("struct<contact:int>")
def contact(outlines, others):
    """The strongest ``Contact`` between two outlines."""
    a = read_outlines(outlines)
    b = read_outlines(others)
    n = len(outlines)
    overlap = shared_m2(a, b, n) > 0
    stretch, point = touches(a.of(~overlap), b.of(~overlap), n)
    strongest = np.select(
        [overlap, stretch, point],
        [ContactType.OVERLAP, ContactType.EDGE, ContactType.POINT],
        ContactType.NONE,
    )
    return struct(contact=strongest.astype(np.int32))


@column_function("array<bigint>")
def leaders(ids, stacks):
    """For each outline of a list, the id of the first that a chain of overlaps ties it to."""
    members, row = unnest(stacks)
    return nest(
        ids.flatten().take(label_overlap_components(members, row)), row, len(stacks)
    )


@column_function(f"struct<{FRAGMENT}>")
def union(stacks):
    """The union of a list of outlines."""
    return struct(**_fragment_fields(from_stacks(stacks), len(stacks)))


@column_function(f"array<struct<{FRAGMENT},seams:array<{SEAM}>>>")
def patches(stacks, levels):
    """The connected parts of the union of one cell's outlines.

    The seams of a part are its edges on the border of the cell, where it may go on next door.
    """
    parts, row = _patch_fields(stacks, levels)
    return nest(struct(**parts), row, len(stacks))


@column_function(f"array<struct<{FRAGMENT},seams:array<{SEAM}>,members:array<bigint>>>")
def traced_patches(stacks, levels):
    """As ``patches``, each with the positions of the outlines that went into it."""
    parts, row = _patch_fields(stacks, levels)
    return nest(
        struct(**parts, members=find_patch_members(parts["outline"], row, stacks)),
        row,
        len(stacks),
    )


@column_function("struct<rim:binary,seams:array<binary>>")
def open_seams(outlines, levels):
    """A fragment's outline without the edges on its cell's border, and each of those as a path of its own."""
    edges, n = read_outlines(outlines), len(outlines)
    _, on_border = _find_seams(edges, (0.5 ** levels.to_numpy())[edges.owner])
    seams = edges.take(on_border)
    paths = write_outlines(seams._replace(owner=np.arange(seams.size)), seams.size)
    return struct(
        rim=write_outlines(edges.take(~on_border), n), seams=nest(paths, seams.owner, n)
    )


@column_function(f"struct<shape:{SHAPE},area_m2:double>")
def enclosed_shape(paths):
    """The ground to the left of a list of paths that close up, as one valid multipolygon with its area."""
    region = overlay(read_outlines(paths)).boundary(either)
    return struct(
        shape=write_shapes(region, len(paths)), area_m2=area_m2(region, len(paths))
    )


@column_function(f"struct<shape:{SHAPE},area_m2:double>")
def to_shape(stacks):
    """The union of a list of outlines as one valid multipolygon, with its area."""
    region = from_stacks(stacks, tidy=True)
    return struct(
        shape=write_shapes(region, len(stacks)), area_m2=area_m2(region, len(stacks))
    )


@column_function("struct<inside_share:double>")
def estimate_inside(outlines, stacks, error):
    """The share of an outline that lies under any of its covers, off by at most ``error``.

    It is at least the largest share under one cover, and at most the sum of those shares. Only
    where these are too far apart are the covers dissolved.
    """
    (covers, row), n = unnest(stacks), len(outlines)
    own = area_m2(read_outlines(outlines), n)
    inside, doubt = estimate_covered_m2(outlines, covers, row, np.arange(len(row)), own)
    unsure = ~(doubt <= error * own)
    inside[unsure] = shared_m2(
        read_outlines(outlines.filter(unsure)),
        from_stacks(stacks.filter(unsure)),
        unsure.sum(),
    )
    return struct(inside_share=np.divide(inside, own, out=np.zeros(n), where=own > 0))


@column_function("double")
def estimate_union_m2(stacks, error):
    """The area of the union of some outlines, off by at most the share ``error`` of it.

    Each outline adds what the earlier ones do not cover. Only a list for which that stays in too
    much doubt, or whose outlines form too many pairs, is dissolved.
    """
    (members, row), n = unnest(stacks), len(stacks)
    edges = read_outlines(members)
    own, (earlier, later) = area_m2(edges, len(row)), np.sort(
        find_intersecting_boxes(row, bounds(edges, len(row)), 0.0), axis=0
    )
    piled = np.bincount(row[later], minlength=n) > PILE_NEIGHBOURS * np.bincount(
        row, minlength=n
    )
    few = ~piled[row[later]]
    covered, doubt = estimate_covered_m2(
        members, members, later[few], earlier[few], own
    )
    area = total(row, own - covered, n)
    doubt = total(row, doubt, n)
    unsure = piled | ~(doubt <= error * (area - doubt))
    area[unsure] = area_m2(from_stacks(stacks.filter(unsure)), unsure.sum())
    return pa.array(area)


@column_function("array<struct<tile_x:int,tile_y:int,border:binary>>")
def borders_by_tile(shapes, level, margin):
    """For each tile of a grid, the stretches of a region's boundary that come within ``margin`` degrees of it."""
    edges = from_shapes(shapes)
    steps = np.ceil(np.abs(edges.end - edges.start) * 2**level).astype(int).clip(1)
    edge, step = expand_counts(steps - 1, 1)
    edges = split(
        edges,
        edge,
        edges.start[edge] + (edges.end - edges.start)[edge] * step / steps[edge],
    )
    west, south, east, north = (
        np.floor((edges.boxes().T + margin * np.array([-1, -1, 1, 1])) * 2**level)
        .astype(int)
        .T
    )
    edge, x = expand_counts(east - west + 1, west)
    column, y = expand_counts((north - south + 1)[edge], south[edge])
    (row, x, y), tile = np.unique(
        [edges.owner[edge[column]], x[column], y], axis=1, return_inverse=True
    )
    borders = write_outlines(regroup(edges.take(edge[column]), tile), len(row))
    return nest(
        struct(tile_x=x.astype(np.int32), tile_y=y.astype(np.int32), border=borders),
        row,
        len(shapes),
    )


@column_function("double")
def depth_reached(outlines, borders, depths):
    """The largest of ``depths`` (degrees) by which some point of an outline clears some border paths, or 0."""
    ground = read_outlines(outlines)
    border = read_outlines(borders)
    return pa.array(
        probes.max_penetration_depth(ground, border, len(borders), np.sort(depths))
    )


def _measure_cell(subjects, stacks, measure, dissolve, **options):
    measured = [
        measure(outlines, covers, **options)
        for outlines, covers in pair_with_covers(subjects, stacks, dissolve)
    ]
    return nest(pa.concat_arrays(measured), unnest(subjects)[1], len(subjects))


def _cut(region: Edges, levels: np.ndarray) -> tuple[dict, np.ndarray]:
    """The fields of the fragments of some regions, their cells included, and the row of each."""
    edges, row = cut_to_cells(region, 0.5**levels)
    parts = _fragment_fields(edges, len(row))
    x, y = (
        np.floor(parts["box"].field(side).to_numpy() * 2.0 ** levels[row])
        for side in ("xmin", "ymin")
    )
    cell_x, cell_y, cell_level = np.array([x, y, levels[row]], np.int32)
    return dict(parts, cell_x=cell_x, cell_y=cell_y, cell_level=cell_level), row


def _patch_fields(stacks: pa.Array, levels: pa.Array) -> tuple[dict, np.ndarray]:
    """The fields of the patches of some cells, their seams included, and the row of each."""
    edges, row = build_patches(stacks)
    seams, on_border = _find_seams(edges, (0.5 ** levels.to_numpy())[row][edges.owner])
    return (
        dict(
            _fragment_fields(edges, len(row)),
            seams=nest(seams, edges.owner[on_border], len(row)),
        ),
        row,
    )


def _bounding_box(edges: Edges, n: int) -> pa.Array:
    xmin, ymin, xmax, ymax = bounds(edges, n)
    return struct(xmin=xmin, ymin=ymin, xmax=xmax, ymax=ymax)


def _fragment_fields(edges: Edges, n: int) -> dict:
    return {
        "box": _bounding_box(edges, n),
        "area_m2": area_m2(edges, n),
        "vertices": np.bincount(edges.owner, minlength=n),
        "outline": write_outlines(edges, n),
    }


def _find_seams(edges: Edges, side: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The edges that run along a line of the grid, and a mask that selects them."""
    start, end = (
        np.array([point.real, point.imag]) for point in (edges.start, edges.end)
    )
    line = np.rint(start / side) * side
    on_line = (np.abs(start - line) <= SNAP_TOLERANCE) & (
        np.abs(end - line) <= SNAP_TOLERANCE
    )
    on_border = on_line.any(axis=0)
    at = np.flatnonzero(on_border)
    vertical = on_line[0, at]
    along = vertical.astype(int)
    return (
        struct(
            vertical=vertical,
            line=line[1 - along, at],
            begin=start[along, at],
            end=end[along, at],
        ),
        on_border,
    )
