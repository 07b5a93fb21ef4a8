"""Spatial joins, implemented as equi-joins on grid cells with a bounding box filter.

A *measure* is a column function of two outline columns, such as ``regions.split_area``. It runs
once per pair of fragments whose bounding boxes intersect, and its fields become output columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landsieve.config import TuningSetting
from landsieve.functions import regions
from landsieve.functions.columns import ColumnFunction, fields
from landsieve.kernels.edges import SNAP_TOLERANCE
from landsieve.operators.dissolve import (
    assign_piece_ids,
    patches_with_members,
    dissolve_piles,
)
from landsieve.operators.grid import (
    CELL,
    Layer,
    align_boxes,
    cell_of,
    cut_to_grid,
    enclosing_tile,
)
from landsieve.operators.skew import BLOCK, assign_salt_blocks, lookup_join
from landsieve.runtime import group_for_kernel, materialize

BOXES_INTERSECT = """box_a.xmin <= box_b.xmax AND box_b.xmin <= box_a.xmax
            AND box_a.ymin <= box_b.ymax AND box_b.ymin <= box_a.ymax"""

# Replicated boxes can match in many cells. Deduplicate by keeping the cell with their intersection's lower-left corner.
IN_CORNER_CELL = " AND ".join(
    f"cell_{axis} = {cell_of(f'greatest(box_a.{axis}min, box_b.{axis}min)')}"
    for axis in "xy"
)

# If a fragment does not overlap the cover, its outside area is exactly its own area.
OUTSIDE_M2 = "if(inside_m2 > 0, outside_m2, area_m2)"


def join_fragment_pairs(
    left: Layer,
    right: Layer,
    measure: ColumnFunction | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join fragments whose bounding boxes intersect, returning the cell, both sides' attributes and the measure.

    Attribute filters are applied before the measure. Cells with piles are joined in blocks of bounded
    size. ``on`` lists additional join keys, which must then also be part of the piles' keys.
    """
    left_df = _prepare_join_side(left, "a")
    right_df = _prepare_join_side(right, "b")
    join_keys = [*CELL, *on]
    if left.piles or right.piles:
        join_keys = [*join_keys, *BLOCK]
        salt_by = ([*left.attributes, "box_a"], [*right.attributes, "box_b"])
        left_df, right_df = assign_salt_blocks(
            (left_df, right_df), (left.piles, right.piles), salt_by
        )
    pairs = left_df.join(right_df, join_keys).filter(
        f"{BOXES_INTERSECT} AND {IN_CORNER_CELL}"
        if left.replicated
        else BOXES_INTERSECT
    )
    measure_cols = [fields(measure("outline_a", "outline_b"))] if measure else []
    return pairs.select(
        *CELL, *dict.fromkeys(left.attributes + right.attributes), *measure_cols
    )


def overlaps(left: Layer, right: Layer, on: Sequence[str] = ()) -> DataFrame:
    """Return the intersection area ``shared_m2`` for each combination of attributes whose regions overlap."""
    return (
        join_fragment_pairs(left, right, regions.shared_area, on)
        .filter("shared_m2 > 0")
        .groupBy(*dict.fromkeys(left.attributes + right.attributes))
        .agg(expr("sum(shared_m2) AS shared_m2"))
    )


def pieces_with_sources(
    layer: Layer, group_cols: Sequence[str] = ()
) -> tuple[Layer, DataFrame]:
    """Dissolve each group, returning its pieces and the distinct non-grouping source attributes of each ``piece``.

    Source attributes are carried through the dissolve. Only piles, which span multiple tasks, are joined back to their pieces.
    """
    source_expr = f"struct({', '.join(name for name in layer.attributes if name not in group_cols)}) AS source"
    pieces_with_members = assign_piece_ids(
        *patches_with_members(layer.select(*group_cols, source_expr), group_cols)
    ).rows
    pieces = Layer(pieces_with_members.drop("members"))
    sources = pieces_with_members.selectExpr(
        "piece", "explode(members) AS source"
    ).filter("source IS NOT NULL")
    if layer.piles:
        pile_layer = Layer(layer.piles.only(layer.rows), layer.piles).select(
            source_expr, *(f"{key} AS own_{key}" for key in group_cols)
        )
        same_group = (
            " AND ".join(f"{key} <=> own_{key}" for key in group_cols) or "true"
        )
        sources = sources.union(
            overlaps(pile_layer, pieces).filter(same_group).select("piece", "source")
        )
    return pieces, sources.distinct().select("piece", "source.*")


def align_for_contact(*fragments: DataFrame) -> list[Layer]:
    """Build layers in which fragments also match those they only touch across a cell boundary."""
    return align_boxes(*fragments, margin=SNAP_TOLERANCE)


def find_contacts(left: Layer, right: Layer) -> DataFrame:
    """Return the strongest ``contact`` type for each combination of attributes whose regions intersect."""
    return (
        join_fragment_pairs(left, right, regions.contact)
        .filter(f"contact > {regions.ContactType.NONE}")
        .groupBy(*left.attributes, *right.attributes)
        .agg(expr("max(contact) AS contact"))
    )


def measure_against_union(
    subject: Layer,
    cover: Layer,
    measure: ColumnFunction,
    on: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Measure each ``subject`` fragment against the union of the ``cover`` fragments with the same ``on`` keys.

    The layers are cogrouped by cell. The cover is dissolved once per cell, and only near a subject
    fragment, so no pairs are generated however many features overlap. Piles in the subject are
    salted, and the cell's cover is replicated to each salt.
    """
    group_keys = [*CELL, *on]
    subject_df = subject.rows
    cover_df = dissolve_piles(cover, on)
    payload_cols = [
        name for name in [*subject.attributes, "area_m2", "outline"] if name not in on
    ]
    if subject.piles:
        subject_df = subject.piles.scatter(subject_df, subject.attributes)
        cover_df = subject.piles.replicate(cover_df)
        group_keys.append("salt")
    combined = subject_df.selectExpr(
        *group_keys, f"struct({', '.join(payload_cols)}) AS own", "NULL AS cover"
    ).union(cover_df.selectExpr(*group_keys, "NULL", "outline"))
    return (
        group_for_kernel(combined, *group_keys)
        .agg(
            expr("collect_list(own) AS own"),
            expr("sort_array(collect_set(cover)) AS covers"),
        )
        .select(
            *group_keys,
            "own",
            regions.measure_per_cell(measure, "own.outline", "covers", **options).alias(
                "measured"
            ),
        )
        .selectExpr(*CELL, *on, "inline(arrays_zip(own, measured))")
        .selectExpr(*CELL, *on, "own.*", "measured.*")
    )


def split_by_union(subject: Layer, cover: Layer, on: Sequence[str] = ()) -> DataFrame:
    """Sum the subject's ``own_m2`` and its ``inside_m2`` and ``outside_m2`` relative to the cover, grouped by its attributes."""
    return (
        measure_against_union(subject, cover, regions.split_area, on)
        .groupBy(*subject.attributes)
        .agg(
            expr("sum(area_m2) AS own_m2"),
            expr("sum(least(inside_m2, area_m2)) AS inside_m2"),
            expr(f"sum({OUTSIDE_M2}) AS outside_m2"),
        )
    )


def apportion_to_zones(
    fragments: DataFrame, zones: DataFrame, shape_col: str
) -> DataFrame:
    """Apportion fragments to large zones, returning both sides' columns and the ``shared_m2`` of each pair.

    Zones are cut on a coarse grid, where most tiles are fully covered. A fragment in such a tile is
    assigned to the zone whole, so only fragments near a zone boundary need an overlay.
    """
    level = TuningSetting.ZONE_LEVEL.of(fragments.sparkSession)
    zone_cols = [name for name in zones.columns if name != shape_col]
    tiles = cut_to_grid(zones, shape_col, level=level).select(
        *zone_cols,
        *map(expr, [*enclosing_tile(level), "box AS box_b", "outline AS zone"]),
        regions.fills_cell("outline", "cell_level").alias("filled"),
    )
    tiled_fragments = fragments.selectExpr(
        "*", *enclosing_tile(level)
    ).withColumnRenamed("box", "box_a")
    pairs = lookup_join(
        tiled_fragments, materialize(tiles), ["tile_x", "tile_y"], "inner"
    ).filter(BOXES_INTERSECT)
    overlap_area = regions.shared_area(
        expr("if(filled, NULL, outline)"), expr("if(filled, NULL, zone)")
    )
    return (
        pairs.select("*", fields(overlap_area))
        .withColumn("shared_m2", expr("if(filled, area_m2, shared_m2)"))
        .filter("shared_m2 > 0")
    )


def _prepare_join_side(layer: Layer, suffix: str) -> DataFrame:
    geometry_exprs = (
        f"{column} AS {column}_{suffix}"
        for column in ("box", "outline")
        if column in layer.rows.columns
    )
    return layer.rows.selectExpr(*CELL, *layer.attributes, *geometry_exprs)
