"""Spatial overlays of alerts and a mask: intersecting pairs, clipped geometries and overlap areas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, inline

from landsieve.config import Rules, TuningSetting
from landsieve.functions import regions
from landsieve.functions.shapes import bounding_box
from landsieve.operators import copies, dissolve, grid, joins
from landsieve.operators.grid import Layer
from landsieve.operators.piles import aggregate_overlaps, find_touching_pairs
from landsieve.operators.skew import lookup_join
from landsieve.plans.alerts import marked_fragments
from landsieve.plans.mask import Mask, marked_grounds
from landsieve.runtime import (
    repartition_without_coalescing,
    materialize,
    materialize_all,
    repartition_small_scan,
    run_concurrently,
)


def measure_mask_coverage(
    alerts: DataFrame, mask: Mask, *key_columns: str
) -> DataFrame:
    """Return ``own_m2``, ``inside_m2`` and ``outside_m2`` for each alert, identified by ``key_columns``.

    Alerts with an empty geometry are omitted. Area covered by several mask polygons is counted once.
    """
    return joins.split_by_union(*mask.under(alerts, *key_columns))


def measure_overlap_depths(
    alerts: DataFrame, mask: Mask, tolerances: Sequence[float]
) -> DataFrame:
    """Return the largest tolerance at which each overlapping alert still overlaps the mask, or 0 if none.

    An alert overlaps at a tolerance if the mask extends that many degrees inward from its boundary.
    Each cell is joined only to the boundary segments within the largest tolerance of that cell.
    """
    level = TuningSetting.GRID_LEVEL.of(alerts.sparkSession)
    tile_keys = ["object_id", "tile_x", "tile_y"]
    clipped = joins.measure_against_union(
        *mask.under(alerts, "object_id"), regions.clip
    )
    inside = clipped.filter("inside_m2 > 0").selectExpr(
        "object_id", *grid.enclosing_tile(level), "clipped"
    )
    border_segments = regions.borders_by_tile(
        "ogr_geometry", level=level, margin=max(tolerances)
    )
    borders = repartition_small_scan(alerts).select(
        "object_id", inline(border_segments)
    )
    return (
        repartition_without_coalescing(inside, *tile_keys)
        .join(borders, tile_keys, "left")
        .select(
            "object_id",
            regions.depth_reached("clipped", "border", depths=tuple(tolerances)).alias(
                "depth"
            ),
        )
        .groupBy("object_id")
        .agg(expr("max(depth) AS depth"))
    )


def find_box_pairs(alerts: DataFrame, features: DataFrame) -> DataFrame:
    """Return the alert-feature pairs whose bounding boxes overlap or touch."""
    boxes = materialize_all(
        alerts.select("object_id", bounding_box("ogr_geometry").alias("box")),
        features.select("gid", bounding_box("geom").alias("box")),
    )
    return joins.join_fragment_pairs(
        *grid.align_boxes(*boxes, level=grid.level_for_boxes(*boxes))
    ).select("object_id", "gid")


def find_overlap_pairs(
    alerts: DataFrame, features: DataFrame, rules: Rules
) -> DataFrame:
    """Return overlapping pairs of alerts and mask-year features, with their intersection area."""
    alert_side, feature_side = copies.align(
        *_prepare_join_sides(alerts, features, rules)
    )
    pairs = joins.overlaps(
        alert_side.layer.select("object_id"), feature_side.layer.select("gid")
    )
    pairs = pairs.selectExpr("object_id", "gid", "shared_m2 / 1e4 AS overlap_ha")
    return feature_side.for_all_copies(alert_side.for_all_copies(pairs))


def touching_pairs(alerts: DataFrame, features: DataFrame, rules: Rules) -> DataFrame:
    """Return pairs of alerts and mask-year features that touch at an edge or point without overlapping."""
    alert_side, feature_side = copies.align(
        *_prepare_join_sides(alerts, features, rules), by=joins.align_for_contact
    )
    pairs = find_touching_pairs(
        alert_side.layer.select("object_id"), feature_side.layer.select("gid")
    )
    pairs = pairs.selectExpr(
        "object_id", "gid", "if(along_edge, 'edge', 'point') AS contact"
    )
    return feature_side.for_all_copies(alert_side.for_all_copies(pairs))


def rank_features_by_alert_count(
    alerts: DataFrame, features: DataFrame, rules: Rules, top_n: int
) -> DataFrame:
    """Return the ``top_n`` mask-year features by overlapping alert count, breaking ties by smallest id."""
    alert_side, feature_side = copies.align(
        *_prepare_join_sides(alerts, features, rules)
    )
    alert_layer = alert_side.layer.select("object_id", "n")
    feature_layer = feature_side.layer.select("gid")
    if feature_layer.piles:
        # Counting does not enumerate pairs, so rank first and measure areas only for the top features.
        top_features = (
            aggregate_overlaps(feature_layer, alert_layer, least="object_id")
            .orderBy(desc("n"), "gid")
            .limit(top_n)
        )
        feature_layer = Layer(
            lookup_join(
                feature_layer.rows, materialize(top_features), ["gid"], "left_semi"
            )
        )
    totals = (
        joins.overlaps(alert_layer, feature_layer)
        .groupBy("gid")
        .agg(expr("sum(n) AS n_alerts"), expr("sum(n * shared_m2) / 1e4 AS overlap_ha"))
    )
    ranked = feature_side.for_all_copies(totals).orderBy(desc("n_alerts"), "gid")
    return ranked.limit(top_n).selectExpr(
        "row_number() OVER (ORDER BY n_alerts DESC, gid) AS place",
        "gid",
        "n_alerts",
        "overlap_ha",
    )


def clip_to_mask(alerts: DataFrame, features: DataFrame, rules: Rules) -> DataFrame:
    """Return the alerts that overlap the mask, with their geometries clipped to it.

    Adds the clipped area as ``inside_ha``, the number of prepared polygons that the alert overlaps,
    and ``collected_ha``, the sum of its intersection areas with those polygons.
    """
    alert_layer, mask_layer = Mask.of_year(features, rules, "class_name").under(
        alerts, "object_id"
    )
    piece_overlaps = joins.overlaps(
        alert_layer, dissolve.pieces(mask_layer, ["class_name"]).select("piece")
    )
    overlap_totals = piece_overlaps.groupBy("object_id").agg(
        expr("count(*) AS n"), expr("sum(shared_m2) AS collected_m2")
    )
    parts = joins.measure_against_union(alert_layer, mask_layer, regions.clip).filter(
        "inside_m2 > 0"
    )
    shapes = dissolve.assemble_shapes(
        parts.selectExpr("object_id", "clipped AS outline"), ["object_id"]
    )
    return _replace_shapes(
        alerts,
        shapes.join(overlap_totals, "object_id", "left").selectExpr(
            "object_id",
            "shape",
            "coalesce(n, 0) AS n_mask_polygons",
            "greatest(collected_m2, area_m2) / 1e4 AS collected_ha",
            "area_m2 / 1e4 AS inside_ha",
        ),
    )


def outside(alerts: DataFrame, mask: Mask) -> DataFrame:
    """Return the alerts that overlap the mask, with the mask subtracted. Geometries may become empty."""
    parts = _compute_outside_parts(alerts, mask)
    shapes = dissolve.assemble_shapes(
        parts, ["object_id"], "sum(area_m2) AS own_m2", "bool_or(overlaps) AS overlaps"
    )
    return _replace_shapes(
        alerts,
        shapes.filter("overlaps").selectExpr(
            "object_id",
            "shape",
            "own_m2 / 1e4 AS own_ha",
            "area_m2 / 1e4 AS outside_ha",
        ),
    )


def outside_fractions(alerts: DataFrame, mask: Mask) -> DataFrame:
    """Summarize the connected parts outside the mask for each alert that it partially covers."""
    parts = materialize(_compute_outside_parts(alerts, mask))
    candidate_parts = parts.join(
        parts.filter("overlaps").select("object_id"), "object_id", "left_semi"
    )
    return (
        dissolve.pieces(Layer(candidate_parts), ["object_id"])
        .rows.groupBy("object_id", "piece")
        .agg(expr("sum(area_m2) AS area_m2"))
        .groupBy("object_id")
        .agg(
            expr("count(*) AS n_fractions"),
            expr("sum(area_m2) / 1e4 AS outside_ha"),
            expr("max(area_m2) / 1e4 AS largest_ha"),
        )
    )


def covered(alerts: DataFrame, features: DataFrame, rules: Rules) -> DataFrame:
    """Return alerts fully covered by the mask, with the number of prepared polygons that individually cover each."""
    alert_layer, mask_layer = Mask.of_year(features, rules, "class_name").under(
        alerts, "object_id"
    )
    mask_coverage = (
        joins.measure_against_union(alert_layer, mask_layer, regions.split_area)
        .groupBy("object_id")
        .agg(
            expr("count(*) AS n_fragments"),
            expr(f"sum({joins.OUTSIDE_M2}) AS outside_m2"),
        )
    )
    piece_cells = dissolve.union(dissolve.pieces(mask_layer, ["class_name"]), ["piece"])
    piece_coverage = (
        joins.join_fragment_pairs(alert_layer, piece_cells, regions.split_area)
        .filter("inside_m2 > 0 AND outside_m2 = 0")
        .groupBy("object_id", "piece")
        .agg(expr("count(*) AS n_fragments"))
    )
    return (
        mask_coverage.filter("outside_m2 = 0")
        .join(piece_coverage, ["object_id", "n_fragments"], "left")
        .groupBy("object_id")
        .agg(expr("count(piece) AS n_covering"))
        .selectExpr("*", "if(n_covering > 0, 'single', 'joint') AS cover")
    )


def estimate_outside_share(
    alerts: DataFrame, mask: Mask, max_error: float = 0.015
) -> DataFrame:
    """Estimate each non-empty alert's share outside the mask to within ``max_error``, without dissolving the mask."""
    layers = mask.under(alerts, "object_id")
    estimates = joins.measure_against_union(
        *layers, regions.estimate_inside, dissolve=False, error=max_error
    )
    share_expr = "round(1 - coalesce(try_divide(sum(area_m2 * inside_share), sum(area_m2)), 0), 4)"
    return estimates.groupBy("object_id").agg(
        expr(f"greatest(0D, least(1D, {share_expr})) AS outside_share")
    )


def _prepare_join_sides(
    alerts: DataFrame, features: DataFrame, rules: Rules
) -> list[DataFrame]:
    """Build the alert and mask-year feature fragments concurrently, as input to ``copies.align``."""
    tasks = partial(marked_fragments, alerts, "object_id"), partial(
        marked_grounds, features, rules
    )
    return run_concurrently(alerts.sparkSession, *tasks)


def _compute_outside_parts(alerts: DataFrame, mask: Mask) -> DataFrame:
    """Return fragments with their original area, an ``overlaps`` flag and their outline outside the mask.

    Most alerts fit in one cell. Those that do and do not overlap the mask are dropped before any shuffle by alert.
    """
    level = TuningSetting.GRID_LEVEL.of(alerts.sparkSession)
    same_cell_conditions = (
        f"floor(box.{axis}min * {2**level}) = floor(box.{axis}max * {2**level})"
        for axis in "xy"
    )
    alerts_with_bbox = alerts.withColumn("box", bounding_box("ogr_geometry"))
    layers = mask.under(
        alerts_with_bbox,
        "object_id",
        expr(" AND ".join(same_cell_conditions)).alias("in_one_cell"),
    )
    return (
        joins.measure_against_union(*layers, regions.clip, outside=True)
        .withColumn("overlaps", expr("inside_m2 > 0"))
        .filter(f"overlaps OR NOT in_one_cell OR cell_level > {level}")
        .selectExpr(
            "object_id",
            *grid.CELL,
            "area_m2",
            "overlaps",
            "if(overlaps, clipped, outline) AS outline",
        )
    )


def _replace_shapes(alerts: DataFrame, shapes: DataFrame) -> DataFrame:
    """Replace ``ogr_geometry`` with the matching shape and append the other columns of ``shapes``."""
    extra_columns = [
        name for name in shapes.columns if name not in ("object_id", "shape")
    ]
    joined = alerts.drop("ogr_geometry").join(
        shapes.withColumnRenamed("shape", "ogr_geometry"), "object_id"
    )
    return joined.select(*alerts.columns, *extra_columns)
