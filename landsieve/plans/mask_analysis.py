"""Compute mask areas by class, year, county and edition, and find connected components (complexes)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landsieve.config import Rules
from landsieve.functions import regions
from landsieve.functions.attributes import mask_year
from landsieve.functions.columns import fields
from landsieve.operators import dissolve, grid, joins
from landsieve.operators.graph import components
from landsieve.operators.grid import CELL, Layer
from landsieve.operators.skew import join_null_safe, lookup_join
from landsieve.plans.mask import TILE_LEVEL, Mask, grounds, explode_polygons
from landsieve.runtime import materialize


def dissolved_area(features: DataFrame, rules: Rules) -> DataFrame:
    """Compute the polygon count, summed area and union area per class, excluding slivers."""
    layer = _polygon_layer(features, rules)
    dissolved = dissolve.union_area(layer, ["class_name"]).selectExpr(
        "class_name", "union_m2 / 1e4 AS union_ha"
    )
    return join_null_safe(_polygon_totals(layer), dissolved, ["class_name"]).selectExpr(
        "class_name",
        "n_polygons",
        "summed_ha",
        "least(union_ha, summed_ha) AS dissolved_ha",
    )


def estimated_area(
    features: DataFrame, rules: Rules, error: float = 0.015
) -> DataFrame:
    """Count non-sliver polygons per class and estimate their union area within the relative ``error``."""
    layer = _polygon_layer(features, rules)
    cells = dissolve.collect_stacks(layer, ["class_name"]).withColumn(
        "m2", regions.estimate_union_m2("outlines", error=error)
    )
    # Sum as decimals so the result does not depend on row order.
    estimates = cells.groupBy("class_name").agg(
        expr("double(sum(CAST(m2 AS decimal(24, 4)))) / 1e4 AS dissolved_ha")
    )
    return join_null_safe(_polygon_totals(layer), estimates, ["class_name"]).drop(
        "summed_ha"
    )


def class_overlaps(mask: Mask) -> DataFrame:
    """Compute the overlap area of each pair of classes, which the prepared mask's polygons double-count."""
    (layer,) = grid.align(mask.fragments)
    classes = Layer(materialize(dissolve.union(layer, ["class_name"]).rows))
    return (
        joins.overlaps(
            classes.select("class_name AS class_a"),
            classes.select("class_name AS class_b"),
        )
        .filter("class_a < class_b OR (class_a IS NULL AND class_b IS NOT NULL)")
        .selectExpr("class_a", "class_b", "shared_m2 / 1e4 AS overlap_ha")
    )


def yearly_increment(features: DataFrame, rules: Rules) -> DataFrame:
    """Compute each year's mapped area, new area not covered by earlier years, and cumulative area."""
    dated_features = features.withColumn("mask_year", mask_year()).filter(
        "mask_year IS NOT NULL"
    )
    (layer,) = grid.align(grounds(dated_features, rules, "mask_year"))
    # Partitions of both windows stay small: they hold one row per year, and years have four digits.
    prior_outlines = expr(
        f"""collect_list(outline) OVER (
        PARTITION BY {', '.join(CELL)} ORDER BY mask_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    )
    return (
        dissolve.union(layer, ["mask_year"])
        .rows.withColumn("earlier", prior_outlines)
        .select(
            "mask_year",
            "area_m2",
            fields(regions.split_area("outline", "earlier", disjoint=False)),
        )
        .groupBy("mask_year")
        .agg(
            expr("sum(area_m2) / 1e4 AS mapped_ha"),
            expr(f"sum({joins.OUTSIDE_M2}) / 1e4 AS new_ha"),
        )
        .selectExpr("*", "sum(new_ha) OVER (ORDER BY mask_year) AS cumulative_ha")
    )


def area_by_county(mask: Mask, counties: DataFrame) -> DataFrame:
    """Compute each county's total area and the area covered by the mask."""
    (layer,) = grid.align(mask.fragments)
    overlaps = joins.apportion_to_zones(
        dissolve.union(layer).rows, counties.select("county_id", "geom"), "geom"
    )
    coverage = overlaps.groupBy("county_id").agg(
        expr("sum(shared_m2) / 1e4 AS mask_ha")
    )
    return (
        counties.select("county_id", "uf", regions.area_ha("geom").alias("county_ha"))
        .join(coverage, "county_id", "left")
        .withColumn("mask_ha", expr("least(coalesce(mask_ha, 0), county_ha)"))
    )


def edition_diff(old_mask: Mask, new_mask: Mask) -> DataFrame:
    """Compute the unchanged, lost and gained area per tile between two mask editions."""
    old_cells, new_cells = (
        dissolve.union(layer).rows.selectExpr(*CELL, f"outline AS {edition}")
        for layer, edition in zip(
            grid.align(old_mask.fragments, new_mask.fragments), ("old", "new")
        )
    )
    return (
        old_cells.join(new_cells, CELL, "full")
        .select(
            *map(expr, grid.enclosing_tile(TILE_LEVEL)),
            fields(regions.compare("old", "new")),
        )
        .groupBy("tile_x", "tile_y")
        .agg(
            expr("sum(both_m2) / 1e4 AS both_ha"),
            expr("sum(first_m2) / 1e4 AS lost_ha"),
            expr("sum(second_m2) / 1e4 AS gained_ha"),
        )
        .filter("both_ha + lost_ha + gained_ha > 0")
    )


def find_complexes(features: DataFrame, rules: Rules) -> DataFrame:
    """Label each feature that has non-sliver area with the minimum ID and feature count of its complex.

    A complex is a connected component of features that overlap or share an edge, directly or
    transitively. Connectivity is derived from the patches of the dissolved mask, which avoids a
    pairwise self-join of the features.
    """
    (layer,) = grid.align(grounds(features, rules, "gid"))
    patches, cross_cell_edges = dissolve.patches(layer)
    members = materialize(
        joins.join_fragment_pairs(layer, patches, regions.shared_area)
        .filter("shared_m2 > 0")
        .groupBy("gid")
        .agg(expr("min(node) AS node"), expr("collect_set(node) AS nodes"))
    )
    edges = cross_cell_edges.union(members.selectExpr("node", "explode(nodes)"))
    labelled = members.join(components(edges), "node", "left").selectExpr(
        "gid", "coalesce(component, node) AS complex"
    )
    complex_stats = labelled.groupBy("complex").agg(
        expr("min(gid) AS complex_id"), expr("count(*) AS n_features")
    )
    return lookup_join(labelled, complex_stats, ["complex"]).select(
        "gid", "complex_id", "n_features"
    )


def _polygon_layer(features: DataFrame, rules: Rules) -> Layer:
    (layer,) = grid.align(grounds(explode_polygons(features), rules, "class_name"))
    return layer


def _polygon_totals(layer: Layer) -> DataFrame:
    return layer.rows.groupBy("class_name").agg(
        expr("count_if(is_first) AS n_polygons"),
        expr("sum(area_m2) / 1e4 AS summed_ha"),
    )
