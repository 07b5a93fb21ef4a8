"""Union regions per grid cell, find the connected components of the result, and rebuild polygons."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, inline, transform

from landsieve.config import TuningSetting
from landsieve.functions import regions
from landsieve.functions.columns import fields
from landsieve.kernels.arrow import POINT
from landsieve.kernels.edges import SNAP_TOLERANCE
from landsieve.operators.graph import components
from landsieve.operators.grid import CELL, FINEST_LEVEL, Layer
from landsieve.operators.skew import join_null_safe
from landsieve.runtime import (
    group_for_kernel,
    repartition_without_coalescing,
    materialize,
    stored_bytes,
)

# Fan-in of the tree reduction that merges a hot cell's partial unions.
UNIONS_PER_MERGE = 16

# Maximum size of a Spark or Arrow row, and the size of one vertex in Spark, in bytes.
ROW_BYTES, BYTES_PER_VERTEX = 2**31, 32

# Deduplicate outlines and sort them so results are bit-for-bit reproducible.
DISTINCT_OUTLINES = "sort_array(collect_set(outline)) AS outlines"


def dissolve_piles(
    layer: Layer, by: Sequence[str] = (), passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Reduce each group and cell to a bounded number of outlines covering the same area.

    Hot cells (``layer.piles``) are never collected in full: they are salted, unioned per salt, and
    tree-reduced until only a few partial unions remain. ``passthrough_cols`` are null for those rows.
    """
    keys = [*CELL, *by]
    rows = layer.rows.select(*keys, *passthrough_cols, "outline")
    if not layer.piles:
        return rows
    rows = layer.piles.scatter(rows, ["outline"])
    partial_unions = _union_by_salt(rows.filter("is_hot"), keys)
    n_salts = layer.piles.most
    while n_salts > UNIONS_PER_MERGE:
        partial_unions = _union_by_salt(
            partial_unions.withColumn("salt", expr(f"salt div {UNIONS_PER_MERGE}")),
            keys,
        )
        n_salts = math.ceil(n_salts / UNIONS_PER_MERGE)
    return (
        rows.filter("NOT is_hot")
        .drop("is_hot")
        .unionByName(partial_unions, allowMissingColumns=True)
        .drop("salt")
    )


def collect_stacks(layer: Layer, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and cell, with a bounded list of ``outlines`` covering its area."""
    return group_for_kernel(dissolve_piles(layer, by), *CELL, *by).agg(
        expr(DISTINCT_OUTLINES)
    )


def union(layer: Layer, by: Sequence[str] = ()) -> Layer:
    """Union geometries into one fragment per group and cell."""
    return Layer(
        collect_stacks(layer, by).select(*by, *CELL, fields(regions.union("outlines")))
    )


def union_area(layer: Layer, by: Sequence[str]) -> DataFrame:
    """Compute each group's area as ``union_m2``, counting overlaps once."""
    return union(layer, by).rows.groupBy(*by).agg(expr("sum(area_m2) AS union_m2"))


def patches(layer: Layer, by: Sequence[str] = ()) -> tuple[Layer, DataFrame]:
    """Return patches (connected parts of a group's union within a cell) with ``node`` ids, and their links.

    Patches are linked if they share a segment of a cell boundary. Touching at a point does not count.
    """
    return _build_layer_and_links(
        collect_stacks(layer, by).select(
            *by, *CELL, inline(regions.patches("outlines", "cell_level"))
        ),
        by,
    )


def patches_with_members(
    layer: Layer, by: Sequence[str] = ()
) -> tuple[Layer, DataFrame]:
    """Like ``patches``, but add ``members``: the ``source`` of each fragment in the patch (null in hot cells)."""
    grouped = group_for_kernel(dissolve_piles(layer, by, ["source"]), *CELL, *by).agg(
        expr("sort_array(collect_set(struct(outline, source))) AS stack")
    )
    patches_df = grouped.select(
        *by,
        *CELL,
        col("stack.source"),
        regions.traced_patches("stack.outline", "cell_level").alias("patches"),
    )

    def with_sources(patch: Column) -> Column:
        return patch.withField(
            "members",
            transform(patch["members"], lambda position: col("source")[position]),
        )

    return _build_layer_and_links(
        patches_df.select(*by, *CELL, inline(transform("patches", with_sources))), by
    )


def pieces(layer: Layer, by: Sequence[str] = ()) -> Layer:
    """Return each group's union as disjoint patches, with their connected component id as ``piece``."""
    return assign_piece_ids(*patches(layer, by))


def assign_piece_ids(parts: Layer, links: DataFrame) -> Layer:
    """Assign each patch a ``piece`` id from the connected components of ``links``."""
    labeled = parts.rows.join(components(links), "node", "left").withColumn(
        "piece", coalesce("component", "node")
    )
    return Layer(labeled.drop("node", "component"))


def piece_polygons(parts: Layer) -> DataFrame:
    """Return one row per piece with the layer's attributes, a valid polygon as ``shape``, and ``area_m2``.

    Interior cell edges cancel out first, so only the piece's boundary is collected. Raises
    ValueError if that boundary exceeds the row size limit.
    """
    by = parts.attributes
    paths = boundary_paths(parts)
    # Each vertex takes at least one byte, so the stored size is an upper bound on the vertex count.
    if stored_bytes(parts.rows) > ROW_BYTES / BYTES_PER_VERTEX:
        paths = materialize(paths)
        vertex_counts = paths.groupBy("piece").agg(
            expr(f"sum(length(outline)) DIV {POINT.itemsize} AS vertices")
        )
        if oversized := vertex_counts.filter(
            f"vertices * {BYTES_PER_VERTEX} > {ROW_BYTES}"
        ).first():
            raise ValueError(
                f"piece {oversized.piece} has about {oversized.vertices} vertices, which no row can hold"
            )
    grouped = group_for_kernel(paths, *by).agg(expr(DISTINCT_OUTLINES))
    return grouped.select(*by, fields(regions.enclosed_shape("outlines")))


def boundary_paths(parts: Layer) -> DataFrame:
    """Return the boundary paths (``outline``) of each group of disjoint fragments. Opposing seam edges cancel out."""
    by, point_size = parts.attributes, POINT.itemsize
    split_outlines = parts.rows.select(
        *by, fields(regions.open_seams("outline", "cell_level"))
    )

    def reverse_edge(edge: str) -> str:
        return f"concat(substr({edge}, {point_size + 1}, {point_size}), substr({edge}, 1, {point_size}), substr({edge}, {2 * point_size + 1}))"

    unmatched_seams = (
        split_outlines.select(*by, explode("seams").alias("seam"))
        .groupBy(*by, expr(f"least(seam, {reverse_edge('seam')}) AS edge"))
        .agg(expr(f"sum(if(seam < {reverse_edge('seam')}, 1, -1)) AS direction"))
        .filter("direction != 0")
        .selectExpr(*by, f"if(direction > 0, edge, {reverse_edge('edge')}) AS outline")
    )
    return unmatched_seams.union(
        split_outlines.filter("length(rim) > 0").select(*by, "rim")
    )


def assemble_shapes(
    fragments: DataFrame, by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Merge each group's disjoint fragments into one valid ``shape`` with its ``area_m2``."""
    grouped = group_for_kernel(fragments, *by).agg(
        *map(expr, [DISTINCT_OUTLINES, *aggregates])
    )
    return grouped.select("*", fields(regions.to_shape("outlines"))).drop("outlines")


def overlap_links(layer: Layer) -> DataFrame:
    """Return about one ``node`` link per fragment, with the same connectivity as the full overlap graph.

    Within a cell, each fragment is linked to the representative of its connected component. Hot cells
    are processed per salt, and each component is unioned into a single fragment for the next round.
    """
    salted = layer.piles.scatter(layer.rows, ["node"])
    n_salts = layer.piles.most
    group_keys, links_by_round = [*CELL, "is_hot"], []
    while True:
        grouped = group_for_kernel(salted, *group_keys, "salt").agg(
            expr("sort_array(collect_list(struct(node, outline))) AS member")
        )
        links = (
            grouped.withColumn(
                "leader", regions.leaders("member.node", "member.outline")
            )
            .selectExpr(*group_keys, "salt", "inline(arrays_zip(member, leader))")
            .selectExpr(
                *group_keys, "salt", "member.node AS a", "leader AS b", "member.outline"
            )
        )
        if n_salts == 1:
            return reduce(DataFrame.union, [*links_by_round, links]).select("a", "b")
        links_by_round.append(
            materialize(links.withColumn("outline", expr("if(is_hot, outline, NULL)")))
        )
        component_unions = _union_by_salt(
            links_by_round[-1].filter("is_hot").withColumnRenamed("b", "node"),
            [*group_keys, "node"],
        )
        salted = component_unions.withColumn(
            "salt", expr(f"salt div {UNIONS_PER_MERGE}")
        )
        n_salts = math.ceil(n_salts / UNIONS_PER_MERGE)


def _union_by_salt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union outlines per key and salt. Duplicates can skew a salt bucket, so they are dropped before the shuffle."""
    grouped = repartition_without_coalescing(
        rows.groupBy(*keys, "salt").agg(expr(DISTINCT_OUTLINES)), "salt", *keys
    )
    return grouped.select(
        *keys, "salt", regions.union("outlines")["outline"].alias("outline")
    )


def _build_layer_and_links(
    patches_df: DataFrame, by: Sequence[str]
) -> tuple[Layer, DataFrame]:
    patches_df = materialize(
        patches_df.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    return Layer(patches_df.drop("seams")), _seam_links(patches_df, by)


def _seam_links(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return pairs of adjacent patches whose edges overlap in opposite directions along a cell boundary.

    The join key buckets each grid line into segments as long as the largest cell it can border. This
    avoids a cross join of all seams on the lines inside a finely subdivided cell.
    """
    scale = 2**FINEST_LEVEL
    line_bits = f"(bigint(line * {scale}) | {scale >> TuningSetting.GRID_LEVEL.of(parts.sparkSession)})"
    seams = parts.selectExpr(*by, "node", "inline(seams)")
    join_key_exprs = [
        *by,
        "vertical",
        "line",
        f"floor((begin + end) / 2 * {scale} / ({line_bits} & -{line_bits})) AS stretch",
    ]
    forward_seams = seams.filter("begin < end").selectExpr(
        *join_key_exprs, "node AS a", "begin AS low_a", "end AS high_a"
    )
    reverse_seams = seams.filter("begin > end").selectExpr(
        *join_key_exprs, "node AS b", "end AS low_b", "begin AS high_b"
    )
    return (
        join_null_safe(
            forward_seams, reverse_seams, ["line", "stretch", "vertical", *by]
        )
        .filter(f"least(high_a, high_b) - greatest(low_a, low_b) > {SNAP_TOLERANCE}")
        .select("a", "b")
    )
