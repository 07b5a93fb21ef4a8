"""Build the yearly mask from raw clearing features and incrementally update a stored mask."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from landsieve.config import Rules, Tables
from landsieve.functions import regions
from landsieve.functions.attributes import matches_year
from landsieve.functions.columns import fields
from landsieve.functions.shapes import bounding_box
from landsieve.kernels.edges import SNAP_TOLERANCE
from landsieve.operators import copies, dissolve, grid, joins
from landsieve.operators.grid import CELL, Layer
from landsieve.operators.skew import lookup_join
from landsieve.runtime import (
    DeferredDataFrame,
    materialize,
    materialize_all,
    memoize,
    repartition_small_scan,
    stored_bytes,
    run_concurrently,
)
from landsieve.sources.archives import Unpacked
from landsieve.sources.warehouse import Table, Warehouse

# Tiles are 1/16 degree wide and are partitioned into blocks of 256 by 256 tiles.
TILE_LEVEL = 4
BLOCK_BITS = 8

# Mask-to-alerts size ratio above which the mask is prefiltered to the cells that contain alerts.
MUCH_LARGER = 8


class Mask:
    """A mask's geometry as grid fragments, ready to overlay on alerts.

    Accepts either the fragments or a callable that computes them lazily on first use.
    """

    def __init__(self, fragments: DataFrame | DeferredDataFrame) -> None:
        self._cut = (
            (lambda: fragments)
            if isinstance(fragments, DataFrame)
            else memoize(fragments)
        )

    @property
    def fragments(self) -> DataFrame:
        return self._cut()

    @classmethod
    def of_year(cls, features: DataFrame, rules: Rules, *columns: Column | str) -> Mask:
        """Build a mask from the year's polygons above the sliver threshold, keeping the given columns."""
        return cls(lambda: grounds(of_year(features, rules), rules, *columns))

    @classmethod
    def prepared(cls, polygons: DataFrame) -> Mask:
        """Build a mask from already prepared polygons, without filtering by size."""
        return cls(lambda: grid.cut_stored(polygons.select("geom"), "geom"))

    def stored(self) -> Mask:
        """Eagerly materialize the fragments for reuse across many small batches of alerts."""
        return Mask(materialize(self.fragments))

    def under(self, alerts: DataFrame, *columns: Column | str) -> list[Layer]:
        """Fragment alerts of any size (with ``columns``) and the mask concurrently, and return their aligned layers."""
        fragment_alerts = partial(
            grid.cut_stored, alerts.select(*columns, "ogr_geometry"), "ogr_geometry"
        )
        alert_fragments, materialized_mask = run_concurrently(
            alerts.sparkSession, fragment_alerts, self.stored
        )
        return materialized_mask.align(alert_fragments)

    def align(self, subject: DataFrame) -> list[Layer]:
        """Align the ``subject`` fragments and the mask to common grid cells, and return both layers."""
        subject, mask_fragments = materialize_all(subject, self._cut)
        if stored_bytes(mask_fragments) > MUCH_LARGER * stored_bytes(subject):
            mask_fragments = grid.filter_to_shared_cells(mask_fragments, subject)
        return grid.align(subject, mask_fragments)


def write_import(warehouse: Warehouse, unpacked: Unpacked, names: Tables) -> DataFrame:
    """Write the features from each file's current delivery and the rejected archives, and return the features."""
    features = unpacked.current_features().withMetadata("geom", {"crs": "EPSG:4674"})
    written = warehouse.replace(
        {names.imported_mask: features, names.rejected_archives: unpacked.rejected()}
    )
    return written[names.imported_mask]


def of_year(features: DataFrame, rules: Rules) -> DataFrame:
    return features.filter(matches_year(rules.year))


def grounds(features: DataFrame, rules: Rules, *columns: Column | str) -> DataFrame:
    """Return grid fragments of the union of each feature's polygons above the sliver threshold."""
    return grid.cut_stored(features.select(*columns, "geom"), "geom", rules.sliver_m2)


def marked_grounds(features: DataFrame, rules: Rules) -> DeferredDataFrame:
    """Return deferred fragments of the year's features, with ``gid`` and deduplication columns for ``copies.align``."""
    return partial(
        grounds,
        copies.marked(of_year(features, rules), "geom"),
        rules,
        "gid",
        *copies.DEDUP_COLUMNS,
    )


def explode_polygons(features: DataFrame) -> DataFrame:
    """Explode multipolygons into one row per polygon, with a 1-based ``polygon_no``."""
    other_columns = [name for name in features.columns if name != "geom"]
    exploded = features.selectExpr(
        *other_columns, "posexplode(geom) AS (position, polygon)"
    )
    return exploded.selectExpr(
        *other_columns, "position + 1 AS polygon_no", "array(polygon) AS geom"
    )


def clean_polygons(features: DataFrame, rules: Rules) -> DataFrame:
    """Return the year's individual polygons with their ``area_m2``, excluding slivers."""
    polygons = explode_polygons(repartition_small_scan(of_year(features, rules)))
    measured = polygons.select("*", fields(regions.measure("geom"))).drop("planar_deg2")
    return measured.filter(col("area_m2") > rules.sliver_m2)


def class_patches(mask: Mask) -> tuple[Layer, DataFrame]:
    """Dissolve the mask by exact ``class_name`` within each cell, and return the patches and cross-cell links."""
    (layer,) = grid.align(mask.fragments)
    return dissolve.patches(layer, ["class_name"])


def class_pieces(mask: Mask) -> Layer:
    """Dissolve the mask by exact ``class_name`` and assign a piece ID to each connected component."""
    return dissolve.assign_piece_ids(*class_patches(mask))


def prepare_mask(features: DataFrame, rules: Rules) -> DataFrame:
    """Build the prepared mask: one valid polygon per connected component of each class's union."""
    return to_prepared_rows(class_pieces(Mask.of_year(features, rules, "class_name")))


def prepare_with_sources(features: DataFrame, rules: Rules) -> DataFrame:
    """Build the prepared mask, adding the count and minimum ID of each piece's source features."""
    (layer,) = grid.align(Mask.of_year(features, rules, "gid", "class_name").fragments)
    pieces, members = joins.pieces_with_sources(layer, ["class_name"])
    source_stats = members.groupBy("piece").agg(
        expr("min(gid) AS first_gid"), expr("count(*) AS n_features")
    )
    return to_prepared_rows(pieces).join(source_stats, "piece", "left")


def to_prepared_rows(pieces: Layer, edition: int = 1) -> DataFrame:
    """Convert pieces to prepared mask table rows, where ``edition`` and ``piece`` together identify a piece."""
    return (
        dissolve.piece_polygons(pieces)
        .withColumn("box", bounding_box("shape"))
        .selectExpr(
            f"{edition} AS edition",
            *pieces.attributes,
            "area_m2 / 1e4 AS area_ha",
            "box",
            "shape AS geom",
        )
    )


def piece_totals(prepared_mask: DataFrame) -> DataFrame:
    """Compute the piece count and total area per class of a prepared mask."""
    return prepared_mask.groupBy("class_name").agg(
        expr("count(DISTINCT edition, piece) AS n_pieces"),
        expr("sum(area_ha) AS area_ha"),
    )


def merge_into(table: Table, increment: Mask) -> DataFrame:
    """Dissolve ``increment``, which must have ``class_name``, into a prepared mask table and return the result.

    Only existing pieces whose bounding box intersects new geometry of the same class are fragmented,
    and only those that overlap it or share an edge with it are replaced.
    """
    existing, key = table.read(), ["edition", "piece"]
    new = materialize(increment.fragments)
    boxes = existing.select(*key, "class_name", "box"), new.selectExpr(
        "class_name AS new_class", "box"
    )
    pairs = joins.join_fragment_pairs(
        *grid.align_boxes(
            *boxes, margin=SNAP_TOLERANCE, level=grid.level_for_boxes(*boxes)
        )
    )
    candidates = materialize(
        pairs.filter("class_name <=> new_class").select(*key).distinct()
    )
    old = grid.cut_stored(
        lookup_join(
            existing.select(*key, "class_name", "geom"), candidates, key, "left_semi"
        ),
        "geom",
    )
    old_layer, new_layer = joins.align_for_contact(
        old, new.withColumnRenamed("class_name", "new_class")
    )
    matched_keys = materialize(
        joins.find_contacts(old_layer, new_layer)
        .filter(f"class_name <=> new_class AND contact >= {regions.ContactType.EDGE}")
        .select(*key)
    )
    (affected,) = grid.align_stored(
        old.join(matched_keys, key, "left_semi").drop(*key).unionByName(new)
    )
    merged = to_prepared_rows(
        dissolve.pieces(affected, ["class_name"]), edition=table.version() + 1
    )
    return table.update(matched_keys, merged.to(existing.schema))


def write_tiles(table: Table, mask: Mask) -> DataFrame:
    """Write the dissolved mask as geometries that each lie within one tile, clustered by tile."""
    (layer,) = grid.align(mask.fragments)
    cells = dissolve.collect_stacks(layer).select(
        *CELL, fields(regions.to_shape("outlines"))
    )
    tiles = cells.selectExpr(
        *grid.enclosing_tile(TILE_LEVEL), "area_m2 / 1e4 AS area_ha", "shape AS geom"
    )
    blocks = [f"shiftright(tile_{axis}, {BLOCK_BITS}) AS block_{axis}" for axis in "xy"]
    sort_columns = ["block_x", "block_y", "tile_x", "tile_y"]
    # Range partitioning reads its input twice, so materialize first to avoid recomputing the dissolve.
    tiles = materialize(
        tiles.filter("area_ha > 0").select(
            "*", *map(expr, blocks), bounding_box("geom").alias("box")
        )
    )
    clustered = tiles.repartitionByRange(*sort_columns, "box").sortWithinPartitions(
        *sort_columns
    )
    return table.replace(clustered, partition_by=sort_columns[:2])


def read_window(
    tiles: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float
) -> DataFrame:
    """Return rows whose tiles intersect a bounding box, pruning other partitions and row groups."""
    for axis, low, high in (("x", xmin, xmax), ("y", ymin, ymax)):
        min_tile, max_tile = (int(coord * 2**TILE_LEVEL // 1) for coord in (low, high))
        tiles = tiles.filter(f"tile_{axis} BETWEEN {min_tile} AND {max_tile}")
        tiles = tiles.filter(
            f"block_{axis} BETWEEN {min_tile >> BLOCK_BITS} AND {max_tile >> BLOCK_BITS}"
        )
    return tiles
