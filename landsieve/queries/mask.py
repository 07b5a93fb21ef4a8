"""Queries that import, prepare, store and analyze the mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landsieve.functions import regions, shapes
from landsieve.operators.skew import join_null_safe
from landsieve.plans import mask, mask_analysis
from landsieve.plans.mask import Mask
from landsieve.queries import RULES, TABLES
from landsieve.runtime import (
    discarding_intermediates,
    new_folder_path,
    run_concurrently,
)
from landsieve.sources import archives
from landsieve.sources.inputs import read
from landsieve.sources.warehouse import Warehouse

MASK_YEAR_FILTER_SQL = "SELECT gid, class_name FROM mask_features WHERE class_name IS NULL OR class_name LIKE '%2023'"


def mask_archive_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivered archive and flag whether it is the current version of its file.

    Run this before an import to find archives that need to be redelivered. ``status`` is ok,
    not_zip, missing_member, corrupt or no_class.
    """
    validated_df = archives.with_current_flag(
        archives.validate_archives(read(spark, folder, "mask_archives"))
    )
    return validated_df.select(
        "archive_id", "file_name", "status", "n_records", "is_current"
    )


@discarding_intermediates()
def mask_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import a folder of zipped shapefiles into a raw mask table and return geometry statistics per feature.

    The delivered archives are first written to that folder. Features are loaded unmodified from the
    latest readable version of each file; unreadable archives go to a rejects table.
    """
    archive_dir = new_folder_path(spark, "deliveries")
    archives.write_folder(read(spark, folder, "mask_archives"), archive_dir)
    unpacked = archives.unpack(archives.read_folder(spark, archive_dir))
    features = mask.write_import(Warehouse.fresh(spark, "import"), unpacked, TABLES)
    feature_stats = features.select(
        "file_name",
        "record_no",
        *archives.MASK_FIELDS,
        shapes.polygon_count("geom").alias("n_polygons"),
        shapes.ring_count("geom").alias("n_rings"),
        shapes.vertex_count("geom").alias("n_vertices"),
        shapes.bounding_box("geom").alias("box"),
    )
    return (
        feature_stats.fillna(0, ["n_polygons", "n_rings", "n_vertices"])
        .select("*", "box.*")
        .drop("box")
    )


def mask_year_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter mask features to the configured year by class name.

    The class name must end with the year. Features with a null class are included in every year.
    """
    return mask.of_year(_features(spark, folder), RULES).select("gid", "class_name")


def mask_parts_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the year's mask into single polygons and drop slivers.

    Slivers are thin digitizing artifacts of at most one square metre that would otherwise turn
    neighbouring alerts into candidates.
    """
    return mask.clean_polygons(_features(spark, folder), RULES).selectExpr(
        "gid",
        "polygon_no",
        "class_name",
        "array_size(geom[0]) - 1 AS n_holes",
        "area_m2",
    )


@discarding_intermediates()
def mask_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve the year's mask by class into valid polygons, write them, and return them with their lineage.

    Polygons that overlap or share an edge are merged; those that only touch at a point are not.
    ``first_gid`` and ``n_features`` trace each polygon back to the raw table, which is not modified.
    """
    prepared_df = mask.prepare_with_sources(_features(spark, folder), RULES)
    return (
        Warehouse.fresh(spark, "mask")[TABLES.prepared_mask]
        .replace(prepared_df)
        .select(
            "class_name",
            "first_gid",
            "n_features",
            "area_ha",
            regions.wkt("geom", single_as_polygon=True).alias("geom_wkt"),
        )
    )


@discarding_intermediates()
def mask_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all readable archives into the prepared mask and return per-class totals before and after.

    Late-arriving archives do not require a full rebuild: only the affected polygons are replaced.
    """
    table = Warehouse.fresh(spark, "mask")[TABLES.prepared_mask]

    def load_incoming_mask() -> Mask:
        features = archives.unpack(read(spark, folder, "mask_archives")).features()
        return Mask.of_year(features, RULES, "class_name").stored()

    prepared_df, incoming_mask = run_concurrently(
        spark,
        lambda: table.replace(mask.prepare_mask(_features(spark, folder), RULES)),
        load_incoming_mask,
    )
    before_df = mask.piece_totals(prepared_df).toDF(
        "class_name", "n_before", "before_ha"
    )
    after_df = mask.piece_totals(mask.merge_into(table, incoming_mask)).toDF(
        "class_name", "n_after", "after_ha"
    )
    joined_df = join_null_safe(after_df, before_df, ["class_name"], "left").fillna(
        0, ["n_before", "before_ha"]
    )
    return joined_df.select(
        "class_name", "n_before", "before_ha", "n_after", "after_ha"
    )


@discarding_intermediates()
def mask_tile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the year's mask by tile and return the masked area of each tile in hectares.

    Maps and local jobs can then read a spatial extent without a full scan. Tiles are 1/16 degree wide.
    """
    table = Warehouse.fresh(spark, "tiles")[f"mask_tiles_{RULES.year}"]
    tiles = mask.write_tiles(table, Mask.of_year(_features(spark, folder), RULES))
    return (
        tiles.groupBy("tile_x", "tile_y")
        .sum("area_ha")
        .toDF("tile_x", "tile_y", "mask_ha")
    )


def mask_dissolved_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the summed polygon area and the dissolved (union) area of each mask class.

    The difference comes from areas that were mapped more than once.
    """
    return mask_analysis.dissolved_area(_features(spark, folder), RULES)


def approx_mask_area(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the union area of each mask class from pairwise polygon overlaps.

    Gives totals for a new mask to within 1.5% regardless of geometry, without constructing any polygons.
    """
    return mask_analysis.estimated_area(_features(spark, folder), RULES)


def mask_class_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overlap area between pairs of classes in the year's mask."""
    return mask_analysis.class_overlaps(
        Mask.of_year(_features(spark, folder), RULES, "class_name")
    )


def mask_yearly_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area that each year's mask adds to the masks of previous years.

    Remapped areas must not inflate the yearly rate. Features without a year in their class name are
    excluded.
    """
    return mask_analysis.yearly_increment(_features(spark, folder), RULES)


def mask_area_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each county's total area and the area covered by the year's mask.

    Clearings that span several counties are split at the county boundaries.
    """
    return mask_analysis.area_by_county(
        Mask.of_year(_features(spark, folder), RULES), read(spark, folder, "counties")
    )


def mask_edition_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unchanged, removed and added area per tile in the newly delivered mask version.

    Shows where a revision has an impact. Only coverage is compared, not how it is split into features.
    """
    incoming_df = archives.unpack(
        read(spark, folder, "mask_archives")
    ).current_features()
    return mask_analysis.edition_diff(
        Mask.of_year(_features(spark, folder), RULES), Mask.of_year(incoming_df, RULES)
    )


def mask_complexes(spark: SparkSession, folder: str) -> DataFrame:
    """Group the mask features of all years into connected components (clearing complexes).

    This treats a clearing that expands parcel by parcel over several years as a single unit. Features
    are connected if they overlap or share an edge.
    """
    return mask_analysis.find_complexes(_features(spark, folder), RULES)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "mask_features")
