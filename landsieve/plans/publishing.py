"""Publish the outputs of a cleaning run: next season's mask, Parquet tables for other tools, and shapefiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landsieve.config import Rules
from landsieve.files import HadoopPath
from landsieve.functions import regions
from landsieve.functions.columns import fields
from landsieve.functions.shapes import SHAPE, BOX_FIELDS
from landsieve.operators import dissolve, grid, joins
from landsieve.operators.skew import lookup_join
from landsieve.plans import routing
from landsieve.plans.alerts import fragments, union_tables, with_valid_shapes
from landsieve.plans.mask import Mask, to_prepared_rows, class_patches
from landsieve.runtime import (
    COMPRESSION_OPTIONS,
    limit_batch_bytes,
    materialize,
    materialize_all,
    run_concurrently,
)
from landsieve.sources import archives, wkb
from landsieve.sources.inputs import SCHEMAS
from landsieve.sources.warehouse import Table

GEOMETRY = {"encoding": "WKB", "crs": "EPSG:4674"}
GEOMETRY_FILE = "_geometry.json"
STATE_ARCHIVE = "result_mask_uf_"
STATELESS_ARCHIVE = "result_mask_no_uf"
# These names must fit the ten-character limit on .dbf field names.
EXPORTED_FIELDS = ("object_id", "uuid", "class_name")


def build_combined_mask(mask: Mask, result_mask: DataFrame) -> DataFrame:
    """Dissolve the mask and the result-mask alerts across all classes. Mask fragments must include ``gid``.

    Returns one polygon per connected piece with a summary of its sources. The class is null, so a
    cleaning run for any year accepts the rows as a prepared mask.
    """
    mask_fragments, alert_fragments = materialize_all(
        mask.fragments, fragments(result_mask, "object_id")
    )
    (layer,) = grid.align_stored(
        mask_fragments.unionByName(alert_fragments, allowMissingColumns=True)
    )
    pieces, members = joins.pieces_with_sources(layer)
    sources = members.groupBy("piece").agg(
        expr("min(gid) AS first_gid"),
        expr("min(object_id) AS first_object_id"),
        expr("count(object_id) AS n_alerts"),
    )
    return (
        dissolve.piece_polygons(pieces)
        .join(sources, "piece", "left")
        .selectExpr(
            "piece AS gid",
            "string(NULL) AS class_name",
            "first_gid",
            "first_object_id",
            "coalesce(n_alerts, 0) AS n_alerts",
            "area_m2 / 1e4 AS area_ha",
            "shape AS geom",
        )
    )


def results(
    alerts: DataFrame, features: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    """Return the prepared mask and the alerts routed to each destination, with repaired, unclipped geometries."""
    patches, links = class_patches(Mask.of_year(features, rules, "class_name"))

    def route_alerts() -> DataFrame:
        routed = routing.route(
            alerts, Mask(grid.to_default_grid(patches.select())), rules
        )
        return materialize(routed.select("object_id", "rule", "destination"))

    def build_prepared_mask() -> DataFrame:
        """Materialize the mask polygons, since tracing and encoding them in one task would need two Python workers."""
        polygons = to_prepared_rows(dissolve.assign_piece_ids(patches, links))
        return materialize(
            polygons.select("class_name", "area_ha", "geom"), **COMPRESSION_OPTIONS
        )

    decisions, prepared_mask = run_concurrently(
        alerts.sparkSession, route_alerts, build_prepared_mask
    )
    targets = {
        "kept": routing.KEPT,
        "removables": routing.REMOVED,
        "result_mask": routing.RESULT_MASK,
    }
    alerts_by_table = {
        name: routing.get_alerts_for_destination(alerts, decisions, target, rules)
        for name, target in targets.items()
    }
    valid_geometry = regions.valid_shape("ogr_geometry")
    repaired = {
        name: df.drop("rule").withColumn("ogr_geometry", valid_geometry)
        for name, df in alerts_by_table.items()
    }
    return repaired | {"prepared_mask": prepared_mask}


def publish(
    publication: Table, tables: Mapping[str, DataFrame], year: int
) -> dict[str, str]:
    """Write each table as plain Parquet with WKB geometries, and return the folders by table name.

    The tables form one version of ``publication``, so republishing replaces them atomically. The
    CRS is declared in the geometry column's metadata, and in ``_geometry.json`` for other tools.
    """
    spark = publication.spark
    limit_batch_bytes(spark)

    def write_table(folder: str, name: str) -> None:
        (geometry_column,) = (
            column for column, dtype in tables[name].dtypes if dtype == SHAPE
        )
        target = HadoopPath(spark, folder) / f"{name}_{year}"
        tables[name].withColumn(
            geometry_column, wkb.encode(geometry_column)
        ).withMetadata(geometry_column, GEOMETRY).write.parquet(target.path)
        (target / GEOMETRY_FILE).publish_json({"column": geometry_column, **GEOMETRY})

    folder = publication.replace_files(
        lambda new_folder: run_concurrently(
            spark, *(partial(write_table, new_folder, name) for name in tables)
        )
    )
    return {name: f"{folder}/{name}_{year}" for name in tables}


def summarize_published_tables(
    spark: SparkSession, folders: Mapping[str, str]
) -> DataFrame:
    """Summarize each published table from its files alone: row count, rows without a region, total area and extent."""
    limit_batch_bytes(spark)

    def summarize_table(folder: str) -> DataFrame:
        geometry_column = (HadoopPath(spark, folder) / GEOMETRY_FILE).read_json()[
            "column"
        ]
        measured = spark.read.parquet(folder).select(
            fields(wkb.measure(geometry_column))
        )
        return measured.selectExpr(
            "count(*) AS n_rows",
            "count_if(status != 'ok') AS n_no_region",
            "coalesce(sum(area_m2 / 1e4), 0) AS area_ha",
            *(f"{bound[1:]}(box.{bound}) AS {bound}" for bound in BOX_FIELDS),
        )

    summary = union_tables(
        {name: summarize_table(folder) for name, folder in folders.items()},
        "table_name",
    )
    return summary.select("table_name", *summary.columns[:-1])


def export_by_state(table: Table, result_mask: DataFrame, counties: DataFrame) -> str:
    """Export one zipped shapefile per state, based on each alert's recorded county, and return the output folder.

    The archives form one version of ``table``, so a new export replaces all earlier ones atomically.
    """
    alerts = result_mask.select(*EXPORTED_FIELDS, "county_id", "ogr_geometry")
    archive_name_expr = f"coalesce(concat('{STATE_ARCHIVE}', replace(url_encode(uf), '.', '%2E')), '{STATELESS_ARCHIVE}') AS name"
    alerts_with_state = with_valid_shapes(
        lookup_join(alerts, counties.select("county_id", "uf"), ["county_id"])
    )
    records = alerts_with_state.selectExpr(
        archive_name_expr, "ogr_geometry AS geom", *EXPORTED_FIELDS
    )
    return table.replace_files(partial(archives.export, records))


def summarize_exported_archives(table: Table) -> DataFrame:
    """Read an export back and return each archive's state, record count, id range and total area."""
    (folder,) = table.paths()
    try:
        files = archives.read_folder(table.spark, folder)
    except FileNotFoundError:
        files = table.spark.createDataFrame([], SCHEMAS["mask_archives"])
    state_expr = f"url_decode(regexp_extract(file_name, '^{STATE_ARCHIVE}([^.]*)'))"
    return (
        archives.unpack(files, EXPORTED_FIELDS)
        .features()
        .select(
            "file_name",
            expr(
                f"if(startswith(file_name, '{STATE_ARCHIVE}'), {state_expr}, NULL) AS uf"
            ),
            expr("bigint(object_id) AS object_id"),
            regions.area_ha("geom").alias("area_ha"),
        )
        .groupBy("file_name", "uf")
        .agg(
            expr("count(*) AS n_records"),
            expr("min(object_id) AS first_object_id"),
            expr("max(object_id) AS last_object_id"),
            expr("sum(area_ha) AS area_ha"),
        )
        .drop("file_name")
    )
