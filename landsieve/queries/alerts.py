"""Queries for ingesting, merging, measuring and modelling the alert tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from landsieve.functions import regions, shapes
from landsieve.functions.attributes import alert_date
from landsieve.plans import alerts, models, quality, repeats
from landsieve.plans.mask import Mask
from landsieve.queries import RULES, SAVANNA_COLUMNS, TABLES
from landsieve.runtime import (
    discarding_intermediates,
    materialize,
    repartition_small_scan,
)
from landsieve.sources.inputs import read, copy_to_warehouse
from landsieve.sources.warehouse import Warehouse

TRAIN_BEFORE = date(2024, 1, 1)

DATE_SPLIT_SQL = """
    SELECT object_id, CAST(data_img AS date) AS image_date,
           CASE WHEN image_date <= DATE '2023-07-31' THEN 'removable' ELSE 'remaining' END AS side
    FROM alerts
"""

ALERT_CHANGES_MERGE_SQL = """
    WITH last AS (
        SELECT * FROM alert_changes
        QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY changed_at DESC, change_id DESC) = 1
    ), merged AS (
        SELECT * FROM alerts ANTI JOIN last USING (object_id)
        UNION ALL BY NAME
        SELECT last.*, satellite FROM last LEFT JOIN alerts USING (object_id) WHERE change_kind != 'delete'
    )
    SELECT object_id, uuid, class_name, data_img, county_id, satellite,
           CAST(len(flatten(flatten(ogr_geometry))) AS int) AS n_vertices
    FROM merged
"""


def alerts_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the alert view to a working table with valid geometries, and summarize each geometry.

    The view changes continually, and other tools reject invalid geometries. Valid geometries are
    stored unchanged.
    """
    table = Warehouse.fresh(spark, "snapshot")["alerts_snapshot"]
    return table.replace(alerts.snapshot(read(spark, folder, "alerts"))).select(
        "object_id",
        "repaired",
        shapes.polygon_count("ogr_geometry").alias("n_polygons"),
        when(expr("ogr_geometry IS NOT NULL"), regions.area_ha("ogr_geometry")).alias(
            "area_ha"
        ),
        regions.wkt("ogr_geometry").alias("geom_wkt"),
    )


def date_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write alerts dated on or before the cutoff as removables and the rest as remaining.

    The year's mask covers everything detected through July 31. Alerts with a null date count as remaining.
    """
    alerts_df = repartition_small_scan(read(spark, folder, "alerts"))
    tables = {
        TABLES.removables: alerts.filter_through_cutoff(alerts_df, RULES),
        "remaining_alerts": alerts.later(alerts_df, RULES),
    }
    removable, remaining = Warehouse.fresh(spark, "date-split").replace(tables).values()
    combined = alerts.union_tables(
        {"removable": removable, "remaining": remaining}, "side"
    )
    return combined.select("object_id", alert_date().alias("image_date"), "side")


@discarding_intermediates()
def alert_changes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into a copy of the alert table, and return the resulting alerts.

    The latest change for each alert is applied, regardless of arrival order. The merge is atomic for
    readers.
    """
    table = copy_to_warehouse(spark, folder, "alerts")["alerts"]
    return alerts.merge_changes(table, read(spark, folder, "alert_changes")).select(
        "object_id",
        "uuid",
        "class_name",
        "data_img",
        "county_id",
        "satellite",
        shapes.vertex_count("ogr_geometry").alias("n_vertices"),
    )


def wkb_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the savanna export into multipolygons, quarantine undecodable rows, and summarize each row.

    Polygons are extracted from collections at any nesting depth; points and lines are dropped.
    ``status`` is ok, no_polygon, no_geom or undecodable.
    """
    decoded = materialize(
        alerts.decode_shapes(read(spark, folder, "savanna_alerts"), "geom")
    )
    accepted = decoded.filter("status != 'undecodable'").withColumn(
        "geom", col("shape")
    )
    Warehouse.fresh(spark, "ingest").replace(
        {
            "savanna_alerts": accepted.drop("shape", "reason"),
            "savanna_quarantine": decoded.filter("status = 'undecodable'").drop(
                "shape", "status"
            ),
        }
    )
    return decoded.withColumn("shape", expr("if(status = 'ok', shape, NULL)")).select(
        "object_id",
        "uuid",
        "status",
        shapes.polygon_count("shape").alias("n_polygons"),
        shapes.ring_count("shape").alias("n_rings"),
        shapes.vertex_count("shape").alias("n_vertices"),
        when(expr("status = 'ok'"), regions.area_ha("shape")).alias("area_ha"),
    )


def profiles_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write both profiles' alerts to one table, and report column completeness per profile.

    Columns are matched by name, so the report shows which of them can be used across profiles.
    """
    savanna = alerts.standardize_columns(
        read(spark, folder, "savanna_alerts"), SAVANNA_COLUMNS
    )
    combined = alerts.union_tables(
        {
            "alerts": repartition_small_scan(read(spark, folder, "alerts")),
            "savanna_alerts": savanna,
        },
        "profile",
    )
    written = Warehouse.fresh(spark, "profiles")["all_alerts"].replace(
        alerts.alphabetical(combined)
    )
    return quality.compute_column_completeness(written, "profile")


def alert_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each alert's planar and ellipsoidal area.

    The recorded areas are unreliable. Invalid geometries are measured as if they were repaired.
    """
    return alerts.compute_areas(read(spark, folder, "alerts"))


def alert_area_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Apportion each alert's area among the counties that it overlaps, and flag its recorded county.

    An alert that crosses a border counts towards both counties. An alert with no flagged row has an
    incorrect recorded county.
    """
    return alerts.county_shares(
        read(spark, folder, "alerts"), read(spark, folder, "counties")
    )


def alert_self_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of alerts whose geometries overlap.

    The number of days between them distinguishes a duplicate record from a repeat detection.
    """
    return repeats.find_self_overlaps(read(spark, folder, "alerts"))


def alert_net_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net alert area per season and class, without double counting overlaps.

    The same location is often detected several times, so ``summed_ha`` overstates the area given by ``net_ha``.
    """
    return repeats.compute_net_area(read(spark, folder, "alerts"))


def alert_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster overlapping alerts into events, write the cluster assignments, and summarize each event.

    Field teams visit locations rather than individual detections. An alert with no overlaps forms a
    singleton cluster.
    """
    assignments, events = repeats.clusters(read(spark, folder, "alerts"))
    Warehouse.fresh(spark, "clusters")["alert_clusters"].replace(assignments)
    return events


def mask_contact_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hop counts from the mask through overlapping post-cutoff alerts.

    This shows clearing that spreads from already mapped areas. An alert that overlaps the mask has
    1 hop, and ``origin_id`` identifies the first alert on a shortest path.
    """
    mask = Mask.of_year(read(spark, folder, "mask_features"), RULES)
    return repeats.compute_contact_hops(
        alerts.later(read(spark, folder, "alerts"), RULES), mask
    )


def degradation_then_clearing(spark: SparkSession, folder: str) -> DataFrame:
    """Find degraded areas later reported as cleared, with the elapsed time and the extent cleared.

    Degradation often precedes clearing, and this measures the lead time it provides.
    """
    return repeats.degradation_then_clearing(read(spark, folder, "alerts"), RULES)


def class_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a recent, undated or unclassified alert is a clearing.

    Unclassified alerts that partly overlap the mask are removed, and the score helps prioritize them
    for review. The model is trained on alerts from before 2024.
    """
    return models.impute_class(read(spark, folder, "alerts"), RULES, TRAIN_BEFORE)


def confirmation_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that the next mask confirms each alert of the current season.

    The mask arrives months after the alerts, so the score helps prioritize which to act on. The model
    is trained on the previous season, and ``confirmed`` is included only for evaluation.
    """
    return models.forecast_confirmation(
        read(spark, folder, "alerts"), read(spark, folder, "mask_features"), RULES
    )
