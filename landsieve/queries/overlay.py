"""Overlay queries on alerts and the mask: spatial joins, candidate selection, intersection and difference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landsieve.functions import regions
from landsieve.plans import accuracy, overlay, routing
from landsieve.plans.alerts import later
from landsieve.plans.mask import Mask, of_year
from landsieve.queries import RULES
from landsieve.runtime import discarding_intermediates
from landsieve.sources.inputs import read
from landsieve.sources.warehouse import Warehouse

TOP_N_FEATURES = 100
SEASONS = (2022, 2023, 2024)

BBOX_PAIRS_SQL = """
    WITH vertices AS (
        SELECT object_id, NULL AS gid, unnest(flatten(flatten(ogr_geometry))) AS v FROM alerts
        UNION ALL
        SELECT NULL, gid, unnest(flatten(flatten(geom))) FROM mask_features
        WHERE class_name IS NULL OR class_name LIKE '%2023'
    ), boxes AS (
        SELECT object_id, gid, min(v.x) AS west, min(v.y) AS south, max(v.x) AS east, max(v.y) AS north
        FROM vertices GROUP BY object_id, gid
    )
    SELECT a.object_id, b.gid
    FROM boxes a JOIN boxes b ON a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
    WHERE a.object_id IS NOT NULL AND b.gid IS NOT NULL
"""


def bbox_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join all alerts to the year's mask features on bounding box intersection only.

    Boxes that only touch also match. The number of pairs is an upper bound on the overlay workload.
    """
    return overlay.find_box_pairs(
        read(spark, folder, "alerts"),
        of_year(read(spark, folder, "mask_features"), RULES),
    )


def touching_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join all alerts to the year's mask features that they touch but do not overlap.

    Alerts are often digitized along the mask boundary, and the tolerance excludes these pairs from
    cleaning. ``contact`` is edge or point.
    """
    return overlay.touching_pairs(
        read(spark, folder, "alerts"), read(spark, folder, "mask_features"), RULES
    )


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join post-cutoff alerts to overlapping mask features and compute each pair's intersection area.

    Identifies the features that determine an alert's routing. Features may overlap each other, so an
    alert's intersection areas can sum to more than its own area.
    """
    return overlay.find_overlap_pairs(
        *_read_later_alerts_and_features(spark, folder), RULES
    )


def top_mask_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 mask features by number of overlapping post-cutoff alerts.

    Errors in these features would misroute the most alerts, so they should be reviewed first.
    """
    return overlay.rank_features_by_alert_count(
        *_read_later_alerts_and_features(spark, folder), RULES, TOP_N_FEATURES
    )


@discarding_intermediates()
def candidate_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split post-cutoff alerts into two tables by whether they overlap the mask.

    Only overlapping alerts (candidates) can be removed from production based on location. Alerts that
    only touch the mask are not candidates.
    """
    warehouse = Warehouse.fresh(spark, "split")
    candidates, others = routing.split_candidates(
        warehouse, *_read_later_alerts_and_mask(spark, folder), RULES
    )
    return candidates.selectExpr("object_id", "true AS is_candidate").union(
        others.selectExpr("object_id", "false")
    )


@discarding_intermediates()
def overlay_inside(spark: SparkSession, folder: str) -> DataFrame:
    """Clip each candidate to the mask, write the result, and return the clipped geometries and areas.

    ``collected_ha`` sums the intersections with individual prepared polygons, so it exceeds
    ``inside_ha`` where two classes cover the same area.
    """
    clipped_df = overlay.clip_to_mask(
        *_read_later_alerts_and_features(spark, folder), RULES
    )
    return (
        Warehouse.fresh(spark, "overlay")["inside_mask"]
        .replace(clipped_df)
        .select(
            "object_id",
            "n_mask_polygons",
            "collected_ha",
            "inside_ha",
            regions.wkt("ogr_geometry").alias("geom_wkt"),
        )
    )


@discarding_intermediates()
def overlay_outside(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract the mask from each candidate, write the result, and return the remaining geometries and areas.

    This is the area reported only by the alert. Fully covered alerts are retained with an empty geometry.
    """
    outside_df = overlay.outside(*_read_later_alerts_and_mask(spark, folder))
    return (
        Warehouse.fresh(spark, "overlay")["outside_mask"]
        .replace(outside_df)
        .select(
            "object_id",
            "own_ha",
            "outside_ha",
            regions.wkt("ogr_geometry").alias("geom_wkt"),
        )
    )


def outside_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number and area of each candidate's disjoint parts outside the mask.

    Many small parts suggest a misaligned boundary; one large part suggests an expanded clearing.
    """
    return overlay.outside_fractions(*_read_later_alerts_and_mask(spark, folder))


def covered_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post-cutoff alerts that are fully covered by one or more prepared mask polygons.

    These alerts report no new area. ``cover`` is joint when only the union of several classes or
    polygons covers the alert.
    """
    return overlay.covered(*_read_later_alerts_and_features(spark, folder), RULES)


def approx_outside_share(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of each post-cutoff alert that lies outside the mask, to within 0.015.

    Skips the dissolve and overlay steps, which makes it a fast initial check of a new mask. The error
    is typically below 0.01.
    """
    return overlay.estimate_outside_share(*_read_later_alerts_and_mask(spark, folder))


def alert_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute alert confirmation statistics by season and class against each season's mask.

    This measures alert accuracy. An alert is confirmed if at most 30% of its area lies outside the mask.
    """
    return accuracy.confirmation_stats(
        read(spark, folder, "alerts"),
        read(spark, folder, "mask_features"),
        RULES,
        SEASONS,
    )


def mask_omission(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much of each mapped clearing was reported by the season's alerts.

    This measures omission error and detection lead time. Features with no overlapping alert are
    included.
    """
    return accuracy.omission_stats(
        read(spark, folder, "alerts"), read(spark, folder, "mask_features"), RULES
    )


def _read_later_alerts_and_features(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return later(read(spark, folder, "alerts"), RULES), read(
        spark, folder, "mask_features"
    )


def _read_later_alerts_and_mask(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Mask]:
    alerts, features = _read_later_alerts_and_features(spark, folder)
    return alerts, Mask.of_year(features, RULES)
