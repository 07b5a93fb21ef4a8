"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landsieve.plans.mask import Mask
from landsieve.queries import RULES
from landsieve.sources.inputs import read, read_stream
from landsieve.sources.warehouse import Warehouse
from landsieve.streaming import deliveries, edits, inserts


def stream_route_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Route alerts from the change stream and return the destinations of non-deleted alerts.

    Prevents new alerts in masked areas from being published between yearly cleaning runs. A
    late-arriving change never overwrites a newer one.
    """
    warehouse = Warehouse.fresh(spark, "stream")
    edits.route_alerts(
        _read_change_stream(spark, folder), _mask(spark, folder), warehouse, RULES
    ).awaitTermination()
    return (
        warehouse[edits.DESTINATIONS_TABLE]
        .read()
        .filter("destination IS NOT NULL")
        .drop("changed_at")
    )


def stream_county_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain active alert counts and hectares per county from the change stream and return the final totals.

    Updates and deletes retract the alert's previous contribution, so no nightly recomputation is needed.
    """
    warehouse = Warehouse.fresh(spark, "stream")
    edits.county_totals(
        _read_change_stream(spark, folder), read(spark, folder, "alerts"), warehouse
    ).awaitTermination()
    return (
        warehouse[edits.COUNTY_TOTALS_TABLE]
        .read()
        .selectExpr("county_id", "n_alerts", "double(area_ha) AS area_ha")
    )


def stream_daily_masked_area(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate new alerts and their masked area by insert date and class.

    A rising masked fraction means that image interpreters are not using the mask. Inserts are grouped
    by event date and counted as late if they arrive more than a day after the event.
    """
    warehouse = Warehouse.fresh(spark, "stream")
    inserts.daily_masked_area(
        _read_change_stream(spark, folder), _mask(spark, folder), warehouse
    ).awaitTermination()
    return warehouse[inserts.DAILY_TOTALS_TABLE].read()


def stream_repeat_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of new alerts that overlap and were inserted within 30 days of each other.

    Detects two image interpreters digitizing the same area while the duplicate is still easy to correct.
    """
    warehouse = Warehouse.fresh(spark, "stream")
    inserts.repeat_detections(
        _read_change_stream(spark, folder), warehouse
    ).awaitTermination()
    return warehouse[inserts.REPEAT_DETECTIONS_TABLE].read()


def stream_mask_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import mask archives as they arrive and return the import status of each file.

    A newer readable version replaces all of a file's features; older or unreadable versions leave them
    unchanged.
    """
    warehouse = Warehouse.fresh(spark, "stream")
    deliveries.import_mask(
        read_stream(spark, folder, "mask_archives"), warehouse
    ).awaitTermination()
    return deliveries.get_import_status(warehouse, RULES.year)


def _read_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, folder, "alert_changes")


def _mask(spark: SparkSession, folder: str) -> Mask:
    return Mask.of_year(read(spark, folder, "mask_features"), RULES)
