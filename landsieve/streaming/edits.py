"""Track each alert's latest state from a change data capture (CDC) feed of inserts, updates and deletes.

A state table stores the latest change per alert, including tombstones for deletes. Only newer changes
are applied, so late and duplicate changes need no watermark and none is dropped without being checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from landsieve.config import Rules
from landsieve.functions import regions
from landsieve.operators.changes import CHANGE_ORDER, last_changes, filter_newer_records
from landsieve.plans import routing
from landsieve.plans.mask import Mask
from landsieve.runtime import materialize, repartition_small_scan
from landsieve.sources.warehouse import Table, Warehouse
from landsieve.streaming import batches

DESTINATIONS_TABLE = "destinations"
ALERT_AREAS_TABLE = "alert_areas"
COUNTY_TOTALS_TABLE = "county_totals"


def route_alerts(
    changes: DataFrame,
    mask: Mask,
    warehouse: Warehouse,
    rules: Rules,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each edited alert's destination into ``destinations``. Deleted alerts get a null destination."""
    destinations_table, mask = warehouse[DESTINATIONS_TABLE], mask.stored()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_changes = materialize(_get_unapplied_changes(batch_df, destinations_table))
        routed = routing.route(new_changes, mask, rules).selectExpr(
            "object_id",
            *CHANGE_ORDER,
            "if(change_kind = 'delete', NULL, destination) AS destination",
        )
        destinations_table.update(new_changes.select("object_id"), routed, batch_label)

    return batches.start(
        changes, warehouse, DESTINATIONS_TABLE, process_batch, trigger_interval
    )


def county_totals(
    changes: DataFrame,
    alerts: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the count and area in hectares of active alerts per county in ``county_totals``.

    Areas are decimals, so retracting an alert's previous version introduces no rounding error.
    """
    areas_table = warehouse[ALERT_AREAS_TABLE]
    totals_table = warehouse[COUNTY_TOTALS_TABLE]
    if not totals_table.exists():
        # Initial snapshot rows have a null version, which sorts before that of any change.
        snapshot = alerts.selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS change_id",
            "'insert' AS change_kind",
        )
        totals_table.replace(
            _aggregate_county_totals(areas_table.replace(_to_area_entries(snapshot)))
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        entries = materialize(
            _to_area_entries(_get_unapplied_changes(batch_df, areas_table))
        )
        retractions = (
            areas_table.read()
            .join(entries, "object_id", "left_semi")
            .selectExpr("county_id", "-n_alerts", "-area_ha")
        )
        additions = entries.select("county_id", "n_alerts", "area_ha")
        totals_table.replace(
            _aggregate_county_totals(
                totals_table.read().union(retractions).union(additions)
            ),
            batch_label,
        )
        areas_table.update(entries.select("object_id"), entries, batch_label)

    return batches.start(
        changes, warehouse, COUNTY_TOTALS_TABLE, process_batch, trigger_interval
    )


def _get_unapplied_changes(batch_df: DataFrame, state_table: Table) -> DataFrame:
    latest = last_changes(batch_df)
    return (
        filter_newer_records(
            materialize(latest), state_table.read(), "object_id", CHANGE_ORDER
        )
        if state_table.exists()
        else latest
    )


def _to_area_entries(changes: DataFrame) -> DataFrame:
    area = regions.area_ha(expr("if(change_kind = 'delete', NULL, ogr_geometry)")).cast(
        "decimal(28, 12)"
    )
    count = expr("bigint(change_kind != 'delete') AS n_alerts")
    return repartition_small_scan(changes).select(
        "object_id", *CHANGE_ORDER, "county_id", count, area.alias("area_ha")
    )


def _aggregate_county_totals(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy("county_id").agg(
        expr("sum(n_alerts) AS n_alerts"), expr("sum(area_ha) AS area_ha")
    )
    return totals.filter("n_alerts > 0")
