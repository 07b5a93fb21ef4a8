"""Queries on the production and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landsieve.plans import production
from landsieve.queries import RULES
from landsieve.runtime import discarding_intermediates
from landsieve.sources.inputs import (
    PRODUCTION_TABLES,
    read,
    read_tables,
    copy_to_warehouse,
)

PREFLIGHT_YEARS = (2021, 2022, 2023, 2024)

_PRODUCTION_ROWS_SQL = """
    SELECT *, 'production_alerts' AS table_name FROM production_alerts
    UNION ALL
    SELECT *, 'production_mask' FROM production_mask
"""

RECONCILE_PREFLIGHT_SQL = "UNION ALL".join(f"""(
    WITH kept AS (SELECT uuid FROM alerts WHERE data_img IS NULL OR CAST(data_img AS date) > DATE '{year}-07-31')
    SELECT {year} AS mask_year, '{table}' AS table_name, count(*) AS n_rows,
           (SELECT count(*) - count(uuid) FROM kept) AS n_null_keys,
           count(uuid) FILTER (uuid NOT IN (FROM kept WHERE uuid IS NOT NULL)) AS n_unmatched,
           count(*) FILTER (uuid NOT IN (FROM kept)) AS n_deleted
    FROM {table}
    )""" for year in PREFLIGHT_YEARS for table in PRODUCTION_TABLES)

PRODUCTION_DRIFT_SQL = f"""
    WITH compared AS (
        SELECT object_id, count(p.object_id) AS n_production_rows,
               n_production_rows = 0 AS not_in_production,
               count(a.object_id) = 0 AS not_in_view,
               n_production_rows > 1 AS repeated,
               bool_or(a.object_id = p.object_id AND a.uuid IS DISTINCT FROM p.uuid) AS uuid_differs,
               bool_or(a.object_id = p.object_id AND a.class_name IS DISTINCT FROM p.class_name) AS class_differs
        FROM alerts a FULL JOIN ({_PRODUCTION_ROWS_SQL}) p USING (object_id)
        GROUP BY object_id
    )
    SELECT object_id, finding, n_production_rows
    FROM compared
    UNPIVOT (applies FOR finding IN (not_in_production, not_in_view, repeated, uuid_differs, class_differs))
    WHERE applies
"""

ALERT_VIEW_REBUILD_SQL = f"""
    SELECT object_id, uuid, class_name, data_img, date_audit, county_id, area, table_name AS source_table,
           count(*) OVER (PARTITION BY object_id) AS n_rows
    FROM ({_PRODUCTION_ROWS_SQL})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY object_id
        ORDER BY date_audit DESC, table_name DESC, uuid DESC, class_name DESC, data_img DESC, county_id DESC, area DESC
    )
"""

ALERT_TIME_SERIES_SQL = """
    WITH counted AS (
        SELECT CAST(data_img AS date) AS day, uf, class_name, area, false AS from_history
        FROM alerts LEFT JOIN counties USING (county_id)
        UNION ALL
        SELECT view_date, uf, classname, areatotalkm, true
        FROM (SELECT DISTINCT * FROM alert_history WHERE gid NOT IN (SELECT object_id FROM alerts))
    ), months AS (
        SELECT CAST(date_trunc('month', day) AS date) AS image_month, uf, class_name, count(*) AS n_alerts,
               count(*) FILTER (from_history) AS n_from_history,
               coalesce(sum(area) FILTER (isfinite(area)), 0) AS area_km2
        FROM counted WHERE day IS NOT NULL GROUP BY ALL
    )
    SELECT m.*,
           sum(e.area_km2) FILTER (
               year(e.image_month - INTERVAL 7 MONTH) = year(m.image_month - INTERVAL 7 MONTH)
           ) AS season_km2,
           coalesce(sum(e.area_km2) FILTER (e.image_month = m.image_month - INTERVAL 1 YEAR), 0) AS year_before_km2
    FROM months m JOIN months e
      ON e.uf IS NOT DISTINCT FROM m.uf AND e.class_name IS NOT DISTINCT FROM m.class_name
     AND e.image_month <= m.image_month
    GROUP BY ALL
"""

HISTORY_MOVE_SQL = """
    SELECT gid, classname, view_date, publish_month, areatotalkm, county, uf, satellite FROM alert_history
    UNION ALL
    SELECT object_id, class_name, CAST(data_img AS date) AS day, CAST(date_trunc('month', data_img) AS date),
           area, county, uf, satellite
    FROM alerts LEFT JOIN counties USING (county_id)
    WHERE day <= DATE '2023-07-31' AND object_id NOT IN (SELECT gid FROM alert_history)
"""


def reconcile_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Count the production rows that the cutoff date alone would delete, for each of several years.

    Requires no geometry processing and gives early warning of null UUIDs that would block all
    deletes.
    """
    tables = read_tables(spark, folder, *PRODUCTION_TABLES)
    return production.run_preflight_check(
        read(spark, folder, "alerts"), tables, PREFLIGHT_YEARS
    )


def production_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert IDs with mismatches between the view and the production tables.

    The cleaning job deletes rows that are missing from the view, so resolve these before running it.
    """
    return production.drift(
        read(spark, folder, "alerts"), read_tables(spark, folder, *PRODUCTION_TABLES)
    )


def alert_view_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the alert view by deduplicating the two production tables to one row per alert.

    Provides a baseline when the view is lost or unreliable. The most recently audited row is kept for
    each alert.
    """
    return production.rebuild_view(read_tables(spark, folder, *PRODUCTION_TABLES))


@discarding_intermediates()
def production_trigger_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to copies of the production tables and return the write rules each change triggered.

    The rules emulate database triggers: they populate UUIDs, copy inserted and deleted degradation
    alerts, and move audited clearings. Deletes issued by the cleaning job bypass them.
    """
    warehouse = copy_to_warehouse(spark, folder, *PRODUCTION_TABLES)
    changes, audits = read_tables(
        spark, folder, "alert_changes", "change_audits"
    ).values()
    return production.apply_write_rules(warehouse, changes, audits, RULES)


def alert_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the alerts of all years by month, state and class, with season-to-date and prior-year totals.

    These are the published time series. History rows for alerts still in the view are excluded.
    """
    return production.build_time_series(
        *read_tables(spark, folder, "alerts", "alert_history", "counties").values()
    )


def history_move(spark: SparkSession, folder: str) -> DataFrame:
    """Move alerts dated on or before the cutoff to the history table, using copies of both tables.

    This keeps past seasons available without bloating the current table. IDs already in the history
    table are not inserted again.
    """
    warehouse = copy_to_warehouse(spark, folder, "alerts", "alert_history")
    counties = read(spark, folder, "counties")
    history = production.move_to_history(
        warehouse["alerts"], warehouse["alert_history"], counties, RULES
    )
    return history.select(
        "gid",
        "classname",
        "view_date",
        "publish_month",
        "areatotalkm",
        "county",
        "uf",
        "satellite",
    )
