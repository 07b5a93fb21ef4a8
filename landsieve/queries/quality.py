"""Data quality checks to run before the cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landsieve.plans import quality
from landsieve.plans.alerts import union_tables
from landsieve.sources.inputs import PRODUCTION_TABLES, read, read_tables

KEYED_TABLES = ("alerts", "savanna_alerts", *PRODUCTION_TABLES)
KEY_COLUMNS = ("object_id", "uuid")

KEY_VIOLATIONS_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS varchar) AS key_value,
           CAST(sum(copies) AS bigint) AS n_rows, count(*) AS n_distinct_rows
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
    GROUP BY {column} HAVING {column} IS NULL OR n_rows > 1
    """ for table in KEYED_TABLES for column in KEY_COLUMNS)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate IDs and UUIDs in the alert and production tables.

    A null UUID can block all deletes, and a duplicate ID fails the cleaning job. ``n_distinct_rows``
    distinguishes exact duplicates from conflicting rows.
    """
    return quality.key_violations(
        read_tables(spark, folder, *KEYED_TABLES), KEY_COLUMNS
    )


def validity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid alert and mask geometries with the failure reason and their area after repair.

    The cleaning job handles invalid geometries, but they are best fixed at the source.
    """
    invalid_dfs = {
        "alerts": quality.find_invalid_shapes(
            read(spark, folder, "alerts"), "object_id", "ogr_geometry"
        ),
        "mask_features": quality.find_invalid_shapes(
            read(spark, folder, "mask_features"), "gid", "geom", by_polygon=True
        ),
    }
    return union_tables(invalid_dfs, "source").select(
        "source", "feature_id", "n_vertices", "repaired_ha", "reason"
    )


def stored_area_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find alerts whose stored area is missing or differs from the geometry's area by more than 5%.

    Published totals sum the stored areas, so stale values and incorrect units propagate to them.
    """
    return quality.find_area_mismatches(read(spark, folder, "alerts"))


def duplicate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate alerts that were entered under different IDs.

    These are double-counted in every total. Duplicates have the same date and class and spatially equal
    geometries, regardless of how the geometries are represented.
    """
    return quality.find_duplicates(read(spark, folder, "alerts"))
