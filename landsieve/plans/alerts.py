"""Alert transformations that do not need a mask: geometry repair, date cutoff, change merging and column mapping."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from landsieve.config import Columns, Rules
from landsieve.functions import regions
from landsieve.functions.attributes import is_on_or_before_cutoff
from landsieve.functions.columns import fields
from landsieve.operators import copies, grid, joins
from landsieve.operators.changes import last_changes
from landsieve.runtime import materialize, repartition_small_scan
from landsieve.sources import wkb
from landsieve.sources.warehouse import Table

# Columns set by an insert or update. All other columns keep their existing values.
EDITED_COLUMNS = ("uuid", "class_name", "data_img", "county_id", "ogr_geometry")


def filter_through_cutoff(alerts: DataFrame, rules: Rules) -> DataFrame:
    """Return alerts dated on or before the year's cutoff, the period covered by that year's mask."""
    return alerts.filter(is_on_or_before_cutoff(rules))


def later(alerts: DataFrame, rules: Rules) -> DataFrame:
    """Return alerts that are undated or dated after the year's cutoff."""
    return alerts.filter(~is_on_or_before_cutoff(rules))


def fragments(alerts: DataFrame, *columns: Column | str) -> DataFrame:
    """Split alerts into materialized grid fragments with ``columns``, spreading large geometries across tasks."""
    return grid.cut_stored(alerts.select(*columns, "ogr_geometry"), "ogr_geometry")


def marked_fragments(alerts: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``fragments``, with deduplication columns for ``copies.align``. The first column must be a unique key."""
    return fragments(
        copies.marked(alerts, "ogr_geometry"), *columns, *copies.DEDUP_COLUMNS
    )


def with_valid_shapes(alerts: DataFrame) -> DataFrame:
    """Replace each invalid geometry with a valid multipolygon covering the same region."""
    return alerts.withColumn("ogr_geometry", regions.make_valid("ogr_geometry"))


def snapshot(alerts: DataFrame) -> DataFrame:
    """Repair geometries like ``with_valid_shapes`` and flag the affected rows in a ``repaired`` column."""
    return (
        repartition_small_scan(alerts)
        .withColumn("repair", regions.repair("ogr_geometry"))
        .withColumns(
            {
                "repaired": F.expr("repair IS NOT NULL"),
                "ogr_geometry": coalesce("repair", "ogr_geometry"),
            }
        )
        .drop("repair")
    )


def compute_areas(alerts: DataFrame) -> DataFrame:
    """Compute each alert's area in square degrees, square metres and hectares; null if its geometry is null."""
    measured = repartition_small_scan(alerts).select(
        "object_id",
        F.expr("ogr_geometry IS NOT NULL AS has_shape"),
        fields(regions.measure("ogr_geometry")),
    )
    area_exprs = {
        "planar_deg2": "planar_deg2",
        "area_m2": "area_m2",
        "area_ha": "area_m2 / 1e4",
    }
    columns = (
        f"if(has_shape, {expr}, NULL) AS {name}" for name, expr in area_exprs.items()
    )
    return measured.selectExpr("object_id", *columns)


def county_shares(alerts: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute each alert's area per county in square kilometres. Unmatched alerts get one row with a null county."""
    county_areas = (
        joins.apportion_to_zones(
            fragments(alerts, "object_id"), counties.select("county_id", "geom"), "geom"
        )
        .groupBy("object_id", "county_id")
        .agg(F.expr("sum(shared_m2) / 1e6 AS area_km2"))
    )
    return (
        alerts.selectExpr("object_id", "county_id AS recorded")
        .join(county_areas, "object_id", "left")
        .selectExpr(
            "object_id",
            "county_id",
            "coalesce(area_km2, 0) AS area_km2",
            "(county_id = recorded) IS TRUE AS is_recorded",
        )
    )


def apply_latest_changes(alerts: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Build the rows to upsert from each alert's latest change, with the same columns as ``alerts``."""
    upserts = latest_changes.filter("change_kind != 'delete'").select(
        "object_id", *EDITED_COLUMNS
    )
    # The semi-join lets a small change feed filter the table without shuffling it.
    existing = alerts.drop(*EDITED_COLUMNS).join(
        upserts.select("object_id"), "object_id", "left_semi"
    )
    return upserts.join(existing, "object_id", "left").select(*alerts.columns)


def merge_changes(table: Table, changes: DataFrame) -> DataFrame:
    """Merge a change feed of inserts, updates and deletes into an alert table in a single operation."""
    latest_changes = materialize(last_changes(changes))
    return table.update(
        latest_changes.select("object_id"),
        apply_latest_changes(table.read(), latest_changes),
    )


def decode_shapes(df: DataFrame, geometry_column: str) -> DataFrame:
    """Decode a WKB geometry column, adding ``status``, ``reason`` and ``shape`` columns."""
    return repartition_small_scan(df).select("*", fields(wkb.decode(geometry_column)))


def standardize_columns(alerts: DataFrame, columns: Columns) -> DataFrame:
    """Convert the mapped columns to their standard names and types, leaving other columns unchanged."""
    standard = Columns()
    roles = ("key", "uuid", "class_name", "date", "shape")
    alerts = repartition_small_scan(alerts).withColumnsRenamed(
        {getattr(columns, role): getattr(standard, role) for role in roles}
    )
    if dict(alerts.dtypes)[standard.shape] == "binary":
        alerts = alerts.withColumn(standard.shape, wkb.decode(standard.shape)["shape"])
    return alerts.withColumn(standard.date, col(standard.date).cast("timestamp_ntz"))


def union_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables by column name, recording each row's source table in ``name_column``."""
    tagged_dfs = (df.withColumn(name_column, lit(name)) for name, df in tables.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def alphabetical(df: DataFrame) -> DataFrame:
    return df.select(*(f"`{name}`" for name in sorted(df.columns)))
