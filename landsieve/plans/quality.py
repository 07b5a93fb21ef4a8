"""Data quality checks for input problems that would distort a cleaning run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from landsieve.functions import regions
from landsieve.functions.attributes import alert_date
from landsieve.functions.columns import fields
from landsieve.functions.rows import digest
from landsieve.functions.shapes import BOX_FIELDS, vertex_count
from landsieve.kernels.edges import SNAP_TOLERANCE
from landsieve.operators.skew import lookup_join
from landsieve.runtime import materialize, repartition_small_scan

# Bucket size, in degrees, for comparing bounding box coordinates.
BBOX_BUCKET_SIZE = 1e-7
# Dividing an area by this gives a length, so the same bucket size applies.
BBOX_SIZE_EXPR = "(box.xmax - box.xmin + box.ymax - box.ymin)"


def key_violations(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return null and duplicate key values, with the total and distinct row count for each."""

    def unpivot_keys(name: str, df: DataFrame) -> DataFrame:
        # Wrap each value in a struct to make the join null-safe.
        stack_args = ", ".join(
            f"'{key}', struct(string(`{key}`) AS value)" for key in keys
        )
        digests = df.select(
            lit(name).alias("table_name"), digest(df).alias("row"), *keys
        )
        return digests.selectExpr(
            "table_name",
            f"stack({len(keys)}, {stack_args}) AS (column_name, key)",
            "row",
        )

    join_keys = ["table_name", "column_name", "key"]
    key_values = reduce(
        DataFrame.union, (unpivot_keys(name, df) for name, df in tables.items())
    )
    # Counting reads only the key columns. Row digests are shuffled only for the few violating keys.
    violations = (
        key_values.groupBy(*join_keys)
        .agg(expr("count(*) AS n_rows"))
        .filter("key.value IS NULL OR n_rows > 1")
    )
    return (
        lookup_join(key_values, materialize(violations), join_keys, "inner")
        .groupBy("table_name", "column_name", expr("key.value AS key_value"), "n_rows")
        .agg(expr("count(DISTINCT row) AS n_distinct_rows"))
    )


def find_invalid_shapes(
    df: DataFrame, key: str, geometry_column: str, by_polygon: bool = False
) -> DataFrame:
    """Report geometries that violate the Simple Features rules, with the reason and the area after repair.

    ``by_polygon`` repairs each polygon separately and unions the results, as mask preparation does.
    """
    validity_fields = fields(
        regions.inspect(geometry_column, sliver_m2=0.0 if by_polygon else None)
    )
    return (
        repartition_small_scan(df.select(key, geometry_column))
        .select(key, vertex_count(geometry_column).alias("n_vertices"), validity_fields)
        .filter("fault IS NOT NULL")
        .selectExpr(
            f"{key} AS feature_id",
            "n_vertices",
            "repaired_m2 / 1e4 AS repaired_ha",
            "fault AS reason",
        )
    )


def find_area_mismatches(
    alerts: DataFrame, min_ratio: float = 0.95, max_ratio: float = 1.05
) -> DataFrame:
    """Return alerts whose recorded area is missing or outside ``min_ratio`` to ``max_ratio`` times the measured area."""
    finding_expr = f"""CASE WHEN measured_km2 = 0 THEN 'no_shape'
                       WHEN recorded_km2 IS NULL OR isnan(recorded_km2) THEN 'missing'
                       WHEN recorded_km2 < {min_ratio}D * measured_km2 THEN 'too_small'
                       WHEN recorded_km2 > {max_ratio}D * measured_km2 THEN 'too_large' END AS finding"""
    return (
        repartition_small_scan(alerts)
        .select("object_id", "area", fields(regions.measure("ogr_geometry")))
        .selectExpr(
            "object_id", "area AS recorded_km2", "area_m2 / 1e6 AS measured_km2"
        )
        .selectExpr("object_id", finding_expr, "recorded_km2", "measured_km2")
        .filter("finding IS NOT NULL")
    )


def find_duplicates(alerts: DataFrame) -> DataFrame:
    """Return duplicate alerts: those with the same date and class and a spatially equal, non-empty geometry.

    Alerts are grouped by a signature of their corner vertices. Rounding error can give equal geometries
    different signatures, so the few groups with the same bounding box and area are then compared by overlay.
    """
    date_and_class = struct(alert_date().alias("day"), "class_name").alias("kind")
    signatures = materialize(
        repartition_small_scan(alerts)
        .select("object_id", date_and_class, fields(regions.describe("ogr_geometry")))
        .filter("box.xmin < box.xmax")
    )
    group_keys = ["kind", "signature"]
    groups = materialize(
        signatures.groupBy(*group_keys).agg(
            expr("min(object_id) AS first"),
            expr("count(*) AS n"),
            *(F.min(f"box.{bound}").alias(bound) for bound in BOX_FIELDS),
            expr(f"min(area / {BBOX_SIZE_EXPR}) AS thickness"),
            expr(
                f"max(2 * {SNAP_TOLERANCE} * perimeter / {BBOX_SIZE_EXPR}) AS thickness_noise"
            ),
        )
    )
    merged = (
        groups.select(*group_keys, "first", "n")
        .union(_match_duplicate_groups(groups, alerts))
        .groupBy(*group_keys)
        .agg(expr("min(first) AS first_object_id"), expr("sum(n) AS n_copies"))
    )
    duplicates = lookup_join(
        signatures, merged.filter("n_copies > 1"), group_keys, "inner"
    )
    return duplicates.select("object_id", "first_object_id", "n_copies")


def compute_column_completeness(df: DataFrame, group_column: str) -> DataFrame:
    """Return the row count and non-null count per group and column, with the column's 1-based position."""
    count_structs = ", ".join(
        f"struct('{name}' AS column_name, {ordinal} AS ordinal, count(*) AS n_rows, count(`{name}`) AS n_filled)"
        for ordinal, name in enumerate(df.columns, 1)
    )
    return (
        df.groupBy(group_column)
        .agg(expr(f"array({count_structs}) AS filled"))
        .selectExpr(group_column, "inline(filled)")
    )


def _match_duplicate_groups(groups: DataFrame, alerts: DataFrame) -> DataFrame:
    """Pair each group's key with the smallest id and size of every other group of equal date, class and geometry."""
    tolerances = dict.fromkeys(BOX_FIELDS, SNAP_TOLERANCE) | {
        "thickness": "thickness_noise"
    }
    bucketed = groups.selectExpr(
        "kind",
        "signature",
        "first",
        *(f"floor({name} / {BBOX_BUCKET_SIZE}) AS {name}" for name in tolerances),
    )
    other_groups = groups.selectExpr(
        "kind", "first AS other", "n", "thickness_noise", *tolerances
    )
    for column, tolerance in tolerances.items():
        min_bucket, max_bucket = (
            f"floor(({column} {sign} {tolerance}) / {BBOX_BUCKET_SIZE})"
            for sign in "-+"
        )
        other_groups = other_groups.withColumn(
            column, expr(f"explode(sequence({min_bucket}, {max_bucket}))")
        )
    candidates = materialize(
        bucketed.join(other_groups, ["kind", *tolerances]).filter("first != other")
    )
    if not candidates.isEmpty():
        for id_column in ("first", "other"):
            candidates = candidates.join(
                alerts.selectExpr(
                    f"object_id AS {id_column}", f"ogr_geometry AS {id_column}_shape"
                ),
                id_column,
            )
        candidates = materialize(candidates).filter(
            regions.same_region("first_shape", "other_shape")
        )
    return candidates.select("kind", "signature", "other", "n")
