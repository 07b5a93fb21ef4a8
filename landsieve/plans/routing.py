"""Assign a rule and a destination to every alert.

Alerts are routed whole and never clipped, so routing needs only two areas per alert. All rules are
evaluated from these in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from landsieve.config import Rules
from landsieve.functions import regions
from landsieve.functions.attributes import is_clearing
from landsieve.kernels.edges import SNAP_TOLERANCE
from landsieve.operators.selection import filter_by_keys
from landsieve.plans import overlay
from landsieve.plans.alerts import later, filter_through_cutoff
from landsieve.plans.mask import Mask
from landsieve.runtime import materialize, repartition_small_scan
from landsieve.sources.warehouse import Warehouse

KEPT, REMOVED, RESULT_MASK = DESTINATIONS = ("kept", "removed", "result_mask")
AREAS = ("own_m2", "inside_m2", "outside_m2")

# Maps each rule to its destination. Rules are listed in evaluation order.
DESTINATION_OF = {
    "by_date": REMOVED,
    "no_overlap": KEPT,
    "covered": REMOVED,
    "mostly_outside": KEPT,
    "mostly_inside": REMOVED,
    "clearing": RESULT_MASK,
    "no_class": REMOVED,
    "other_class": KEPT,
}


def route(alerts: DataFrame, mask: Mask, rules: Rules) -> DataFrame:
    """Add ``rule``, ``destination``, ``own_m2``, ``inside_m2`` and ``outside_m2`` to the alerts.

    The areas are null for empty geometries and for alerts removed by date, whose geometries are not read.
    """
    null_areas = (f"double(NULL) AS {column_name}" for column_name in AREAS)
    removed_by_date = filter_through_cutoff(alerts, rules).selectExpr(
        "*", *null_areas, "'by_date' AS rule"
    )
    return (
        _route_after_cutoff(alerts, mask, rules)
        .union(removed_by_date)
        .withColumn("destination", destination())
    )


def route_with_areas(alerts: DataFrame, mask: Mask, rules: Rules) -> DataFrame:
    """Route alerts like ``route``, but drop the geometry column and add ``area_ha`` for every alert."""
    area_ha = regions.area_ha("ogr_geometry").alias("area_ha")
    removed_by_date = repartition_small_scan(
        filter_through_cutoff(alerts, rules)
    ).select("*", expr("'by_date' AS rule"), area_ha)
    post_cutoff = _route_after_cutoff(alerts, mask, rules).selectExpr(
        "*", "coalesce(own_m2, 0) / 1e4 AS area_ha"
    )
    routed = post_cutoff.unionByName(removed_by_date, allowMissingColumns=True)
    return routed.withColumn("destination", destination()).drop("ogr_geometry")


def candidates(alerts: DataFrame, mask: Mask, rules: Rules, *columns: str) -> DataFrame:
    """Return the ID, the three areas and ``columns`` for the post-cutoff alerts that overlap the mask."""
    return _compute_areas(later(alerts, rules), mask, rules, *columns).filter(
        "inside_m2 > 0"
    )


def route_candidates(alerts: DataFrame, mask: Mask, rules: Rules) -> DataFrame:
    """Return the candidates with their ``rule`` and ``destination``. Other post-cutoff alerts are implicitly kept."""
    overlapping = assign_rules(later(alerts, rules), mask, rules).filter(
        "inside_m2 > 0"
    )
    return overlapping.withColumn("destination", destination())


def assign_rules(alerts: DataFrame, mask: Mask, rules: Rules) -> DataFrame:
    """Return the ID, class, areas and ``rule`` of each non-empty alert, regardless of its date."""
    return _compute_areas(alerts, mask, rules, "class_name").withColumn(
        "rule", _spatial_rule_expr(rules)
    )


def split_candidates(
    warehouse: Warehouse, alerts: DataFrame, mask: Mask, rules: Rules
) -> list[DataFrame]:
    """Write the post-cutoff alerts to two tables, split by whether they overlap the mask, and return both."""
    overlapping = materialize(
        candidates(alerts, mask, rules).selectExpr("object_id", "true AS is_candidate")
    )
    flagged = repartition_small_scan(later(alerts, rules)).join(
        overlapping, "object_id", "left"
    )
    target_table = expr("if(is_candidate, 'candidates', 'other_alerts')")
    written = warehouse.distribute(
        flagged,
        target_table,
        dict.fromkeys(["candidates", "other_alerts"], alerts.columns),
    )
    return list(written.values())


def candidate_rule_expr(
    rules: Rules, threshold_exprs: tuple[str, str] | None = None
) -> Column:
    """Build the rule expression for candidates. ``threshold_exprs`` overrides the keep and remove shares with SQL."""
    keep_share, remove_share = threshold_exprs or (
        f"{rules.keep_share}D",
        f"{rules.remove_share}D",
    )
    return (
        when(expr("outside_m2 = 0"), "covered")
        .when(expr(f"outside_m2 >= own_m2 * ({keep_share})"), "mostly_outside")
        .when(expr(f"outside_m2 <= own_m2 * ({remove_share})"), "mostly_inside")
        .when(is_clearing(rules), "clearing")
        .when(expr("class_name IS NULL"), "no_class")
        .otherwise("other_class")
    )


def destination() -> Column:
    """Build an expression that maps a row's ``rule`` to its destination."""
    when_clauses = " ".join(
        f"WHEN '{rule}' THEN '{target}'" for rule, target in DESTINATION_OF.items()
    )
    return expr(f"CASE rule {when_clauses} END")


def sent_to(routed: DataFrame, target: str) -> DataFrame:
    """Filter routed alerts to one destination and drop the routing columns."""
    return routed.filter(f"destination = '{target}'").drop(
        "rule", "destination", *AREAS
    )


def get_alerts_for_destination(
    alerts: DataFrame,
    routed: DataFrame,
    target: str,
    rules: Rules,
    *columns: str,
    by_place: bool = False,
) -> DataFrame:
    """Return the full alert rows for one destination, with ``rule`` and ``columns`` from ``routed``.

    Alerts removed by date skip the join, so their geometries are not shuffled. ``by_place`` avoids that
    shuffle for all alerts: both inputs must have the alerts' materialized ``_row_no``, and no columns are added.
    """
    if by_place:
        eligible = alerts if target == REMOVED else later(alerts, rules)
        return repartition_small_scan(
            filter_by_keys(eligible, sent_to(routed, target).select("_row_no"))
        )
    assignments = routed.filter(
        f"destination = '{target}' AND rule != 'by_date'"
    ).selectExpr("object_id", "rule", *columns)
    matched = (
        repartition_small_scan(later(alerts, rules))
        .join(assignments, "object_id")
        .select(*alerts.columns, *assignments.columns[1:])
    )
    if target != REMOVED:
        return matched
    return matched.unionByName(
        repartition_small_scan(filter_through_cutoff(alerts, rules)).selectExpr(
            "*", "'by_date' AS rule"
        ),
        allowMissingColumns=True,
    )


def removables(alerts: DataFrame, mask: Mask, rules: Rules) -> DataFrame:
    """Return the removed alerts with their removal ``reason``: by_date, mostly_inside or remainder."""
    reason_sql = "if(rule IN ('by_date', 'mostly_inside'), rule, 'remainder') AS reason"
    removed = get_alerts_for_destination(
        alerts, route_candidates(alerts, mask, rules), REMOVED, rules
    )
    return removed.selectExpr("*", reason_sql).drop("rule")


def result_mask(alerts: DataFrame, mask: Mask, rules: Rules) -> DataFrame:
    """Return the alerts routed to the result mask. Only clearings are eligible, so only they are measured."""
    clearings = alerts.filter(is_clearing(rules))
    return get_alerts_for_destination(
        clearings, route_candidates(clearings, mask, rules), RESULT_MASK, rules
    ).drop("rule")


def _spatial_rule_expr(rules: Rules) -> Column:
    return when(expr("inside_m2 > 0"), candidate_rule_expr(rules)).otherwise(
        "no_overlap"
    )


def _route_after_cutoff(alerts: DataFrame, mask: Mask, rules: Rules) -> DataFrame:
    post_cutoff = later(alerts, rules)
    rule = _spatial_rule_expr(rules).alias("rule")
    return post_cutoff.join(
        _compute_areas(post_cutoff, mask, rules), "object_id", "left"
    ).select(*alerts.columns, *AREAS, rule)


def _compute_areas(
    alerts: DataFrame, mask: Mask, rules: Rules, *columns: str
) -> DataFrame:
    """Compute the areas of non-empty alerts, treating an overlap depth below the tolerance as no overlap."""
    if rules.tolerance <= SNAP_TOLERANCE:
        return overlay.measure_mask_coverage(alerts, mask, "object_id", *columns)
    mask = mask.stored()
    overlap_depths = overlay.measure_overlap_depths(alerts, mask, [rules.tolerance])
    return (
        overlay.measure_mask_coverage(alerts, mask, "object_id", *columns)
        .join(overlap_depths, "object_id", "left")
        .selectExpr(
            "object_id",
            *columns,
            "own_m2",
            "if(depth > 0, inside_m2, 0) AS inside_m2",
            "if(depth > 0, outside_m2, own_m2) AS outside_m2",
        )
    )
