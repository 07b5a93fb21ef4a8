"""Analyze overlapping alerts: pairwise overlaps, net area, clusters and shortest paths to the mask."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, unix_date

from landsieve.config import Rules
from landsieve.functions import regions
from landsieve.functions.attributes import alert_date, is_clearing, season
from landsieve.operators import copies, dissolve, grid, joins, timeline
from landsieve.operators.graph import components, shortest_paths
from landsieve.operators.grid import CELL, Layer
from landsieve.operators.piles import aggregate_overlaps
from landsieve.operators.skew import HotKeys
from landsieve.plans.alerts import fragments, marked_fragments
from landsieve.plans.mask import Mask
from landsieve.runtime import materialize, materialize_all


def find_self_overlaps(alerts: DataFrame) -> DataFrame:
    """Return each pair of overlapping alerts, with their intersection area and the days between them."""
    columns = ("object_id", "max_id", "day")
    alerts = alerts.withColumns({"max_id": col("object_id"), "day": alert_date()})
    (deduplicated,) = copies.align(marked_fragments(alerts, *columns))
    left, right = (
        deduplicated.layer.select(*(f"{name} AS {name}_{side}" for name in columns))
        for side in "ab"
    )
    pairs = joins.overlaps(left, right).filter("object_id_a < max_id_b")
    pairs = deduplicated.for_all_copies(deduplicated.for_all_copies(pairs, "_a"), "_b")
    return pairs.filter("object_id_a < object_id_b").selectExpr(
        "object_id_a",
        "object_id_b",
        "shared_m2 / 1e4 AS overlap_ha",
        "abs(datediff(day_a, day_b)) AS days_apart",
    )


def compute_net_area(alerts: DataFrame) -> DataFrame:
    """Return the alert count, summed area and net area (overlaps counted once) per season and class."""
    group_keys = ["season", "class_name"]
    alerts = alerts.withColumn("season", season())
    (layer,) = grid.align(fragments(alerts, *group_keys))
    return (
        alerts.selectExpr(*group_keys, "1 AS n", "0D AS summed_m2", "0D AS net_m2")
        .union(layer.rows.selectExpr(*group_keys, "0", "area_m2", "0D"))
        .union(
            dissolve.union(layer, group_keys).rows.selectExpr(
                *group_keys, "0", "0D", "area_m2"
            )
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(n) AS n_alerts"),
            expr("sum(summed_m2) / 1e4 AS summed_ha"),
            expr("least(sum(net_m2), sum(summed_m2)) / 1e4 AS net_ha"),
        )
    )


def clusters(alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster non-empty alerts into the connected components of their overlap graph.

    Returns each alert's ``cluster_id``, which is the smallest id in its cluster, and one row per
    cluster with its size, its time span and the area of its union.
    """
    (layer,) = grid.align(
        fragments(alerts, expr("object_id AS node"), alert_date().alias("day"))
    )
    clustered = layer.rows.join(
        components(dissolve.overlap_links(layer)), "node", "left"
    )
    clustered = clustered.withColumn("cluster_id", coalesce("component", "node"))
    members = clustered.filter("is_first")
    date_ranges = members.groupBy("cluster_id").agg(
        expr("count(*) AS n_alerts"),
        expr("min(day) AS first_date"),
        expr("max(day) AS last_date"),
    )
    areas = dissolve.union_area(Layer(clustered, layer.piles), ["cluster_id"])
    cluster_summary = date_ranges.join(
        areas.selectExpr("cluster_id", "union_m2 / 1e4 AS net_ha"), "cluster_id"
    )
    return members.selectExpr("node AS object_id", "cluster_id"), cluster_summary


def compute_contact_hops(alerts: DataFrame, mask: Mask) -> DataFrame:
    """Return the shortest path's hop count and origin alert for each alert connected to the mask by overlaps.

    Overlaps are materialized as edges, except in the core of a hot cell, where nearly all pairs overlap. Paths
    propagate through a core one hop at a time, each alert taking the shortest path from its overlapping neighbors.
    """
    alert_side, mask_side = copies.align(
        marked_fragments(alerts, expr("object_id AS node")), mask.fragments
    )
    nodes = alert_side.layer.select("node")
    on_mask = (
        joins.split_by_union(nodes, mask_side.layer)
        .filter("inside_m2 > 0")
        .select("node")
    )
    endpoints = nodes
    edge_condition = "a < b"
    propagate = None
    if nodes.piles:
        # No shortest path leads to an alert on the mask, so those alerts are only senders, never targets.
        on_mask, (core, periphery) = materialize(on_mask), grid.split_by_pile_cores(
            nodes
        )
        targets, endpoints = (
            Layer(part.rows.join(on_mask, "node", "left_anti"), nodes.piles)
            for part in (core, periphery)
        )
        senders = core.rows.unionByName(
            nodes.piles.only(periphery.rows).join(on_mask, "node", "left_semi")
        )
        edge_condition = "a != b"
        propagate = partial(
            _propagate_one_hop, *materialize_all(senders, targets.rows), nodes.piles
        )
    pairs = joins.join_fragment_pairs(
        endpoints.select("node AS a"), nodes.select("node AS b"), regions.shared_area
    )
    edges, on_mask = materialize_all(
        pairs.filter(f"{edge_condition} AND shared_m2 > 0").select(*CELL, "a", "b"),
        on_mask,
    )
    paths = shortest_paths(
        edges, on_mask, near=["cell_level", "cell_x", "cell_y"], leap=propagate
    )
    origin_expr = "if(hops = 1, node, origin) AS origin_id"
    return alert_side.for_all_copies(paths).selectExpr(
        "node AS object_id", "hops", origin_expr
    )


def degradation_then_clearing(alerts: DataFrame, rules: Rules) -> DataFrame:
    """Return the degradation alerts that overlap a clearing alert with a later date."""
    dated = alerts.filter("data_img IS NOT NULL").withColumn(
        "day", unix_date(alert_date())
    )
    dated = copies.marked(dated, "ogr_geometry", "day")
    degradations, clearings = copies.align(
        *(
            fragments(
                dated.filter(class_filter), "object_id", "day", *copies.DEDUP_COLUMNS
            )
            for class_filter in (~is_clearing(rules), is_clearing(rules))
        )
    )
    earlier = degradations.layer.select("object_id", "day")
    later = clearings.layer.select("object_id AS clearing", "day AS later_day", "n")
    counts = aggregate_overlaps(earlier, later, least="later_day", above="day")
    areas = joins.split_by_union(
        *timeline.pair_with_later_reports(earlier, clearings.layer), on=["day"]
    )
    return degradations.for_all_copies(
        counts.join(areas, "object_id").selectExpr(
            "object_id",
            "n AS n_clearings",
            "later_day - day AS days_to_first",
            "own_m2 / 1e4 AS own_ha",
            "inside_m2 / 1e4 AS cleared_ha",
        )
    )


def _propagate_one_hop(
    senders: DataFrame, targets: DataFrame, piles: HotKeys, reached: DataFrame
) -> DataFrame:
    """Return each target's shortest path through the already reached senders that overlap it."""
    senders = materialize(senders.join(reached, "node"))
    if senders.isEmpty():
        return reached.filter("false")
    candidate_paths = Layer(senders, piles).select(
        "node AS sender", "1L AS n", "struct(hops + 1 AS hops, origin) AS chain"
    )
    return aggregate_overlaps(
        Layer(targets, piles), candidate_paths, least="chain"
    ).select("node", "chain.*")
