"""Accuracy metrics for alerts against the yearly mask: confirmed alerts and undetected clearings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from landsieve.config import Rules
from landsieve.functions.attributes import alert_date, matches_year, season
from landsieve.operators import copies, grid, joins
from landsieve.operators.piles import aggregate_overlaps
from landsieve.plans.alerts import fragments, marked_fragments
from landsieve.plans.mask import grounds, marked_grounds


def measure_against_season_mask(
    alerts: DataFrame,
    features: DataFrame,
    rules: Rules,
    seasons: Sequence[int],
    *extra_cols: str,
) -> DataFrame:
    """Measure each non-empty alert in the given seasons against its own season's mask.

    An alert is ``confirmed`` if it overlaps the mask and at most ``rules.remove_share`` of its area lies outside it.
    """
    alerts = alerts.withColumn("season", season()).filter(col("season").isin(*seasons))
    feature_seasons = array_compact(
        array(*(when(matches_year(year), year) for year in seasons))
    )
    layers = grid.align(
        fragments(alerts, "object_id", "season", *extra_cols),
        grounds(features, rules, explode(feature_seasons).alias("season")),
    )
    confirmed_expr = (
        f"inside_m2 > 0 AND outside_m2 <= own_m2 * {rules.remove_share}D AS confirmed"
    )
    return joins.split_by_union(*layers, on=["season"]).selectExpr("*", confirmed_expr)


def confirmation_stats(
    alerts: DataFrame, features: DataFrame, rules: Rules, seasons: Sequence[int]
) -> DataFrame:
    """Return alert counts and areas per season and class, both in total and as confirmed by the season's mask."""
    return (
        measure_against_season_mask(alerts, features, rules, seasons, "class_name")
        .groupBy("season", "class_name")
        .agg(
            expr("count(*) AS n_alerts"),
            expr("count_if(inside_m2 > 0) AS n_overlapping"),
            expr("count_if(confirmed) AS n_confirmed"),
            expr("sum(own_m2) / 1e4 AS area_ha"),
            expr("sum(inside_m2) / 1e4 AS inside_ha"),
        )
    )


def omission_stats(alerts: DataFrame, features: DataFrame, rules: Rules) -> DataFrame:
    """Return the season's alerted area, alert count and first alert date for each non-empty mask feature of the year."""
    alert_fragments = marked_fragments(
        alerts.filter(season() == rules.year), "object_id", alert_date().alias("day")
    )
    aligned_alerts, aligned_features = copies.align(
        alert_fragments, marked_grounds(features, rules)
    )
    layers = aligned_features.layer.select("gid"), aligned_alerts.layer.select(
        "object_id", "n", "day"
    )
    overlap_stats = aggregate_overlaps(*layers, least="day")
    return aligned_features.for_all_copies(
        joins.split_by_union(*layers).join(overlap_stats, "gid", "left")
    ).selectExpr(
        "gid",
        "own_m2 / 1e4 AS area_ha",
        "inside_m2 / 1e4 AS alerted_ha",
        "coalesce(n, 0) AS n_alerts",
        "day AS first_alert_date",
    )
