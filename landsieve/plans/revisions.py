"""Reprocessing: multi-year backfills, incremental alert updates and mask revisions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, map_from_arrays, when

from landsieve.config import Rules, Tables
from landsieve.functions.attributes import is_on_or_before_cutoff
from landsieve.operators.changes import last_changes
from landsieve.plans import routing
from landsieve.plans.alerts import apply_latest_changes, union_tables, with_valid_shapes
from landsieve.plans.mask import Mask
from landsieve.plans.routing import KEPT, REMOVED, RESULT_MASK
from landsieve.plans.stages import plan_and_apply
from landsieve.runtime import materialize, repartition_small_scan, run_concurrently
from landsieve.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    alerts: DataFrame,
    features: DataFrame,
    rules: Rules,
    years: Sequence[int],
) -> None:
    """Backfill the output tables for several years, each cleaning the alerts kept by the previous year.

    Alerts are routed independently of each other, so the years are processed concurrently. The earliest
    year that does not keep an alert determines its output table.
    """
    yearly_rules = [replace(rules, year=year) for year in sorted(years)]

    def find_excluded_by_mask(rules: Rules) -> DataFrame:
        return (
            routing.route_candidates(alerts, Mask.of_year(features, rules), rules)
            .filter(f"destination != '{KEPT}'")
            .select("object_id", lit(rules.year).alias("year"), _table_name_expr(rules))
        )

    exclusions = reduce(
        DataFrame.union,
        run_concurrently(
            warehouse.spark,
            *(partial(find_excluded_by_mask, rules) for rules in yearly_rules),
        ),
    )
    earliest_exclusions = materialize(
        exclusions.groupBy("object_id").agg(
            expr("min_by(table_name, year) AS table_name")
        )
    )
    kept_table = _get_table_names(yearly_rules[-1])[KEPT]
    cutoff_exprs = []
    table_columns = {kept_table: alerts.columns}
    for year_rules, table_names in zip(
        yearly_rules, map(_get_table_names, yearly_rules)
    ):
        cutoff_exprs.append(
            when(is_on_or_before_cutoff(year_rules), table_names[REMOVED])
        )
        table_columns |= {
            table_names[REMOVED]: alerts.columns,
            table_names[RESULT_MASK]: sorted(alerts.columns),
        }
    joined = with_valid_shapes(repartition_small_scan(alerts)).join(
        earliest_exclusions, "object_id", "left"
    )
    warehouse.distribute(
        joined, coalesce("table_name", *cutoff_exprs, lit(kept_table)), table_columns
    )


def read_backfill_results(warehouse: Warehouse, years: Sequence[int]) -> DataFrame:
    """Read each alert's destination and ``exit_year`` (null if kept) from the backfill output tables."""
    sources = [(Tables().of(max(years)).kept, KEPT, "NULL")]
    for year in years:
        sources += [
            (Tables().of(year).removables, REMOVED, year),
            (Tables().of(year).result_mask, RESULT_MASK, year),
        ]
    return reduce(
        DataFrame.union,
        (
            warehouse[table_name]
            .read()
            .selectExpr(
                "object_id",
                f"'{destination}' AS destination",
                f"int({year}) AS exit_year",
            )
            for table_name, destination, year in sources
        ),
    )


def write_destinations(
    warehouse: Warehouse, alerts: DataFrame, mask: Mask, rules: Rules
) -> None:
    """Route all alerts and write the year's kept, removables and result mask tables."""
    destinations = routing.route(alerts, mask, rules).select("object_id", "destination")
    routed = with_valid_shapes(repartition_small_scan(alerts)).join(
        materialize(destinations), "object_id"
    )
    warehouse.distribute(
        routed, _table_name_expr(rules), _get_table_columns(alerts, rules)
    )


def reclean(
    warehouse: Warehouse, changes: DataFrame, mask: Mask, rules: Rules
) -> DataFrame:
    """Incrementally update the tables written by ``write_destinations``, routing only the changed alerts.

    Returns each changed alert's old and new destination, or null on the side where the alert does not exist.
    """
    table_names = _get_table_names(rules)

    def plan_moves() -> DataFrame:
        existing = union_tables(
            {
                destination: warehouse[table_name].read()
                for destination, table_name in table_names.items()
            },
            "old_destination",
        )
        latest_changes = materialize(last_changes(changes))
        upserts = latest_changes.filter("change_kind != 'delete'")
        old_rows, new_destinations = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                existing.join(
                    latest_changes.select("object_id"), "object_id", "left_semi"
                )
            ),
            lambda: routing.route(upserts, mask, rules).select(
                "object_id", "destination"
            ),
        )
        return (
            latest_changes.select("object_id")
            .join(
                with_valid_shapes(
                    apply_latest_changes(
                        old_rows.drop("old_destination"), latest_changes
                    )
                ),
                "object_id",
                "left",
            )
            .join(old_rows.select("object_id", "old_destination"), "object_id", "left")
            .join(new_destinations, "object_id", "left")
        )

    def apply_moves(moves: DataFrame) -> None:
        warehouse.update(
            moves.select("object_id"),
            {
                table_name: routing.sent_to(moves, destination).drop("old_destination")
                for destination, table_name in table_names.items()
            },
        )

    moves = plan_and_apply(
        warehouse[Tables().of(rules.year).moves], plan_moves, apply_moves
    )
    return moves.selectExpr(
        "object_id", "old_destination", "destination AS new_destination"
    )


def rerouted(
    alerts: DataFrame, old_mask: Mask, new_mask: Mask, rules: Rules
) -> DataFrame:
    """Return the alerts whose destination changes under a revised mask."""

    def get_destinations(mask: Mask, alias: str) -> DataFrame:
        return routing.route_candidates(alerts, mask, rules).selectExpr(
            "object_id", f"destination AS {alias}"
        )

    old_destinations, new_destinations = run_concurrently(
        alerts.sparkSession,
        partial(get_destinations, old_mask, "old_destination"),
        partial(get_destinations, new_mask, "new_destination"),
    )
    return (
        old_destinations.join(new_destinations, "object_id", "full")
        .fillna(KEPT)
        .filter("old_destination != new_destination")
    )


def _get_table_names(rules: Rules) -> dict[str, str]:
    tables = Tables().of(rules.year)
    return {
        KEPT: tables.kept,
        REMOVED: tables.removables,
        RESULT_MASK: tables.result_mask,
    }


def _table_name_expr(rules: Rules) -> Column:
    """Build an expression that maps a row's destination to its output table name."""
    table_names = _get_table_names(rules)
    return map_from_arrays(lit(list(table_names)), lit(list(table_names.values())))[
        col("destination")
    ].alias("table_name")


def _get_table_columns(alerts: DataFrame, rules: Rules) -> dict[str, list[str]]:
    table_names = _get_table_names(rules)
    return {
        table_name: (
            sorted(alerts.columns) if destination == RESULT_MASK else alerts.columns
        )
        for destination, table_name in table_names.items()
    }
