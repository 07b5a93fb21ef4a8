"""Consistency checks, write rules and archival for the production tables behind the alert view."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from landsieve.config import SEASON_END, Rules
from landsieve.functions import regions
from landsieve.functions.attributes import is_clearing, season
from landsieve.operators.changes import CHANGE_ORDER, last_changes
from landsieve.operators.reconcile import KeepList
from landsieve.operators.skew import lookup_join
from landsieve.plans.alerts import later, filter_through_cutoff, union_tables
from landsieve.plans.routing import KEPT, sent_to
from landsieve.plans.stages import plan_and_apply
from landsieve.runtime import materialize, repartition_small_scan, run_concurrently
from landsieve.sources.inputs import PRODUCTION_TABLES
from landsieve.sources.warehouse import Table, Warehouse

# Sentinel season for undated alerts, which puts them on every year's keep list.
UNBOUNDED_SEASON = 2**31 - 1


def run_preflight_check(
    alerts: DataFrame, production: Mapping[str, DataFrame], years: Sequence[int]
) -> DataFrame:
    """Count, per year and table, the rows the date cutoff alone would delete and the null uuids that would block it.

    A uuid is on a year's keep list if its latest alert belongs to a later season, so a single
    aggregation by uuid covers all years.
    """
    sources = union_tables(
        {name: df.select("uuid") for name, df in production.items()}, "table_name"
    ).unionByName(
        alerts.select(
            "uuid", coalesce(season(), lit(UNBOUNDED_SEASON)).alias("season")
        ),
        allowMissingColumns=True,
    )
    counts_by_uuid = sources.groupBy("uuid").agg(
        *(expr(f"count_if(season > {year}) AS listed_{year}") for year in years),
        *(
            expr(f"count_if(table_name = '{name}') AS rows_{i}")
            for i, name in enumerate(production)
        ),
    )
    metric_structs = ", ".join(
        f"""struct({year} AS mask_year, '{name}' AS table_name,
                   zeroifnull(sum(rows_{i})) AS n_rows,
                   zeroifnull(sum(listed_{year}) FILTER (WHERE uuid IS NULL)) AS n_null_keys,
                   zeroifnull(sum(rows_{i}) FILTER (WHERE uuid IS NOT NULL AND listed_{year} = 0)) AS n_unmatched,
                   zeroifnull(sum(listed_{year})) AS n_listed)"""
        for year in years
        for i, name in enumerate(production)
    )
    deleted_count_expr = "CASE WHEN n_listed = 0 THEN n_rows WHEN n_null_keys > 0 THEN 0 ELSE n_unmatched END AS n_deleted"
    totals = counts_by_uuid.selectExpr(
        f"array({metric_structs}) AS figures"
    ).selectExpr("inline(figures)")
    return totals.selectExpr("*", deleted_count_expr).drop("n_listed")


def reconcile(
    warehouse: Warehouse, production: Mapping[str, DataFrame], keep_list: KeepList
) -> DataFrame:
    """Write each table's retained rows to ``<name>`` and its deleted rows to ``deleted_<name>`` in one pass.

    Returns the deleted rows with their ``table_name``.
    """

    def reconcile_table(name: str, df: DataFrame) -> DataFrame:
        deleted_name = f"deleted_{name}"
        flagged = keep_list.marked(df)
        target = when(col("_goes"), deleted_name).otherwise(name)
        return warehouse.distribute(
            flagged, target, dict.fromkeys([name, deleted_name], df.columns)
        )[deleted_name]

    deleted_dfs = run_concurrently(
        warehouse.spark,
        *(partial(reconcile_table, *table) for table in production.items()),
    )
    return union_tables(dict(zip(production, deleted_dfs)), "table_name")


def explain_deletes(
    routed: DataFrame, production: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows that cleaning deletes and retains, by table and by the routing rule of each row's alert.

    Deletes match on uuid, so a row can be retained although its alert is removed, or vice versa. The rule
    is null for rows that are not in the view.
    """
    decisions = materialize(routed.select("object_id", "uuid", "rule", "destination"))
    split = KeepList.of(sent_to(decisions, KEPT)).split(
        union_tables(production, "table_name")
    )
    outcomes = union_tables(split._asdict(), "fate").select(
        "table_name", "object_id", "fate"
    )
    return (
        lookup_join(outcomes, decisions, ["object_id"])
        .groupBy("table_name", "rule", "destination")
        .agg(
            expr("count_if(fate = 'deleted') AS n_deleted"),
            expr("count_if(fate = 'surviving') AS n_surviving"),
        )
    )


def drift(alerts: DataFrame, production: Mapping[str, DataFrame]) -> DataFrame:
    """Return mismatches between the view and the production tables, one row per alert id and finding.

    A production row differs from the alert if and only if the minimum and maximum values for the id differ.
    This avoids a join, and heavily skewed ids are partially aggregated before the shuffle.
    """
    finding_by_column = {"uuid": "uuid_differs", "class_name": "class_differs"}
    select_exprs = [
        "object_id",
        *(f"struct({column}) AS {column}" for column in finding_by_column),
    ]
    production_rows = union_tables(production, "table_name").selectExpr(
        *select_exprs, "false AS in_view"
    )
    combined = production_rows.union(alerts.selectExpr(*select_exprs, "true"))
    stats_by_id = combined.groupBy("object_id").agg(
        expr("bool_or(in_view) AS in_view"),
        expr("count_if(NOT in_view) AS n_production_rows"),
        *(
            expr(f"min({column}) != max({column}) AS {finding}")
            for column, finding in finding_by_column.items()
        ),
    )
    finding_conditions = {
        "not_in_production": "n_production_rows = 0",
        "not_in_view": "NOT in_view",
        "repeated": "n_production_rows > 1",
        **{finding: f"in_view AND {finding}" for finding in finding_by_column.values()},
    }
    finding_exprs = ", ".join(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in finding_conditions.items()
    )
    findings = stats_by_id.selectExpr(
        "object_id", f"explode(array({finding_exprs})) AS finding", "n_production_rows"
    )
    return findings.filter("finding IS NOT NULL")


def rebuild_view(production: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate the production tables to one row per alert id, adding ``source_table`` and ``n_rows``.

    Keeps the most recently audited row. Ties are broken by the table listed last and then by the
    largest values, so the result does not depend on row order.
    """
    combined = union_tables(production, "source_table")
    value_columns = ", ".join(name for name in combined.columns if name != "object_id")
    table_rank_expr = (
        f"array_position(array({', '.join(map(repr, production))}), source_table)"
    )
    latest_row = expr(
        f"max(struct(date_audit AS audited, {table_rank_expr} AS table_rank, struct({value_columns}) AS row)).row AS row"
    )
    return (
        combined.groupBy("object_id")
        .agg(latest_row, expr("count(*) AS n_rows"))
        .select("object_id", "row.*", "n_rows")
    )


def write_effects(
    changes: DataFrame, production: Mapping[str, DataFrame], rules: Rules
) -> DataFrame:
    """Evaluate the write rules for each distinct change, in chronological order per alert.

    - An upserted row without a uuid keeps its previous one, or gets one derived from its id.
    - It keeps its ``date_audit`` unless the change sets one, and its ``area`` is computed from the new geometry.
    - An audited clearing is routed to production_mask, any other upserted row to
      production_alerts. ``target_table`` is null for a delete, and no values carry forward past it.
    - An alert that becomes a degradation, or stops being one, is flagged for copying to a side table.
    """
    edits = (
        repartition_small_scan(changes)
        .select("*", (regions.area_ha("ogr_geometry") / 100).alias("area"))
        .drop("ogr_geometry")
    )
    edits = materialize(edits.dropDuplicates(["change_id"]))
    existing = rebuild_view(
        {
            name: df.join(edits, "object_id", "left_semi")
            for name, df in production.items()
        }
    )

    # The existing row has no change timestamp, so it sorts first. Each delete starts a new ``life`` partition.
    def over_clause(*keys: str) -> str:
        return (
            f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(CHANGE_ORDER)})"
        )

    derived_uuid_expr = "regexp_replace(md5(string(object_id)), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '$1-$2-3$3-8$4-$5')"
    target_table_expr = "if(is_clearing AND date_audit IS NOT NULL, 'production_mask', 'production_alerts')"
    value_columns = (
        "uuid, class_name, data_img, date_audit, county_id, area, target_table"
    )
    return (
        edits.unionByName(existing, allowMissingColumns=True)
        .withColumns(
            {
                "written": expr("change_kind IS DISTINCT FROM 'delete'"),
                "is_clearing": is_clearing(rules),
                "life": expr(
                    f"count_if(change_kind = 'delete') {over_clause('object_id')}"
                ),
                "is_last": expr(f"lead(change_id) {over_clause('object_id')} IS NULL"),
            }
        )
        .withColumns(
            {
                "lacks_uuid": expr(
                    "written AND uuid IS NULL AND change_id IS NOT NULL"
                ),
                "uuid": expr(
                    f"last(if(written, uuid, NULL), true) {over_clause('object_id', 'life')}"
                ),
                "date_audit": expr(
                    f"last(if(written, date_audit, NULL), true) {over_clause('object_id', 'life')}"
                ),
            }
        )
        .withColumns(
            {
                "uuid": expr(
                    f"coalesce(uuid, if(lacks_uuid, {derived_uuid_expr}, NULL))"
                ),
                "area": expr("if(written, area, NULL)"),
                "target_table": expr(
                    f"if(written, coalesce(source_table, {target_table_expr}), NULL)"
                ),
                "is_degradation": expr("written AND is_clearing IS FALSE"),
            }
        )
        .withColumn(
            "old",
            expr(
                f"lag(struct(object_id, {value_columns}, is_degradation)) {over_clause('object_id')}"
            ),
        )
        .filter("change_id IS NOT NULL")
        .withColumn("uuid", expr("if(written, uuid, old.uuid)"))
        .selectExpr(
            "object_id",
            "change_id",
            "change_kind",
            *value_columns.split(", "),
            "lacks_uuid AND old.uuid IS NULL AS uuid_added",
            "is_degradation AND old.is_degradation IS NOT TRUE AS new_degradation",
            "old.is_degradation IS TRUE AND NOT is_degradation AS removed_degradation",
            "target_table <=> 'production_mask' AND NOT old.target_table <=> 'production_mask' AS moved_to_mask",
            "old",
            "is_last",
        )
    )


def apply_write_rules(
    warehouse: Warehouse, changes: DataFrame, audits: DataFrame, rules: Rules
) -> DataFrame:
    """Apply a change feed and its audit dates to the production tables, and return the effects.

    Previously applied changes are skipped, so the resulting tables do not depend on how the feed is
    split into consecutive batches.
    """
    columns = warehouse["production_alerts"].read().columns
    applied_changes = warehouse["applied_changes"]

    def plan_effects() -> DataFrame:
        pending = (
            changes.join(applied_changes.read(), "change_id", "left_anti")
            if applied_changes.exists()
            else changes
        )
        tables = {name: warehouse[name].read() for name in PRODUCTION_TABLES}
        return write_effects(pending.join(audits, "change_id", "left"), tables, rules)

    def apply_effects(effects: DataFrame) -> None:
        latest = effects.filter("is_last")
        upserts = {
            name: latest.filter(f"target_table = '{name}'").select(*columns)
            for name in PRODUCTION_TABLES
        }
        removed = effects.filter("removed_degradation").select("change_id", "old.*")
        events = {
            "new_degradations": effects.filter("new_degradation").select(
                "change_id", *columns
            ),
            "removed_degradations": removed.select("change_id", *columns),
            applied_changes.name: effects.select("change_id"),
        }
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.update(effects.select("change_id"), events),
            lambda: warehouse.update(latest.select("object_id"), upserts),
        )

    return plan_and_apply(warehouse["write_effects"], plan_effects, apply_effects).drop(
        "old", "is_last"
    )


def merge_edits(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge each alert's latest change into ``alerts`` and ``production_alerts``, bypassing the write rules."""
    latest = materialize(last_changes(changes))
    upserts = latest.filter("change_kind != 'delete'")
    rows_by_table = {
        "alerts": upserts,
        "production_alerts": upserts,
        "production_mask": upserts.filter("false"),
    }
    warehouse.update(
        latest.select("object_id"),
        {
            name: rows_by_table[name].to(warehouse[name].read().schema)
            for name in rows_by_table
        },
    )


def build_time_series(
    alerts: DataFrame, history: DataFrame, counties: DataFrame
) -> DataFrame:
    """Aggregate the count and recorded area (square kilometers) of dated alerts by month, state and class.

    Includes the season-to-date area and the area for the same month of the previous year.
    History rows are deduplicated and included only for alerts that are no longer in the view.
    """
    current = lookup_join(
        alerts, counties.select("county_id", "uf"), ["county_id"]
    ).selectExpr(
        "date(data_img) AS day", "uf", "class_name", "area", "false AS from_history"
    )
    archived = history.join(
        alerts.selectExpr("object_id AS gid"), "gid", "left_anti"
    ).distinct()
    monthly_totals = (
        current.union(
            archived.selectExpr("view_date", "uf", "classname", "areatotalkm", "true")
        )
        .filter("day IS NOT NULL")
        .groupBy(expr("trunc(day, 'month') AS image_month"), "uf", "class_name")
        .agg(
            expr("count(*) AS n_alerts"),
            expr("count_if(from_history) AS n_from_history"),
            expr("sum(if(abs(area) < double('inf'), area, 0)) AS area_km2"),
        )
    )
    partition_clause = "PARTITION BY uf, class_name"
    season_expr = f"year(image_month) + int(month(image_month) > {SEASON_END[0]})"
    prior_year_frame = "ORDER BY 12 * year(image_month) + month(image_month) RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    return monthly_totals.selectExpr(
        "*",
        f"sum(area_km2) OVER ({partition_clause}, {season_expr} ORDER BY image_month) AS season_km2",
        f"coalesce(sum(area_km2) OVER ({partition_clause} {prior_year_frame}), 0) AS year_before_km2",
    )


def move_to_history(
    current: Table, history: Table, counties: DataFrame, rules: Rules
) -> DataFrame:
    """Move the alerts up to the cutoff date into the history table, and return that table.

    History is written first and existing ids are skipped, so an interrupted run neither loses nor duplicates rows.
    """
    alerts = current.read()
    existing_history = history.read()
    to_archive = (
        filter_through_cutoff(alerts, rules)
        .drop("ogr_geometry")
        .withColumnsRenamed(
            {"object_id": "gid", "class_name": "classname", "area": "areatotalkm"}
        )
    )
    new_rows = (
        lookup_join(
            to_archive, counties.select("county_id", "county", "uf"), ["county_id"]
        )
        .join(existing_history.select("gid").distinct(), "gid", "left_anti")
        .selectExpr(
            "*",
            "date(data_img) AS view_date",
            "trunc(date(data_img), 'month') AS publish_month",
        )
    )
    updated_history = history.append(new_rows.to(existing_history.schema))
    current.replace(repartition_small_scan(later(alerts, rules)))
    return updated_history
