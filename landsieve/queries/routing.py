"""Alert routing queries, derived output tables and reports."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from landsieve.functions import regions
from landsieve.operators.reconcile import KeepList
from landsieve.plans import production, publishing, reports, routing
from landsieve.plans.alerts import alphabetical, with_valid_shapes
from landsieve.plans.mask import Mask
from landsieve.plans.routing import KEPT
from landsieve.queries import RULES, TABLES
from landsieve.runtime import discarding_intermediates, materialize
from landsieve.sources.inputs import PRODUCTION_TABLES, read, read_tables
from landsieve.sources.warehouse import Warehouse

KEEP_PCTS = (90, 95, 99)
REMOVE_PCTS = (10, 20, 30, 40, 50)
TOLERANCE_EXPONENTS = (9, 6, 5, 4, 3)
SLIVER_SIZES_M2 = (0, 1, 100, 10_000, 62_500)
PERCENTILES = (10, 25, 50, 75, 90)
BORDERLINE_MARGIN = 0.01
REVIEW_SAMPLES_PER_RULE = 50


def alert_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alert's rule and destination, plus its total and unmasked area if it overlaps the mask.

    All output tables and reports of the cleaning job are derived from this routing.
    """
    return _read_and_route_alerts(spark, folder).selectExpr(
        "object_id",
        "rule",
        "destination",
        "if(inside_m2 > 0, own_m2 / 1e4, NULL) AS own_ha",
        "if(inside_m2 > 0, outside_m2 / 1e4, NULL) AS outside_ha",
    )


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate alert counts, total hectares and hectares outside the mask by rule.

    For removed alerts, the outside area is dropped from production even though the mask does not cover it.
    """
    return reports.summarize_by_rule(*_read_inputs(spark, folder), RULES)


def county_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate alert counts and hectares by recorded county and destination.

    Shows how cleaning affects the figures each county publishes. Each alert is attributed entirely to
    its recorded county, regardless of where its geometry lies.
    """
    return reports.summarize_by_county(
        routing.route_with_areas(*_read_inputs(spark, folder), RULES),
        read(spark, folder, "counties"),
    )


def monthly_area_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly totals per class before and after cleaning.

    Cleaning changes monthly series that are already published; the new totals include only kept alerts.
    """
    return reports.summarize_by_month(
        routing.route_with_areas(*_read_inputs(spark, folder), RULES)
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count overlapping alerts by destination for a range of keep and remove thresholds.

    Shows how sensitive routing is to the two thresholds. The overlay is computed once and reused.
    """
    return reports.sweep_thresholds(
        *_read_inputs(spark, folder), RULES, KEEP_PCTS, REMOVE_PCTS
    )


def tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts that still intersect the mask under increasingly large negative buffers.

    With noisy boundaries, a larger tolerance prevents adjacent geometries from counting as overlaps.
    Each row corresponds to a tolerance of 10 ** -exponent degrees.
    """
    return reports.tolerance_sweep(
        *_read_inputs(spark, folder), RULES, TOLERANCE_EXPONENTS
    )


def sliver_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count dropped mask polygons and remaining candidates for a range of sliver area thresholds.

    Shows whether slivers alone turn alerts into candidates, and how many a coarser mask would miss.
    """
    alerts, features = read_tables(spark, folder, "alerts", "mask_features").values()
    return reports.sliver_sweep(alerts, features, RULES, SLIVER_SIZES_M2)


def kept_on_result_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Return the kept alerts that overlap the result mask, with the overlap area in hectares.

    Routing only considers the year's mask. Once the result mask is also applied, these alerts report
    masked areas, so they should be reviewed before the next season.
    """
    return reports.kept_on_result_mask(*_read_inputs(spark, folder), RULES)


def approx_share_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the unmasked area fraction of overlapping alerts, by class.

    Compare them with the two thresholds to see whether either falls in the bulk of a class's distribution.
    """
    return reports.estimate_share_quantiles(
        *_read_inputs(spark, folder), RULES, PERCENTILES
    )


def borderline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts within one percentage point of a routing threshold, for analyst review."""
    return reports.find_borderline_alerts(
        *_read_inputs(spark, folder), RULES, BORDERLINE_MARGIN
    )


@discarding_intermediates()
def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deterministic sample of full alert records for analyst review and list the sampled alerts.

    The sample is stratified by rule, with up to 50 alerts each, so that even rare rules are reviewed
    before production is modified.
    """
    sampled_routes = materialize(
        reports.sample_for_review(
            _read_and_route_alerts(spark, folder), REVIEW_SAMPLES_PER_RULE
        )
    )
    sample_df = read(spark, folder, "alerts").join(sampled_routes, "object_id")
    return (
        Warehouse.fresh(spark, "review")[f"review_sample_{RULES.year}"]
        .replace(sample_df)
        .select(*sampled_routes.columns)
    )


@discarding_intermediates()
def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the row count of each cleaning stage to an audit table and check that the counts reconcile.

    Without this check, dropped or duplicated rows would only be detected after the deletes.
    """
    start_time = time.monotonic()
    counts = reports.count_rows_by_stage(
        read(spark, folder, "alerts"), read(spark, folder, "mask_features"), RULES
    )
    audit_df = reports.audit(
        Warehouse.fresh(spark, "audit")[TABLES.audit],
        counts,
        time.monotonic() - start_time,
    )
    return audit_df.select("stage", "n_rows")


@discarding_intermediates()
def kept_alerts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the alerts kept by the cleaning job and return each with its unmapped area in hectares.

    This is the expected content of the view after production has been reconciled.
    """
    unmapped_expr = "coalesce(outside_m2, 0) / 1e4 AS unmapped_ha"
    kept_df = routing.get_alerts_for_destination(
        read(spark, folder, "alerts"),
        _read_and_route_alerts(spark, folder),
        KEPT,
        RULES,
        unmapped_expr,
    )
    output_df = Warehouse.fresh(spark, "kept")[TABLES.kept].replace(
        with_valid_shapes(kept_df)
    )
    return output_df.select("object_id", "uuid", "class_name", "unmapped_ha")


@discarding_intermediates()
def removables_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the removed alerts with repaired geometries and return each with its area and removal reason.

    The table records what was removed from production. The reason is by_date, mostly_inside, or
    remainder for alerts that are fully covered or have no class.
    """
    removed_df = with_valid_shapes(
        routing.removables(*_read_inputs(spark, folder), RULES)
    )
    output_df = Warehouse.fresh(spark, "removables")[TABLES.removables].replace(
        removed_df
    )
    return output_df.select(
        "object_id",
        "uuid",
        "class_name",
        regions.area_ha("ogr_geometry").alias("area_ha"),
        "reason",
    )


@discarding_intermediates()
def result_mask_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clearing alerts routed to the result mask and return each with its area.

    They partially overlap the mask and are stored unclipped so that the remainder triggers no new alerts.
    """
    result_mask = alphabetical(
        with_valid_shapes(routing.result_mask(*_read_inputs(spark, folder), RULES))
    )
    output_df = Warehouse.fresh(spark, "result-mask")[TABLES.result_mask].replace(
        result_mask
    )
    area_col = regions.area_ha("ogr_geometry").alias("area_ha")
    return output_df.select("object_id", "uuid", "class_name", "data_img", area_col)


def result_mask_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the result mask as zipped shapefiles by state, then read them back and summarize their contents.

    The archives are intended for desktop GIS tools and are also compatible with the mask import. Alerts
    without a known county go into a single archive with a null ``uf``.
    """
    table = Warehouse.fresh(spark, "export")[f"{TABLES.result_mask}_shapefiles"]
    result_mask = routing.result_mask(*_read_inputs(spark, folder), RULES)
    publishing.export_by_state(table, result_mask, read(spark, folder, "counties"))
    return publishing.summarize_exported_archives(table)


@discarding_intermediates()
def next_season_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve the year's mask and the result mask together, write the combined mask, and return its polygons.

    Image interpreters use it to mask next season's imagery. The table can also be used directly as
    the mask for the cleaning job.
    """
    mask = Mask.of_year(read(spark, folder, "mask_features"), RULES, "gid").stored()
    result_mask = routing.result_mask(read(spark, folder, "alerts"), mask, RULES)
    table = Warehouse.fresh(spark, "next-season")[f"season_mask_{RULES.year + 1}"]
    return table.replace(publishing.build_combined_mask(mask, result_mask)).select(
        "first_gid",
        "first_object_id",
        "n_alerts",
        "area_ha",
        regions.wkt("geom", single_as_polygon=True).alias("geom_wkt"),
    )


@discarding_intermediates()
def production_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Delete rows with no matching kept alert from copies of the production tables and return the deleted rows.

    Rows are matched on UUID only, so rows missing from the view are also deleted. As with SQL NOT IN, a kept
    alert with a null UUID blocks all deletes, and production rows with a null UUID remain unless no alert is kept.
    """
    warehouse = Warehouse.fresh(spark, "reconcile")
    keep_list = KeepList.of(
        routing.sent_to(_read_and_route_alerts(spark, folder), KEPT)
    )
    deleted_df = production.reconcile(
        warehouse, read_tables(spark, folder, *PRODUCTION_TABLES), keep_list
    )
    return deleted_df.select("table_name", "object_id", "uuid")


def reconcile_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """Count deleted and retained production rows by their alert's routing rule, to expose UUID mismatches."""
    return production.explain_deletes(
        _read_and_route_alerts(spark, folder),
        read_tables(spark, folder, *PRODUCTION_TABLES),
    )


def _read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, Mask]:
    return read(spark, folder, "alerts"), Mask.of_year(
        read(spark, folder, "mask_features"), RULES
    )


def _read_and_route_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return routing.route(*_read_inputs(spark, folder), RULES)
