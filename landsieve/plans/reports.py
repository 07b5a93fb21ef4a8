"""Reports on a cleaning: totals, what other settings would do, and samples for review."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count_if, expr, lit, percentile_approx

from landsieve.config import Rules
from landsieve.functions import regions
from landsieve.functions.attributes import matches_year
from landsieve.kernels.edges import SNAP_TOLERANCE
from landsieve.operators import dissolve, grid, joins
from landsieve.plans import overlay, routing
from landsieve.plans.alerts import fragments, later, filter_through_cutoff
from landsieve.plans.mask import Mask, class_pieces, clean_polygons, explode_polygons
from landsieve.plans.routing import DESTINATIONS, KEPT, RESULT_MASK
from landsieve.runtime import materialize, repartition_small_scan, run_concurrently
from landsieve.sources.warehouse import Table

COUNT_BY_DESTINATION = [
    f"count_if(destination = '{destination}') AS n_{destination}"
    for destination in DESTINATIONS
]


def summarize_by_rule(alerts: DataFrame, mask: Mask, rules: Rules) -> DataFrame:
    """Aggregate alert counts and hectares by rule. ``outside_ha`` is null for the date rule.

    To avoid joining back to the alerts, all post-cutoff alerts (including empty geometries) are first
    counted as ``no_overlap``. Each measured alert then subtracts 1 there and adds 1 to its own rule.
    """
    removed_by_date = repartition_small_scan(
        filter_through_cutoff(alerts, rules)
    ).select(regions.measure("ogr_geometry")["area_m2"].alias("own_m2"))
    adjustments_sql = "stack(2, rule, 1, own_m2, outside_m2, 'no_overlap', -1, 0D, 0D) AS (rule, n, own_m2, outside_m2)"
    return (
        routing.assign_rules(later(alerts, rules), mask, rules)
        .selectExpr(adjustments_sql)
        .union(later(alerts, rules).selectExpr("'no_overlap'", "1", "0D", "0D"))
        .union(removed_by_date.selectExpr("'by_date'", "1", "own_m2", "NULL"))
        .groupBy("rule", routing.destination().alias("destination"))
        .agg(
            expr("sum(n) AS n_alerts"),
            expr("sum(own_m2) / 1e4 AS area_ha"),
            expr("sum(outside_m2) / 1e4 AS outside_ha"),
        )
        .filter("n_alerts > 0")
    )


def summarize_by_county(routed: DataFrame, counties: DataFrame) -> DataFrame:
    """Aggregate alert counts and hectares by recorded county and destination."""
    area_exprs = [
        f"sum(if(destination = '{destination}', area_ha, 0)) AS {destination}_ha"
        for destination in DESTINATIONS
    ]
    totals = routed.groupBy("county_id").agg(
        *map(expr, COUNT_BY_DESTINATION + area_exprs)
    )
    enriched = totals.join(
        counties.select("county_id", "county", "uf"), "county_id", "left"
    )
    return enriched.select("county_id", "county", "uf", *totals.columns[1:])


def summarize_by_month(routed: DataFrame) -> DataFrame:
    """Aggregate alert counts and hectares by image month and class, before and after cleaning."""
    return routed.groupBy(
        expr("trunc(date(data_img), 'month') AS image_month"), "class_name"
    ).agg(
        expr("count(*) AS n_before"),
        expr("sum(area_ha) AS before_ha"),
        expr("count_if(destination = 'kept') AS n_after"),
        expr("sum(if(destination = 'kept', area_ha, 0)) AS after_ha"),
    )


def sweep_thresholds(
    alerts: DataFrame,
    mask: Mask,
    rules: Rules,
    keep_pcts: Sequence[int],
    remove_pcts: Sequence[int],
) -> DataFrame:
    """Count the alerts that overlap the mask by destination for each pair of thresholds."""
    threshold_pairs = ", ".join(
        f"({keep_pct}, {remove_pct})"
        for keep_pct, remove_pct in product(keep_pcts, remove_pcts)
    )
    thresholds_sql = f"inline(array({threshold_pairs})) AS (keep_pct, remove_pct)"
    routed = (
        routing.candidates(alerts, mask, rules, "class_name")
        .selectExpr("*", thresholds_sql)
        .withColumn(
            "rule",
            routing.candidate_rule_expr(rules, ("keep_pct / 100", "remove_pct / 100")),
        )
        .select("keep_pct", "remove_pct", routing.destination().alias("destination"))
    )
    # Rows with a null destination keep every threshold pair in the result even if there are no candidates.
    placeholders = alerts.sparkSession.sql(
        f"SELECT {thresholds_sql}, string(NULL) AS destination"
    )
    return (
        routed.union(placeholders)
        .groupBy("keep_pct", "remove_pct")
        .agg(*map(expr, COUNT_BY_DESTINATION))
    )


def tolerance_sweep(
    alerts: DataFrame, mask: Mask, rules: Rules, exponents: Sequence[int]
) -> DataFrame:
    """Count the post-cutoff alerts that still intersect the mask when shrunk by 10 ** -exponent degrees."""
    alerts = later(alerts, rules)
    tolerances = {exponent: float(f"1e{-exponent}") for exponent in exponents}
    overlap_depths = overlay.measure_overlap_depths(
        alerts,
        mask,
        [tolerance for tolerance in tolerances.values() if tolerance > SNAP_TOLERANCE],
    )
    counts_sql = ", ".join(
        f"struct({exponent} AS exponent, count_if(depth IS NULL) AS n_alerts,"
        f" count_if(depth >= {tolerance if tolerance > SNAP_TOLERANCE else 0}D) AS n_candidates)"
        for exponent, tolerance in tolerances.items()
    )
    combined = overlap_depths.select("depth").union(alerts.selectExpr("double(NULL)"))
    return combined.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        "inline(counts)"
    )


def sliver_sweep(
    alerts: DataFrame, features: DataFrame, rules: Rules, thresholds_m2: Sequence[int]
) -> DataFrame:
    """For each sliver threshold, report the year's dropped polygons and count the alerts overlapping the rest.

    A polygon's ``grade`` is the largest threshold that its area exceeds. Each grade is dissolved once,
    and an alert is a candidate for every threshold up to the highest grade that it overlaps.
    """
    polygons = clean_polygons(features, replace(rules, sliver_m2=0.0))
    grade = array_max(
        F.filter(lit(list(thresholds_m2)), lambda threshold: col("area_m2") > threshold)
    ).alias("grade")
    polygons = materialize(polygons.select(grade, "area_m2", "geom"))
    graded_mask = Mask(
        grid.cut_to_grid(polygons.filter("grade IS NOT NULL").drop("area_m2"), "geom")
    )
    alert_fragments, mask_fragments = graded_mask.under(
        later(alerts, rules), "object_id"
    )
    max_grades = (
        joins.overlaps(alert_fragments, dissolve.union(mask_fragments, ["grade"]))
        .groupBy("object_id")
        .agg(expr("max(grade) AS grade"))
    )
    metrics_sql = ", ".join(
        f"""struct({threshold:d} AS sliver_m2, count_if(area_m2 <= {threshold}) AS n_dropped,
                   zeroifnull(sum(area_m2) FILTER (WHERE area_m2 <= {threshold})) / 1e4 AS dropped_ha,
                   count_if(grade >= {threshold}) AS n_candidates)"""
        for threshold in thresholds_m2
    )
    combined = polygons.select("area_m2").unionByName(
        max_grades.select("grade"), allowMissingColumns=True
    )
    return combined.selectExpr(f"array({metrics_sql}) AS figures").selectExpr(
        "inline(figures)"
    )


def kept_on_result_mask(alerts: DataFrame, mask: Mask, rules: Rules) -> DataFrame:
    """Return the kept alerts that overlap the result mask, with their total and overlapping areas."""
    routed = materialize(
        routing.route(later(alerts, rules), mask, rules).select(
            "object_id", "rule", "destination"
        )
    )
    kept_alerts, result_mask_alerts = (
        routing.get_alerts_for_destination(alerts, routed, destination, rules)
        for destination in (KEPT, RESULT_MASK)
    )
    coverage = overlay.measure_mask_coverage(
        kept_alerts, Mask(fragments(result_mask_alerts)), "object_id", "class_name"
    ).filter("inside_m2 > 0")
    return coverage.selectExpr(
        "object_id",
        "class_name",
        "own_m2 / 1e4 AS own_ha",
        "inside_m2 / 1e4 AS masked_ha",
    )


def estimate_share_quantiles(
    alerts: DataFrame, mask: Mask, rules: Rules, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the outside share by class, for alerts that overlap the mask."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        routing.candidates(alerts, mask, rules, "class_name")
        .groupBy("class_name")
        .agg(
            expr("count(*) AS n_candidates"),
            percentile_approx(
                expr("least(1D, outside_m2 / own_m2)"), probabilities
            ).alias("outside_share"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr(
            "class_name", "n_candidates", "inline(arrays_zip(pct, outside_share))"
        )
        .select("class_name", "pct", "n_candidates", "outside_share")
    )


def find_borderline_alerts(
    alerts: DataFrame, mask: Mask, rules: Rules, margin: float
) -> DataFrame:
    """Return alerts that would be rerouted if their outside share shifted by ``margin``, with both destinations."""
    candidates = routing.candidates(alerts, mask, rules, "class_name")
    for column_name, offset in (
        ("destination", 0.0),
        ("if_less", margin),
        ("if_more", -margin),
    ):
        threshold_exprs = (
            f"{rules.keep_share + offset}D",
            f"{rules.remove_share + offset}D",
        )
        candidates = candidates.withColumn(
            "rule", routing.candidate_rule_expr(rules, threshold_exprs)
        ).withColumn(column_name, routing.destination())
    return candidates.filter(
        "if_less != destination OR if_more != destination"
    ).selectExpr(
        "object_id",
        "class_name",
        "outside_m2 / own_m2 AS outside_share",
        "destination",
        "if(if_less != destination, if_less, if_more) AS other_destination",
    )


def sample_for_review(routed: DataFrame, samples_per_rule: int) -> DataFrame:
    """Return a deterministic sample stratified by rule, ranking alerts by the SHA-256 hash of their IDs."""
    alert_rules = materialize(routed.select("object_id", "rule"))
    # Spark applies the rank limit before the shuffle, so no task receives all rows for a rule.
    rank_sql = "row_number() OVER (PARTITION BY rule ORDER BY sha2(string(object_id), 256)) AS draw_no"
    sampled = alert_rules.selectExpr("*", rank_sql).filter(
        f"draw_no <= {samples_per_rule:d}"
    )
    rule_counts = alert_rules.groupBy("rule").agg(expr("count(*) AS n_in_rule"))
    return sampled.join(rule_counts, "rule").select(
        "object_id", "rule", "draw_no", "n_in_rule"
    )


def count_rows_by_stage(
    alerts: DataFrame, features: DataFrame, rules: Rules
) -> dict[str, int]:
    """Count the input and output rows of each cleaning stage."""
    mask = Mask.of_year(explode_polygons(features), rules, "class_name").stored()
    feature_counts = features.agg(
        expr("count(*) AS mask_read"),
        count_if(matches_year(rules.year)).alias("mask_of_year"),
    )
    results = run_concurrently(
        alerts.sparkSession,
        lambda: feature_counts.first().asDict(),
        lambda: {"mask_polygons": mask.fragments.filter("is_first").count()},
        lambda: {
            "mask_prepared": class_pieces(mask).rows.select("piece").distinct().count()
        },
        lambda: {"alerts_read": alerts.count()},
        lambda: routing_counts(routing.route(alerts, mask, rules)),
    )
    return {stage: n_rows for counts in results for stage, n_rows in counts.items()}


def routing_counts(routed: DataFrame) -> dict[str, int]:
    return (
        routed.selectExpr(
            "count_if(rule = 'by_date') AS removed_by_date",
            "count_if(rule NOT IN ('by_date', 'no_overlap')) AS candidates",
            *(
                f"count_if(destination = '{destination}') AS {destination}"
                for destination in DESTINATIONS
            ),
        )
        .first()
        .asDict()
    )


def audit(
    table: Table, counts: dict[str, int], seconds: float, label: str | None = None
) -> DataFrame:
    """Append a run's row counts to the audit table, then raise if the input and routed counts differ."""
    n_routed = sum(counts[destination] for destination in DESTINATIONS)
    outcome = "OK" if n_routed == counts["alerts_read"] else "FAIL"
    values_sql = ", ".join(
        f"('{stage}', {n_rows:d}L)" for stage, n_rows in counts.items()
    )
    # Omit the label on failure so that a resumed run can still append its passing audit.
    label = label if outcome == "OK" else None
    written = table.append(
        table.spark.sql(
            f"""
        SELECT inline(array({values_sql})) AS (stage, n_rows),
               current_timestamp() AS run_at, {seconds}D AS run_seconds, '{outcome}' AS outcome"""
        ),
        label,
    )
    if outcome == "FAIL":
        raise RuntimeError(
            f"{counts['alerts_read']} alerts were read, but {n_routed} were routed"
        )
    return written
