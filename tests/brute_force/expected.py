"""Expected rows for each built-in query. Each public function is named after its query."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from datetime import timedelta
from itertools import count, product
from types import SimpleNamespace as Row

from tests.brute_force import formats
from tests.brute_force.compare import ANY_TEXT, Between, approx
from tests.brute_force.regions import BoundingBoxIndex, Region, union
from tests.brute_force.tables import (
    CLEARING_CLASSES,
    PRODUCTION_TABLES,
    Tables,
    clip_to_tiles,
    candidate_rule,
    dissolve_by_class,
    destination,
    with_fields,
    group_by,
    hectares,
    is_on_or_before_cutoff,
    of_year,
    overlapping_pairs,
    route,
    sent_to,
    connected_components,
    union_regions,
)

DESTINATIONS = ("kept", "removed", "result_mask")
PROBABILITY = Between(0.0, 1.0)


# End-to-end cleaning pipelines


def yearly_clean(t: Tables):
    return _rows_after_cleaning(t, t.routed)


def yearly_clean_from_archives(t: Tables):
    return _rows_after_cleaning(t, t.rerouted)


def yearly_clean_second_profile(t: Tables):
    distinct_rows = {repr(row): row for row in t.stored("savanna_alerts")}.values()
    id_counts = Counter(row.object_id for row in distinct_rows)
    for row in distinct_rows:
        polygons = [] if row.geom is None else formats.from_wkb(row.geom)
        if row.object_id is None or id_counts[row.object_id] > 1 or polygons is None:
            yield row.object_id, row.uuid, "quarantined"
        else:
            alert = with_fields(row, day=row.view_date, region=Region.of(polygons))
            yield row.object_id, row.uuid, route(alert, t.mask()).destination


def yearly_clean_restart(t: Tables):
    rows = yearly_clean(t)
    for target in ("removables", "result_mask", *PRODUCTION_TABLES):
        ids = [object_id for table, object_id, _ in rows if table == target]
        yield target, len(ids), len(set(ids))


def yearly_clean_dry_run(t: Tables):
    counts = Counter(
        (row.table, row.class_name) for row in t.reconciled(t.routed) if row.deletes
    )
    counts.update(
        ("removables", alert.class_name) for alert in sent_to(t.routed, "removed")
    )
    counts.update(
        ("result_mask", alert.class_name) for alert in sent_to(t.routed, "result_mask")
    )
    return [(*key, n) for key, n in counts.items()]


def yearly_clean_backfill(t: Tables):
    remaining = t.alerts
    for year in (2022, 2023, 2024):
        routed = [route(alert, t.mask(year), year) for alert in remaining]
        yield from (
            (alert.object_id, alert.destination, year)
            for alert in routed
            if alert.destination != "kept"
        )
        remaining = sent_to(routed, "kept")
    yield from ((alert.object_id, "kept", None) for alert in remaining)


def production_year_cycle(t: Tables):
    alerts, production = t.alerts, {
        table: t.stored(table) for table in PRODUCTION_TABLES
    }
    for year, changes in ((2023, {}), (2024, t.last_changes)):
        upserts = [
            change for change in changes.values() if change.change_kind != "delete"
        ]
        production = {
            name: [row for row in rows if row.object_id not in changes]
            for name, rows in production.items()
        }
        production["production_alerts"] += upserts
        alerts = [alert for alert in alerts if alert.object_id not in changes] + upserts
        routed = [route(alert, t.mask(year), year) for alert in alerts]
        for table, target in (
            ("removables", "removed"),
            ("result_mask", "result_mask"),
        ):
            yield from (
                (f"{table}_{year}", alert.object_id, alert.uuid)
                for alert in sent_to(routed, target)
            )
        alerts = sent_to(routed, "kept")
        kept_uuids = {alert.uuid for alert in alerts}
        for name, rows in production.items():
            production[name] = [
                row
                for row in rows
                if kept_uuids
                and (None in kept_uuids or row.uuid is None or row.uuid in kept_uuids)
            ]
    yield from (
        (name, row.object_id, row.uuid)
        for name, rows in production.items()
        for row in rows
    )


def results_publish(t: Tables):
    destinations = {
        "kept": "kept",
        "removables": "removed",
        "result_mask": "result_mask",
    }
    tables = {
        name: sent_to(t.routed, target) for name, target in destinations.items()
    } | {"prepared_mask": t.prepared.rows}
    for name, rows in tables.items():
        axes = list(
            zip(
                *(
                    point
                    for row in rows
                    for polygon in row.region.polygons
                    for point in polygon[0]
                )
            )
        )
        extent = [agg(axis) for agg in (min, max) for axis in axes] or [None] * 4
        yield name, len(rows), sum(not row.region for row in rows), hectares(
            rows
        ), *extent


def production_backup_restore(t: Tables):
    for table in PRODUCTION_TABLES:
        yield table, "before", len(t.stored(table))
        yield table, "cleaned", sum(
            row.table == table and not row.deletes for row in t.reconciled(t.routed)
        )
        yield table, "restored", len(t.stored(table))


def incremental_reclean(t: Tables):
    before = {alert.object_id: alert.destination for alert in t.routed}
    after = {object_id: target for object_id, _, target in stream_route_alerts(t)}
    return [
        (object_id, before.get(object_id), after.get(object_id))
        for object_id in t.last_changes
    ]


def reroute_after_mask_revision(t: Tables):
    transitions = (
        (old.object_id, old.destination, new.destination)
        for old, new in zip(t.routed, t.rerouted)
    )
    return [(object_id, old, new) for object_id, old, new in transitions if old != new]


# Routing


def alert_routing(t: Tables):
    for a in t.routed:
        yield a.object_id, a.rule, a.destination, *(
            (a.region.ha, a.outside.ha) if a.is_candidate else (None, None)
        )


def route_summary(t: Tables):
    for rule, alerts in group_by(t.routed, lambda alert: alert.rule):
        outside_ha = (
            None if rule == "by_date" else sum(alert.outside.ha for alert in alerts)
        )
        yield rule, destination(rule), len(alerts), hectares(alerts), outside_ha


def county_cleaning_report(t: Tables):
    for county_id, alerts in group_by(t.routed, lambda alert: alert.county_id):
        county = t.county_of(county_id)
        groups = [sent_to(alerts, target) for target in DESTINATIONS]
        yield county_id, county.county, county.uf, *map(len, groups), *map(
            hectares, groups
        )


def monthly_area_before_after(t: Tables):
    for key, alerts in group_by(
        t.routed,
        lambda alert: (alert.day and alert.day.replace(day=1), alert.class_name),
    ):
        kept_alerts = sent_to(alerts, "kept")
        yield *key, len(alerts), hectares(alerts), len(kept_alerts), hectares(
            kept_alerts
        )


def threshold_sweep(t: Tables):
    for keep_pct, remove_pct in product((90, 95, 99), (10, 20, 30, 40, 50)):
        # An area ratio equal to a threshold may round to either side of it.
        perturbed = [
            (keep_pct / 100 + epsilon, remove_pct / 100 + epsilon)
            for epsilon in (-1e-9, 1e-9)
        ]
        outcomes = [
            {
                destination(candidate_rule(alert, *thresholds))
                for thresholds in perturbed
            }
            for alert in t.candidates
        ]
        counts = (
            Between(
                outcomes.count({target}),
                sum(target in possible for possible in outcomes),
            )
            for target in DESTINATIONS
        )
        yield keep_pct, remove_pct, *counts


def tolerance_sweep(t: Tables):
    def count_candidates(depth: float) -> int:
        return sum(
            any(a.region.is_entered(f.region, depth) for f in t.mask().near(a.region))
            for a in t.candidates
        )

    return [
        (
            k,
            len(t.later),
            Between(count_candidates(1.02 * 10**-k), count_candidates(0.98 * 10**-k)),
        )
        for k in (9, 6, 5, 4, 3)
    ]


def approx_share_quantiles(t: Tables):
    for name, alerts in group_by(t.candidates, lambda alert: alert.class_name):
        shares = sorted(alert.outside.ha / alert.region.ha for alert in alerts)
        for pct in (10, 25, 50, 75, 90):
            low, high = (
                shares[math.ceil(len(shares) * rank / 100) - 1]
                for rank in (pct - 1, pct + 1)
            )
            yield name, pct, len(shares), Between(low - 1e-6, high + 1e-6)


def sliver_sweep(t: Tables):
    polygons = BoundingBoxIndex(
        Row(region=Region.of([polygon]))
        for f in of_year(t.features)
        for polygon in f.geom or []
    )
    max_areas = [
        max((p.region.ha for p in polygons.overlapping(alert.region)), default=0)
        for alert in t.later
    ]
    for threshold_m2 in (0, 1, 100, 10_000, 62_500):
        dropped = [
            polygon
            for polygon in polygons.rows
            if polygon.region.ha <= threshold_m2 / 1e4
        ]
        yield threshold_m2, len(dropped), hectares(dropped), sum(
            ha > threshold_m2 / 1e4 for ha in max_areas
        )


def kept_on_result_mask(t: Tables):
    mask_index = BoundingBoxIndex(sent_to(t.routed, "result_mask"))
    for alert in sent_to(t.routed, "kept"):
        if matches := mask_index.overlapping(alert.region):
            yield alert.object_id, alert.class_name, alert.region.ha, (
                alert.region & union_regions(matches)
            ).ha


def borderline_alerts(t: Tables):
    for a in t.candidates:
        alternatives = {
            destination(candidate_rule(a, *thresholds))
            for thresholds in ((0.94, 0.29), (0.96, 0.31))
        } - {a.destination}
        yield from (
            (
                a.object_id,
                a.class_name,
                a.outside.ha / a.region.ha,
                a.destination,
                target,
            )
            for target in alternatives
        )


def review_sample(t: Tables):
    for rule, alerts in group_by(t.routed, lambda alert: alert.rule):
        ids = sorted(
            (alert.object_id for alert in alerts),
            key=lambda key: hashlib.sha256(str(key).encode()).digest(),
        )
        yield from (
            (object_id, rule, rank, len(ids))
            for rank, object_id in enumerate(ids[:50], 1)
        )


def stage_counts(t: Tables):
    return {
        "mask_read": len(t.features),
        "mask_of_year": len(of_year(t.features)),
        "mask_polygons": sum(len(feature.parts) for feature in of_year(t.features)),
        "mask_prepared": len(t.prepared.rows),
        "alerts_read": len(t.alerts),
        "removed_by_date": len(t.alerts) - len(t.later),
        "candidates": len(t.candidates),
        **{target: len(sent_to(t.routed, target)) for target in DESTINATIONS},
    }.items()


def kept_alerts_table(t: Tables):
    return [
        (alert.object_id, alert.uuid, alert.class_name, alert.outside.ha)
        for alert in sent_to(t.routed, "kept")
    ]


def removables_table(t: Tables):
    for a in sent_to(t.routed, "removed"):
        reason = a.rule if a.rule in ("by_date", "mostly_inside") else "remainder"
        yield a.object_id, a.uuid, a.class_name, a.region.ha, reason


def result_mask_table(t: Tables):
    return [
        (a.object_id, a.uuid, a.class_name, a.data_img, a.region.ha)
        for a in sent_to(t.routed, "result_mask")
    ]


def result_mask_export(t: Tables):
    for uf, alerts in group_by(
        sent_to(t.routed, "result_mask"), lambda alert: t.county_of(alert.county_id).uf
    ):
        ids = [alert.object_id for alert in alerts]
        yield uf, len(ids), min(ids), max(ids), hectares(alerts)


def next_season_mask(t: Tables):
    added = BoundingBoxIndex(sent_to(t.routed, "result_mask"))
    for piece in union_regions(t.mask().rows + added.rows).pieces():
        gids = [
            feature.gid
            for feature in t.mask().near(piece)
            if feature.region.overlaps(piece)
        ]
        ids = [
            alert.object_id
            for alert in added.near(piece)
            if alert.region.overlaps(piece)
        ]
        yield min(gids, default=None), min(ids, default=None), len(ids), piece.ha, piece


def production_reconcile(t: Tables):
    return [
        (row.table, row.object_id, row.uuid)
        for row in t.reconciled(t.routed)
        if row.deletes
    ]


def reconcile_explanation(t: Tables):
    rules = {alert.object_id: alert.rule for alert in t.routed}
    for (table, rule), rows in group_by(
        t.reconciled(t.routed), lambda row: (row.table, rules.get(row.object_id))
    ):
        n_deleted = sum(row.deletes for row in rows)
        yield table, rule, rule and destination(rule), n_deleted, len(rows) - n_deleted


# Spatial joins and overlays of alerts with the mask


def bbox_pairs(t: Tables):
    index = BoundingBoxIndex(
        Row(gid=feature.gid, region=Region(feature.geom or []))
        for feature in of_year(t.features)
    )
    return [
        (a.object_id, f.gid)
        for a in t.alerts
        for f in index.near(Region(a.ogr_geometry or []), margin=0)
    ]


def touching_pairs(t: Tables):
    pairs = (
        (a.object_id, f.gid, a.region.contact(f.region))
        for a in t.alerts
        for f in t.mask().near(a.region)
    )
    return [pair for pair in pairs if pair[2] in ("edge", "point")]


def candidate_pairs(t: Tables):
    for a in t.candidates:
        yield from (
            (a.object_id, f.gid, (a.region & f.region).ha)
            for f in t.mask().overlapping(a.region)
        )


def top_mask_features(t: Tables):
    ranked = sorted(
        group_by(candidate_pairs(t), lambda pair: pair[1]),
        key=lambda group: (-len(group[1]), group[0]),
    )
    return [
        (rank, gid, len(pairs), sum(ha for *_, ha in pairs))
        for rank, (gid, pairs) in enumerate(ranked[:100], 1)
    ]


def candidate_split(t: Tables):
    return [
        (alert.object_id, alert.is_candidate)
        for alert in t.routed
        if not is_on_or_before_cutoff(alert)
    ]


def overlay_inside(t: Tables):
    for alert in t.candidates:
        parts = [
            alert.region & piece.region
            for piece in t.prepared.overlapping(alert.region)
        ]
        inside = union(parts)
        yield alert.object_id, len(parts), sum(
            part.ha for part in parts
        ), inside.ha, inside


def overlay_outside(t: Tables):
    return [
        (alert.object_id, alert.region.ha, alert.outside.ha, alert.outside)
        for alert in t.candidates
    ]


def outside_fractions(t: Tables):
    for alert in t.candidates:
        if areas := [piece.ha for piece in alert.outside.pieces()]:
            yield alert.object_id, len(areas), sum(areas), max(areas)


def covered_alerts(t: Tables):
    for alert in (alert for alert in t.candidates if not alert.outside):
        n_covering = sum(
            not alert.region - piece.region for piece in t.prepared.near(alert.region)
        )
        yield alert.object_id, n_covering, "single" if n_covering else "joint"


def approx_outside_share(t: Tables):
    return [
        (a.object_id, approx(a.outside.ha / a.region.ha, 0.1))
        for a in t.routed
        if a.region and not is_on_or_before_cutoff(a)
    ]


def alert_confirmation(t: Tables):
    for key, alerts in group_by(
        _compare_with_season_mask(t, 2022, 2023, 2024),
        lambda alert: (alert.season, alert.class_name),
    ):
        counts = (
            len(alerts),
            sum(a.outside is not a.region for a in alerts),
            sum(a.confirmed for a in alerts),
        )
        yield *key, *counts, hectares(alerts), hectares(alerts) - sum(
            alert.outside.ha for alert in alerts
        )


def mask_omission(t: Tables):
    alerts = BoundingBoxIndex(alert for alert in t.alerts if alert.season == 2023)
    for f in t.mask().rows:
        matches = [
            alert for alert in alerts.near(f.region) if alert.region.overlaps(f.region)
        ]
        yield f.gid, f.region.ha, (f.region & union_regions(matches)).ha, len(
            matches
        ), min((a.day for a in matches), default=None)


# Mask ingestion, preparation and analysis


def mask_archive_check(t: Tables):
    for a in t.archives:
        n_records = len(a.records) if a.status == "ok" else None
        yield a.archive_id, a.file_name, a.status, n_records, t.current_archives.get(
            a.file_name
        ) is a


def mask_import(t: Tables):
    for name, archive in t.current_archives.items():
        for record in archive.records:
            fields = (
                getattr(record, field, None)
                for field in ("class_name", "path_row", "county")
            )
            bbox = (
                [approx(value, 0) for value in Region(record.geom).box]
                if record.geom
                else [None] * 4
            )
            yield name, record.record_no, *fields, *_count_geometry_parts(
                record.geom or []
            ), *bbox


def mask_year_filter(t: Tables):
    return [
        (feature.gid, feature.class_name)
        for feature in of_year(t.stored("mask_features"))
    ]


def mask_parts_clean(t: Tables):
    for f in of_year(t.features):
        yield from (
            (f.gid, k, f.class_name, len(f.geom[k - 1]) - 1, _approx_area_m2(part))
            for k, part in f.parts.items()
        )


def mask_prepare(t: Tables):
    for p in t.prepared.rows:
        gids = [
            f.gid
            for f in t.mask().near(p.region)
            if f.class_name == p.class_name and f.region.overlaps(p.region)
        ]
        yield p.class_name, min(gids), len(gids), p.region.ha, p.region


def mask_incremental_merge(t: Tables):
    delivered = of_year(record for archive in t.archives for record in archive.records)
    for name, after in group_by(
        dissolve_by_class(t.mask().rows + delivered), lambda piece: piece.class_name
    ):
        before = [piece for piece in t.prepared.rows if piece.class_name == name]
        yield name, len(before), hectares(before), len(after), hectares(after)


def mask_tile_store(t: Tables):
    return [(*tile, region.ha) for tile, region in clip_to_tiles(t.dissolved).items()]


def mask_dissolved_area(t: Tables):
    for name, features in group_by(
        (f for f in t.features if f.parts), lambda feature: feature.class_name
    ):
        areas = [part.ha for feature in features for part in feature.parts.values()]
        yield name, len(areas), sum(areas), union_regions(features).ha


def approx_mask_area(t: Tables):
    return [
        (name, n, approx(ha, max(2, 0.02 * ha)))
        for name, n, _, ha in mask_dissolved_area(t)
    ]


def mask_class_overlaps(t: Tables):
    pairs = overlapping_pairs(t.prepared.rows, lambda piece: piece.class_name or "")
    for classes, group in group_by(
        pairs, lambda pair: (pair[0].class_name, pair[1].class_name)
    ):
        yield *classes, sum((a.region & b.region).ha for a, b in group)


def mask_yearly_increment(t: Tables):
    dated_features = (
        f
        for f in t.features
        if f.parts and re.fullmatch("[0-9]{4}", (f.class_name or "")[-4:])
    )
    cumulative = Region([])
    for year, features in sorted(
        group_by(dated_features, lambda feature: int(feature.class_name[-4:]))
    ):
        mapped, previous_ha = union_regions(features), cumulative.ha
        cumulative = union_regions(
            Row(region=piece) for piece in cumulative.pieces() + mapped.pieces()
        )
        yield year, mapped.ha, cumulative.ha - previous_ha, cumulative.ha


def mask_area_by_county(t: Tables):
    index = BoundingBoxIndex(Row(region=piece) for piece in t.dissolved)
    for county in t.counties.values():
        nearby_mask = Region(
            [piece.region.polygons[0] for piece in index.near(county.region)]
        )
        yield county.county_id, county.uf, county.region.ha, (
            county.region & nearby_mask
        ).ha


def mask_edition_diff(t: Tables):
    editions = clip_to_tiles(t.dissolved), clip_to_tiles(
        union_regions(t.delivered_mask.rows).pieces()
    )
    for tile in editions[0].keys() | editions[1].keys():
        old, new = (edition.get(tile, Region([])) for edition in editions)
        yield *tile, (old & new).ha, (old - new).ha, (new - old).ha


def mask_complexes(t: Tables):
    index = BoundingBoxIndex(t.features)
    pairs = ((a, b) for a in index.rows for b in index.near(a.region) if a.gid < b.gid)
    edges = (
        (a.gid, b.gid)
        for a, b in pairs
        if a.region.contact(b.region) in ("overlap", "edge")
    )
    components = connected_components([feature.gid for feature in index.rows], edges)
    sizes = Counter(components.values())
    return [
        (gid, component_id, sizes[component_id])
        for gid, component_id in components.items()
    ]


# Alert ingestion and analysis


def alerts_snapshot(t: Tables):
    for a in t.alerts:
        geometry_fields = (
            (None,) * 3
            if a.ogr_geometry is None
            else (len(a.region.polygons), a.region.ha, a.region)
        )
        yield a.object_id, not Region(a.ogr_geometry or []).is_valid, *geometry_fields


def date_split(t: Tables):
    return [
        (
            alert.object_id,
            alert.day,
            "removable" if is_on_or_before_cutoff(alert) else "remaining",
        )
        for alert in t.alerts
    ]


def alert_changes_merge(t: Tables):
    satellites = {alert.object_id: alert.satellite for alert in t.alerts}
    for a in t.edited_alerts:
        n_vertices = (
            None if a.ogr_geometry is None else _count_geometry_parts(a.ogr_geometry)[2]
        )
        yield a.object_id, a.uuid, a.class_name, a.data_img, a.county_id, satellites.get(
            a.object_id
        ), n_vertices


def wkb_ingest(t: Tables):
    for row in t.stored("savanna_alerts"):
        polygons = None if row.geom is None else formats.from_wkb(row.geom)
        if polygons:
            yield row.object_id, row.uuid, "ok", *_count_geometry_parts(
                polygons
            ), Region.of(polygons).ha
        else:
            status = (
                "no_geom"
                if row.geom is None
                else "undecodable" if polygons is None else "no_polygon"
            )
            yield row.object_id, row.uuid, status, None, None, None, None


def profiles_merge(t: Tables):
    savanna = [
        with_fields(
            row,
            data_img=row.view_date,
            ogr_geometry=None if row.geom is None else formats.from_wkb(row.geom),
        )
        for row in t.stored("savanna_alerts")
    ]
    columns = sorted([*vars(t.stored("alerts")[0]), "profile"])
    for profile, rows in (("alerts", t.stored("alerts")), ("savanna_alerts", savanna)):
        for ordinal, name in enumerate(columns, 1):
            n_non_null = sum(
                name == "profile" or getattr(row, name, None) is not None
                for row in rows
            )
            yield profile, name, ordinal, len(rows), n_non_null


def alert_areas(t: Tables):
    for a in t.alerts:
        areas = (
            approx(a.region.deg2, 1e-15 + 1e-9 * a.region.deg2),
            _approx_area_m2(a.region),
            a.region.ha,
        )
        yield a.object_id, *((None,) * 3 if a.ogr_geometry is None else areas)


def alert_area_by_county(t: Tables):
    counties = BoundingBoxIndex(t.counties.values())
    for a in t.alerts:
        areas = {
            county.county_id: (a.region & county.region).ha / 100
            for county in counties.overlapping(a.region)
        }
        for county_id, km2 in (areas or {None: 0.0}).items():
            is_recorded = county_id is not None and county_id == a.county_id
            yield a.object_id, county_id, approx(km2, 1e-8 + 1e-9 * km2), is_recorded


def alert_self_overlaps(t: Tables):
    for a, b in t.alert_pairs:
        yield a.object_id, b.object_id, (
            a.region & b.region
        ).ha, a.day and b.day and abs(a.day - b.day).days


def alert_net_area(t: Tables):
    for key, alerts in group_by(
        t.alerts, lambda alert: (alert.season, alert.class_name)
    ):
        yield *key, len(alerts), hectares(alerts), union_regions(alerts).ha


def alert_clusters(t: Tables):
    alerts = [alert for alert in t.alerts if alert.region]
    components = connected_components(
        [a.object_id for a in alerts],
        ((a.object_id, b.object_id) for a, b in t.alert_pairs),
    )
    for cluster_id, members in group_by(
        alerts, lambda alert: components[alert.object_id]
    ):
        dates = [alert.day for alert in members if alert.day]
        yield cluster_id, len(members), min(dates, default=None), max(
            dates, default=None
        ), union_regions(members).ha


def mask_contact_hops(t: Tables):
    edges = [
        (a.object_id, b.object_id)
        for a, b in t.alert_pairs
        if not is_on_or_before_cutoff(a) and not is_on_or_before_cutoff(b)
    ]
    edges += [(b, a) for a, b in edges]
    frontier, visited = {
        alert.object_id: alert.object_id for alert in t.candidates
    }, set()
    for hops in count(1):
        if not frontier:
            return
        yield from ((object_id, hops, origin) for object_id, origin in frontier.items())
        visited.update(frontier)
        neighbors = sorted(
            ((frontier[a], b) for a, b in edges if a in frontier and b not in visited),
            reverse=True,
        )
        frontier = {object_id: origin for origin, object_id in neighbors}


def degradation_then_clearing(t: Tables):
    pairs = [
        (a, b)
        for pair in t.alert_pairs
        for a, b in (pair, pair[::-1])
        if a.class_name not in (None, *CLEARING_CLASSES)
        and b.class_name in CLEARING_CLASSES
        and a.day
        and b.day
        and a.day < b.day
    ]
    for object_id, group in group_by(pairs, lambda pair: pair[0].object_id):
        alert, clearings = group[0][0], [clearing for _, clearing in group]
        days = min((clearing.day - alert.day).days for clearing in clearings)
        yield object_id, len(clearings), days, alert.region.ha, (
            alert.region & union_regions(clearings)
        ).ha


def class_imputation(t: Tables):
    for a in t.alerts:
        if a.class_name is None or a.day is None or a.day.year >= 2024:
            yield a.object_id, (
                None if a.class_name is None else a.class_name in CLEARING_CLASSES
            ), PROBABILITY


def confirmation_forecast(t: Tables):
    return [
        (alert.object_id, alert.confirmed, PROBABILITY)
        for alert in _compare_with_season_mask(t, 2024)
    ]


# Data quality


def key_violations(t: Tables):
    for table, column in product(
        ("alerts", "savanna_alerts", *PRODUCTION_TABLES), ("object_id", "uuid")
    ):
        for value, rows in group_by(
            t.stored(table), lambda row, column=column: getattr(row, column)
        ):
            if value is None or len(rows) > 1:
                yield table, column, None if value is None else str(value), len(
                    rows
                ), len(set(map(repr, rows)))


def validity_report(t: Tables):
    for a in t.alerts:
        if not Region(a.ogr_geometry or []).is_valid:
            yield "alerts", a.object_id, _count_geometry_parts(a.ogr_geometry)[
                2
            ], a.region.ha, ANY_TEXT
    for f in t.features:
        if not Region(f.geom or []).is_valid:
            yield "mask_features", f.gid, _count_geometry_parts(f.geom)[2], union(
                [Region.of([p]) for p in f.geom]
            ).ha, ANY_TEXT


def stored_area_audit(t: Tables):
    for alert in t.alerts:
        recorded = alert.area
        measured = alert.region.ha / 100
        if not alert.region or recorded is None or math.isnan(recorded):
            yield alert.object_id, (
                "missing" if alert.region else "no_shape"
            ), recorded, measured
        elif not 0.95 * measured <= recorded <= 1.05 * measured:
            yield alert.object_id, (
                "too_small" if recorded < measured else "too_large"
            ), recorded, measured


def duplicate_alerts(t: Tables):
    edges = [
        (a.object_id, b.object_id)
        for a, b in t.alert_pairs
        if (a.day, a.class_name) == (b.day, b.class_name)
        and not a.region - b.region
        and not b.region - a.region
    ]
    components = connected_components(
        {object_id for edge in edges for object_id in edge}, edges
    )
    sizes = Counter(components.values())
    return [
        (object_id, component_id, sizes[component_id])
        for object_id, component_id in components.items()
    ]


# Production


def reconcile_preflight(t: Tables):
    for year, table in product(range(2021, 2025), PRODUCTION_TABLES):
        kept_uuids, rows = Counter(
            alert.uuid for alert in t.alerts if not is_on_or_before_cutoff(alert, year)
        ), t.stored(table)
        n_unmatched = sum(
            row.uuid is not None and row.uuid not in kept_uuids for row in rows
        )
        yield year, table, len(rows), kept_uuids[None], n_unmatched, (
            len(rows) if not kept_uuids else 0 if kept_uuids[None] else n_unmatched
        )


def production_drift(t: Tables):
    view = {alert.object_id: alert for alert in t.alerts}
    production = dict(
        group_by(
            (row for table in PRODUCTION_TABLES for row in t.stored(table)),
            lambda row: row.object_id,
        )
    )
    for object_id in view.keys() | production.keys():
        alert, rows = view.get(object_id), production.get(object_id, [])
        findings = {
            "not_in_production": not rows,
            "not_in_view": not alert,
            "repeated": len(rows) > 1,
            "uuid_differs": alert and any(row.uuid != alert.uuid for row in rows),
            "class_differs": alert
            and any(row.class_name != alert.class_name for row in rows),
        }
        yield from (
            (object_id, finding, len(rows))
            for finding, applies in findings.items()
            if applies
        )


def history_move(t: Tables):
    history = t.stored("alert_history")
    for h in history:
        yield h.gid, h.classname, h.view_date, h.publish_month, h.areatotalkm, h.county, h.uf, h.satellite
    existing_ids = {row.gid for row in history}
    for a in (
        alert
        for alert in t.alerts
        if is_on_or_before_cutoff(alert) and alert.object_id not in existing_ids
    ):
        county = t.county_of(a.county_id)
        yield a.object_id, a.class_name, a.day, a.day.replace(
            day=1
        ), a.area, county.county, county.uf, a.satellite


# Streaming


def stream_route_alerts(t: Tables):
    upserts = (
        change for change in t.last_changes.values() if change.change_kind != "delete"
    )
    return [
        (change.object_id, change.change_id, route(change, t.mask()).destination)
        for change in upserts
    ]


def stream_county_totals(t: Tables):
    for county_id, rows in group_by(t.edited_alerts, lambda row: row.county_id):
        yield county_id, len(rows), hectares(rows)


def stream_daily_masked_area(t: Tables):
    for key, rows in group_by(
        _get_inserts(t), lambda row: (row.changed_at.date(), row.class_name)
    ):
        n_late = sum(
            row.received_at - row.changed_at > timedelta(hours=24) for row in rows
        )
        outside_ha = sum(t.mask().outside(row.region).ha for row in rows)
        yield *key, len(rows), n_late, hectares(rows), hectares(rows) - outside_ha


def stream_repeat_detections(t: Tables):
    for a, b in overlapping_pairs(_get_inserts(t), lambda row: row.change_id):
        if a.object_id != b.object_id and abs(a.changed_at - b.changed_at) <= timedelta(
            hours=720
        ):
            yield a.change_id, b.change_id, (a.region & b.region).ha


def stream_mask_import(t: Tables):
    for name, archives in group_by(t.archives, lambda archive: archive.file_name):
        current = t.current_archives.get(name, Row(archive_id=None, records=[]))
        n_rejected = sum(archive.status != "ok" for archive in archives)
        yield name, len(archives), n_rejected, current.archive_id, len(
            current.records
        ), len(of_year(current.records))


def _rows_after_cleaning(t: Tables, routed: list[Row]) -> list[tuple]:
    return [
        *(
            ("removables", alert.object_id, alert.uuid)
            for alert in sent_to(routed, "removed")
        ),
        *(
            ("result_mask", alert.object_id, alert.uuid)
            for alert in sent_to(routed, "result_mask")
        ),
        *(
            (row.table, row.object_id, row.uuid)
            for row in t.reconciled(routed)
            if not row.deletes
        ),
    ]


def _compare_with_season_mask(t: Tables, *seasons: int):
    for alert in (
        alert for alert in t.alerts if alert.region and alert.season in seasons
    ):
        outside = t.mask(alert.season).outside(alert.region)
        yield with_fields(
            alert, outside=outside, confirmed=outside.ha <= 0.3 * alert.region.ha
        )


def _get_inserts(t: Tables) -> list[Row]:
    return [change for change in t.changes if change.change_kind == "insert"]


def _count_geometry_parts(polygons: list) -> tuple[int, int, int]:
    rings = [ring for polygon in polygons for ring in polygon]
    return len(polygons), len(rings), sum(map(len, rings))


def _approx_area_m2(region: Region) -> Between:
    return approx(region.ha * 1e4, 0.01 + region.ha * 1e-5)
