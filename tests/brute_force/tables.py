"""In-memory input tables and the reference transformations shared across jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, cached_property
from types import SimpleNamespace as Row

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import formats
from tests.brute_force.regions import BoundingBoxIndex, Region, union

CLEARING_CLASSES = {"MINERACAO", "DESMATAMENTO_CR", "DESMATAMENTO_VEG"}
KEEP_RULES = {"no_overlap", "mostly_outside", "other_class"}
PRODUCTION_TABLES = ("production_alerts", "production_mask")


class Tables:
    def __init__(self, folder: str) -> None:
        self.folder = folder

    @cache
    def stored(self, name: str) -> list[Row]:
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        geometry_columns = [
            field.name for field in table.schema if pa.types.is_list(field.type)
        ]
        return [
            Row(
                **row
                | {column: as_polygons(row[column]) for column in geometry_columns}
            )
            for row in table.to_pylist()
        ]

    @cached_property
    def alerts(self) -> list[Row]:
        return list(map(_enrich_alert, self.stored("alerts")))

    @cached_property
    def later(self) -> list[Row]:
        return [alert for alert in self.alerts if not is_on_or_before_cutoff(alert)]

    @cached_property
    def features(self) -> list[Row]:
        return list(map(_enrich_feature, self.stored("mask_features")))

    @cached_property
    def counties(self) -> dict[int, Row]:
        return {
            row.county_id: with_fields(row, region=Region.of(row.geom))
            for row in self.stored("counties")
        }

    def county_of(self, county_id: int | None) -> Row:
        return self.counties.get(county_id, Row(county=None, uf=None))

    @cached_property
    def changes(self) -> list[Row]:
        """Change records deduplicated by ``change_id`` and sorted by event time."""
        changes_by_id = {row.change_id: row for row in self.stored("alert_changes")}
        return sorted(
            map(_enrich_alert, changes_by_id.values()),
            key=lambda row: (row.changed_at, row.change_id),
        )

    @cached_property
    def last_changes(self) -> dict[int, Row]:
        return {row.object_id: row for row in self.changes}

    @cached_property
    def edited_alerts(self) -> list[Row]:
        rows = {alert.object_id: alert for alert in self.alerts} | self.last_changes
        return [
            row
            for row in rows.values()
            if getattr(row, "change_kind", None) != "delete"
        ]

    @cached_property
    def archives(self) -> list[Row]:
        """Archives in delivery order, each with its parse ``status`` and ``records``."""
        rows = []
        for row in sorted(
            self.stored("mask_archives"),
            key=lambda row: (row.delivered_at, row.archive_id),
        ):
            status, records = formats.from_archive(row.zip_bytes)
            rows.append(
                with_fields(
                    row,
                    status=status,
                    records=[
                        _enrich_feature(Row(**record)) for record in records or []
                    ],
                )
            )
        return rows

    @cached_property
    def current_archives(self) -> dict[str, Row]:
        return {
            archive.file_name: archive
            for archive in self.archives
            if archive.status == "ok"
        }

    @cache
    def mask(self, year: int = 2023) -> BoundingBoxIndex:
        return BoundingBoxIndex(of_year(self.features, year))

    @cached_property
    def delivered_mask(self) -> BoundingBoxIndex:
        return BoundingBoxIndex(
            of_year(
                record
                for archive in self.current_archives.values()
                for record in archive.records
            )
        )

    @cached_property
    def prepared(self) -> BoundingBoxIndex:
        return BoundingBoxIndex(dissolve_by_class(self.mask().rows))

    @cached_property
    def dissolved(self) -> list[Region]:
        return union_regions(self.mask().rows).pieces()

    @cached_property
    def routed(self) -> list[Row]:
        return [route(alert, self.mask()) for alert in self.alerts]

    @cached_property
    def rerouted(self) -> list[Row]:
        return [route(alert, self.delivered_mask) for alert in self.alerts]

    @cached_property
    def candidates(self) -> list[Row]:
        return [alert for alert in self.routed if alert.is_candidate]

    @cached_property
    def alert_pairs(self) -> list[tuple[Row, Row]]:
        return list(overlapping_pairs(self.alerts, lambda alert: alert.object_id))

    def reconciled(self, routed_alerts: list[Row]) -> list[Row]:
        """Return all production rows with their source ``table`` and a ``deletes`` flag for rows the cleanup removes."""
        kept_uuids = {alert.uuid for alert in sent_to(routed_alerts, "kept")}

        def should_delete(row: Row) -> bool:
            return not kept_uuids or (
                None not in kept_uuids
                and row.uuid is not None
                and row.uuid not in kept_uuids
            )

        return [
            with_fields(row, table=table, deletes=should_delete(row))
            for table in PRODUCTION_TABLES
            for row in self.stored(table)
        ]


def as_polygons(shape: list | None) -> list | None:
    return shape and [
        [[(vertex["x"], vertex["y"]) for vertex in ring] for ring in polygon]
        for polygon in shape
    ]


def with_fields(row: Row, **fields) -> Row:
    return Row(**vars(row) | fields)


def group_by(rows: Iterable, key: Callable) -> Iterable[tuple[object, list]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def hectares(rows: Iterable[Row]) -> float:
    return math.fsum(row.region.ha for row in rows)


def union_regions(rows: Iterable[Row]) -> Region:
    """Union the rows' regions, calling JTS separately for each connected component of intersecting bounding boxes."""
    index = BoundingBoxIndex(
        Row(number=number, region=row.region) for number, row in enumerate(rows)
    )
    edges = ((a.number, b.number) for a in index.rows for b in index.near(a.region))
    component_ids = connected_components([row.number for row in index.rows], edges)
    components = group_by(index.rows, lambda row: component_ids[row.number])
    parts = (union([row.region for row in members]) for _, members in components)
    return Region([polygon for part in parts for polygon in part.polygons])


def of_year(features: Iterable[Row], year: int = 2023) -> list[Row]:
    return [
        feature
        for feature in features
        if feature.class_name is None or feature.class_name.endswith(str(year))
    ]


def dissolve_by_class(features: Iterable[Row]) -> list[Row]:
    class_groups = group_by(features, lambda feature: feature.class_name)
    return [
        Row(class_name=name, region=piece)
        for name, members in class_groups
        for piece in union_regions(members).pieces()
    ]


def is_on_or_before_cutoff(alert: Row, year: int = 2023) -> bool:
    return alert.day is not None and alert.day <= date(year, 7, 31)


def route(alert: Row, mask: BoundingBoxIndex, year: int = 2023) -> Row:
    """Return the alert with its routing ``rule``, its ``destination`` and the region ``outside`` the mask."""
    outside = (
        alert.region
        if is_on_or_before_cutoff(alert, year)
        else mask.outside(alert.region)
    )
    alert = with_fields(
        alert, outside=outside, is_candidate=outside is not alert.region
    )
    rule = (
        candidate_rule(alert)
        if alert.is_candidate
        else "by_date" if is_on_or_before_cutoff(alert, year) else "no_overlap"
    )
    return with_fields(alert, rule=rule, destination=destination(rule))


def candidate_rule(
    alert: Row, keep_threshold: float = 0.95, remove_threshold: float = 0.3
) -> str:
    outside_ratio = alert.outside.ha / alert.region.ha
    conditions = {
        "covered": not alert.outside,
        "mostly_outside": outside_ratio >= keep_threshold,
        "mostly_inside": outside_ratio <= remove_threshold,
        "clearing": alert.class_name in CLEARING_CLASSES,
        "no_class": alert.class_name is None,
    }
    return next((rule for rule in conditions if conditions[rule]), "other_class")


def destination(rule: str) -> str:
    return (
        "kept"
        if rule in KEEP_RULES
        else "result_mask" if rule == "clearing" else "removed"
    )


def sent_to(routed_alerts: Iterable[Row], target: str) -> list[Row]:
    return [alert for alert in routed_alerts if alert.destination == target]


def overlapping_pairs(rows: list[Row], key: Callable) -> Iterable[tuple[Row, Row]]:
    index = BoundingBoxIndex(rows)
    return (
        (a, b)
        for a in index.rows
        for b in index.near(a.region)
        if key(a) < key(b) and a.region.overlaps(b.region)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def clip_to_tiles(regions: Iterable[Region]) -> dict[tuple[int, int], Region]:
    """Clip disjoint regions to a grid of 1/16-degree tiles."""
    tiles = defaultdict(list)
    for region in regions:
        west, south, east, north = (math.floor(16 * value) for value in region.box)
        for x in range(west, east + 1):
            for y in range(south, north + 1):
                ring = [
                    (a / 16, b / 16)
                    for a, b in ((x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y))
                ]
                tiles[x, y] += (region & Region([[ring]])).polygons
    return {tile: Region(polygons) for tile, polygons in tiles.items() if polygons}


def _enrich_alert(row: Row) -> Row:
    day = row.data_img and row.data_img.date()
    return with_fields(
        row,
        day=day,
        season=day and day.year + (day.month >= 8),
        region=Region.of(row.ogr_geometry),
    )


def _enrich_feature(row: Row) -> Row:
    regions = {
        number: Region.of([polygon]) for number, polygon in enumerate(row.geom or [], 1)
    }
    parts = {number: region for number, region in regions.items() if region.ha > 1e-4}
    return with_fields(row, parts=parts, region=union(list(parts.values())))
