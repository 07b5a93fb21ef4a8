"""Tests for the tables that queries write as a side effect."""

from __future__ import annotations

from collections import Counter

import pytest

from landsieve.sources.inputs import read
from landsieve.sources.warehouse import Warehouse
from landsieve.streaming import deliveries
from tests.brute_force.tables import Tables, connected_components
from tests.runs import QUERIES


@pytest.fixture
def run(spark, odd_folder, warehouse, monkeypatch):
    monkeypatch.setattr(Warehouse, "fresh", lambda *_: warehouse)
    return lambda name: QUERIES[name](spark, odd_folder).collect()


@pytest.mark.parametrize(
    ("name", "tables", "changed"),
    [
        ("date_split", ["remaining_alerts", "removables_2023"], []),
        ("candidate_split", ["candidates", "other_alerts"], []),
        ("overlay_inside", ["inside_mask"], ["ogr_geometry"]),
        ("overlay_outside", ["outside_mask"], ["ogr_geometry"]),
        ("review_sample", ["review_sample_2023"], []),
    ],
)
def test_returned_alerts_are_written_with_all_columns(
    spark, odd_folder, warehouse, run, name, tables, changed
):
    returned_ids = {row.object_id for row in run(name)}
    alerts = read(spark, odd_folder, "alerts")
    assert warehouse.names() == tables
    written = [warehouse[table].read().select(alerts.columns) for table in tables]
    assert all(df.dtypes == alerts.dtypes for df in written)
    actual = Counter(repr(row) for df in written for row in df.drop(*changed).collect())
    assert actual == Counter(
        repr(row)
        for row in alerts.drop(*changed).collect()
        if row.object_id in returned_ids
    )


def test_ingest_writes_shapes_and_quarantines_undecodable_rows(warehouse, run):
    ingest_report = run("wkb_ingest")
    shapes = warehouse["savanna_alerts"].read().collect()
    expected = Counter(
        (row.object_id, row.n_polygons or 0)
        for row in ingest_report
        if row.status != "undecodable"
    )
    assert Counter((row.object_id, len(row.geom or [])) for row in shapes) == expected
    quarantined = warehouse["savanna_quarantine"].read().collect()
    assert len(quarantined) == len(ingest_report) - len(shapes) > 0
    assert all(row.reason and isinstance(row.geom, bytes) for row in quarantined)


def test_every_alert_is_written_with_its_cluster(odd_folder, warehouse, run):
    run("alert_clusters")
    model = Tables(odd_folder)
    links = [(a.object_id, b.object_id) for a, b in model.alert_pairs]
    expected = connected_components(
        [alert.object_id for alert in model.alerts if alert.region], links
    )
    members = warehouse["alert_clusters"].read().select("object_id", "cluster_id")
    assert sorted(members.collect()) == sorted(expected.items())


def test_stream_writes_unreadable_archives_to_reject_table(odd_folder, warehouse, run):
    run("stream_mask_import")
    rejected = (
        warehouse[deliveries.REJECTED_ARCHIVES_TABLE]
        .read()
        .filter("reason IS NOT NULL")
        .select("archive_id", "status")
    )
    expected = [
        (row.archive_id, row.status)
        for row in Tables(odd_folder).archives
        if row.status != "ok"
    ]
    assert sorted(rejected.collect()) == sorted(expected) != []
