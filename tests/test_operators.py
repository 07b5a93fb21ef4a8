"""Operator tests, focused on scalability guarantees: bounded task sizes and efficient query plans."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size, spark_partition_id

from landsieve.config import Rules, TuningSetting
from landsieve.functions.rows import digest
from landsieve.operators import copies, dissolve, graph, grid, skew
from landsieve.operators.grid import CELL
from landsieve.operators.reconcile import KeepList
from landsieve.plans import mask, quality, repeats, routing
from landsieve.plans.mask import Mask
from landsieve.runtime import materialize
from landsieve.sources.inputs import read
from landsieve.streaming import inserts
from tests.brute_force.regions import Region
from tests.brute_force.tables import (
    Tables,
    as_polygons,
    is_on_or_before_cutoff,
    connected_components,
)
from tests.sketches import ORIGIN, box, rect_ring, ring, shape_array

RULES = Rules()


def session_with_limits(spark, **limits):
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(TuningSetting[name].key, value)
    return session


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def shapes(spark, geometries: list):
    return table(spark, node=range(len(geometries)), geom=shape_array(geometries))


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_dense_cell_is_split_until_within_fragment_limit(spark):
    dense = [
        box(x / 2, y / 2, x / 2 + 0.3, y / 2 + 0.3)
        for x in range(40)
        for y in range(40)
    ]
    (layer,) = grid.align(
        grid.cut_to_grid(
            shapes(session_with_limits(spark, CELL_FRAGMENTS=50), dense), "geom"
        )
    )
    assert not layer.piles
    assert layer.rows.groupBy(*CELL).count().agg(F.max("count")).first()[0] <= 50
    n_first, area = layer.rows.selectExpr(
        "count_if(is_first)", "sum(area_m2) / 1e4"
    ).first()
    assert (n_first, area) == (
        len(dense),
        pytest.approx(sum(Region(shape).ha for shape in dense)),
    )


def test_hotspot_is_unioned_and_linked_by_tree_reduction(spark):
    overlapping = [
        box(x, 1, x + 9 + k / 200, 12 - k / 100) for x in (1, 16) for k in range(150)
    ]
    (layer,) = grid.align(
        grid.cut_to_grid(
            shapes(session_with_limits(spark, CELL_FRAGMENTS=8), overlapping), "geom"
        )
    )
    assert layer.piles.most > dissolve.UNIONS_PER_MERGE
    assert (
        dissolve.collect_stacks(layer).agg(F.max(size("outlines"))).first()[0]
        <= dissolve.UNIONS_PER_MERGE
    )

    widths = [0, *(9 + k / 200 for k in range(150))]
    strips = [
        box(x + widths[k], 1, x + widths[k + 1], 12 - k / 100)
        for x in (1, 16)
        for k in range(150)
    ]
    assert dissolve.union_area(layer, []).first()[0] / 1e4 == pytest.approx(
        sum(Region(strip).ha for strip in strips)
    )
    links = dissolve.overlap_links(layer).collect()
    assert len(links) < 2 * len(overlapping)
    assert Counter(connected_components(range(300), links).values()) == {
        0: 150,
        150: 150,
    }


def test_duplicate_geometries_are_processed_once_and_share_the_result(tight_spark):
    marked_df = copies.marked(
        shapes(tight_spark, [box(30, 1, 35, 5)] * 40 + [box(1, 1, 2, 2)]), "geom"
    )
    (distinct,) = copies.align(grid.cut_to_grid(marked_df, "geom"))
    fragment_counts = distinct.layer.rows.groupBy("node").agg(
        expr("count(*) AS n_fragments")
    )
    assert dict(fragment_counts.collect()) == {0: 2, 40: 1}
    assert dict(distinct.for_all_copies(fragment_counts).collect()) == {
        **dict.fromkeys(range(40), 2),
        40: 1,
    }


def test_piece_spanning_thousands_of_cells_is_polygonized_from_its_boundary(
    spark, monkeypatch
):
    large_shape = [[rect_ring(1, 1, 2400, 1900), rect_ring(500, 500, 600, 700)[::-1]]]
    fragments = grid.cut_stored(
        shapes(spark, [large_shape, box(-9, -9, -5, -5)]), "geom"
    )
    assert len(fragments.inputFiles()) > 3 and fragments.filter("is_first").count() == 2
    pieces = dissolve.pieces(*grid.align(fragments))
    assert pieces.rows.count() > 4000 > 5 * dissolve.boundary_paths(pieces).count()
    _, largest = dissolve.piece_polygons(pieces).orderBy("area_m2").collect()
    assert [list(map(len, polygon)) for polygon in largest.shape] == [[5, 5]]
    assert Region(as_polygons(largest.shape)).is_valid
    assert largest.area_m2 / 1e4 == pytest.approx(Region(large_shape).ha)

    monkeypatch.setattr(dissolve, "ROW_BYTES", 10_000)
    with pytest.raises(ValueError, match="no row can hold"):
        dissolve.piece_polygons(pieces)


def test_large_alert_is_split_across_tasks_and_preserves_total_area(spark, monkeypatch):
    large = box(1, 1, 2400, 1900)
    mask_shape = box(100, 100, 300, 200)
    n_tasks = []
    cut_finer = grid._cut_finer
    monkeypatch.setattr(
        grid,
        "_cut_finer",
        lambda coarse: n_tasks.append(count_nonempty_partitions(coarse))
        or cut_finer(coarse),
    )
    alerts = shapes(spark, [large]).selectExpr(
        "node AS object_id", "geom AS ogr_geometry", "'any' AS class_name"
    )
    (result,) = routing.assign_rules(
        alerts, Mask.prepared(shapes(spark, [mask_shape])), RULES
    ).collect()
    assert n_tasks[0] > 1
    assert (result.own_m2 / 1e4, result.inside_m2 / 1e4) == pytest.approx(
        (Region(large).ha, Region(mask_shape).ha)
    )


def test_large_alert_is_split_across_tasks_before_self_join(spark, monkeypatch):
    large = box(1, 1, 2400, 1900)
    small = box(100, 100, 300, 200)
    n_tasks = []
    cut_finer = grid._cut_finer
    monkeypatch.setattr(
        grid,
        "_cut_finer",
        lambda coarse: n_tasks.append(count_nonempty_partitions(coarse))
        or cut_finer(coarse),
    )
    alerts = shapes(spark, [large, small]).selectExpr(
        "node AS object_id",
        "geom AS ogr_geometry",
        "TIMESTAMP_NTZ '2024-01-01' AS data_img",
    )
    (pair,) = repeats.find_self_overlaps(alerts).collect()
    assert n_tasks[0] > 1
    assert pair.overlap_ha == pytest.approx(Region(small).ha)


def count_nonempty_partitions(df) -> int:
    return df.select(spark_partition_id()).distinct().count()


@pytest.mark.parametrize("drift", [0, 1e-4])
def test_colocated_inserts_join_only_across_adjacent_time_buckets(spark, drift):
    entries = shapes(
        spark, [box(1, 1, 9 + k * drift, 9) for k in range(1500)]
    ).selectExpr(
        "node AS change_id",
        "node AS object_id",
        "geom AS ogr_geometry",
        "TIMESTAMP_NTZ '2000-01-01' + node * INTERVAL 31 DAYS AS changed_at",
    )
    footprints = materialize(inserts.entered_ground(entries, 720))
    assert 1500 <= inserts.find_nearby_pairs(footprints, footprints).count() <= 3 * 1500


def test_connected_components_of_chain_and_star_exceeding_task_limit(spark):
    chain = np.random.default_rng(1).permutation(400).tolist()
    links = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(500, 700)),
        (-5, 2**62),
        (-5, 2**62),
    ]
    a, b = zip(*links)
    actual = graph.components(
        table(session_with_limits(spark, TASK_LINKS=100), a=a, b=b)
    )
    assert dict(actual.collect()) == connected_components({*a, *b}, links)


def test_shortest_paths_cross_blocks_and_skip_idle_blocks(spark, monkeypatch):
    original_follow = graph._follow_chains

    def follow_if_reached(links: pa.Table, starts: pa.Table) -> pa.Table:
        if not len(starts):
            raise RuntimeError("an idle block was shuffled")
        return original_follow(links, starts)

    monkeypatch.setattr(graph, "_follow_chains", follow_if_reached)
    session = session_with_limits(spark, TASK_LINKS=25)
    links = table(session, a=[*range(60), 70], b=[*range(1, 61), 71])
    actual = graph.shortest_paths(
        links, table(session, node=[20, 0, 99]), near=["a"]
    ).collect()
    expected_chain = {
        (node, min(node, abs(node - 20)) + 1, 0 if node <= 10 else 20)
        for node in range(61)
    }
    assert set(map(tuple, actual)) == expected_chain | {(99, 1, 99)}


def test_lookup_join_salts_hot_keys_and_broadcasts_only_small_tables(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "REPEATS_PER_STEP", 4)
    session = session_with_limits(spark, KEY_ROWS=50, TASK_BYTES=1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = materialize(
        session.range(2000).selectExpr("id AS key", "string(id) AS name")
    )
    assert "BroadcastHashJoin" in capture_plan(
        skew.lookup_join(df, lookup_df, ["key"]), capsys
    )

    session.conf.set(TuningSetting.BROADCAST_BYTES.key, 100)
    salted = skew.lookup_join(df, lookup_df, ["key"])
    assert re.search(r"Left keys \[2\]: \[key#\w+, salt#", capture_plan(salted, capsys))
    assert Counter(salted.collect()) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )
    bucket_sizes = (
        skew.HotKeys.find(df, ["key"], 50)
        .scatter(df, ["id"])
        .groupBy("key", "salt")
        .count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] < 100


@pytest.mark.parametrize("kept", [[], ["a"], ["a", "a", "z"], ["a", None], [None]])
def test_keep_list_matches_sql_not_in_semantics(spark, kept):
    kept = pa.table({"uuid": pa.array(kept, pa.string())})
    production = pa.table({"uuid": ["a", "A", "b", "b", "", None]})
    expected_deleted = Counter(
        duckdb.sql("FROM production WHERE uuid NOT IN (FROM kept)").fetchall()
    )
    split = KeepList.of(spark.createDataFrame(kept)).split(
        spark.createDataFrame(production)
    )
    assert Counter(split.deleted.collect()) == expected_deleted
    assert split.surviving.count() == len(production) - expected_deleted.total()


def test_digest_distinguishes_nulls_and_nesting(spark):
    a = rect_ring(0, 0, 9, 9)
    b = rect_ring(1, 1, 2, 2)
    c = rect_ring(3, 3, 4, 4)
    geometries = [[[a, b], [c]], [[a], [b, c]], [[a], [b], [c]], [], None, None, None]
    df = table(
        spark,
        x=[*"xxxxx", None, None],
        y=[*[None] * 5, "x", "x"],
        geom=shape_array(geometries),
    )
    assert df.select(digest(df)).distinct().count() == 6


def test_duplicates_match_only_within_rounding_tolerance(spark):
    perturbed = [
        [[ring((0, 0), (4, 0), (3 + degrees * 2**10, 3), (0, 4))]]
        for degrees in (0, 0, 6e-10, 6e-10, 6e-9)
    ]
    alerts = shapes(spark, perturbed).toDF("object_id", "ogr_geometry")
    actual = quality.find_duplicates(
        alerts.selectExpr("*", "date(NULL) AS data_img", "string(NULL) AS class_name")
    )
    assert sorted(actual.collect()) == [(object_id, 0, 4) for object_id in range(4)]


def test_routing_prunes_scans_and_uses_only_equi_joins(spark, sample_folder, capsys):
    alerts = read(spark, sample_folder, "alerts")
    features = read(spark, sample_folder, "mask_features")
    assert "StringEndsWith(class_name,2023)" in capture_plan(
        grid.cut_to_grid(mask.of_year(features, RULES), "geom"), capsys
    )
    plan = capture_plan(
        routing.route(alerts, Mask.of_year(features, RULES), RULES).select(
            "object_id", "rule"
        ),
        capsys,
    )
    assert "LessThan(data_img,2023-08-01" in plan
    assert not re.search(
        "ogr_geometry|CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition", plan
    )
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_larger_tolerance_excludes_candidates_with_marginal_mask_overlap(
    spark, odd_folder
):
    rules = Rules(tolerance=3e-4)
    model = Tables(odd_folder)
    actual = routing.candidates(
        read(spark, odd_folder, "alerts"),
        Mask.of_year(read(spark, odd_folder, "mask_features"), rules),
        rules,
    )
    expected_ids = {
        alert.object_id
        for alert in model.alerts
        for feature in model.mask().near(alert.region)
        if not is_on_or_before_cutoff(alert)
        and alert.region.is_entered(feature.region, rules.tolerance)
    }
    assert (
        {row.object_id for row in actual.collect()}
        == expected_ids
        < {alert.object_id for alert in model.candidates}
    )


def test_tile_store_window_read_prunes_other_tiles(spark, warehouse, capsys):
    polygons = shapes(spark, [box(-10, -10, 200, 10), box(30000, 0, 30001, 1)])
    tiles = mask.write_tiles(warehouse["tiles"], Mask.prepared(polygons))
    window = mask.read_window(tiles, *ORIGIN, ORIGIN[0] + 0.01, ORIGIN[1] + 0.01)
    assert window.agg(F.sum("area_ha")).first()[0] == pytest.approx(
        Region(box(0, 0, 64, 10)).ha
    )
    assert re.search(
        r"PartitionFilters: .*block_x.*\nPushedFilters: .*tile_x",
        capture_plan(window, capsys),
    )
