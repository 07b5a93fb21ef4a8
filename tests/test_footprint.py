"""Tests for the Python worker memory usage and disk I/O of jobs."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from landsieve.config import Rules, TuningSetting
from landsieve.functions import regions
from landsieve.operators import grid
from landsieve.operators.selection import ROW_POSITION_COLUMNS, filter_by_keys
from landsieve.plans import publishing, routing
from landsieve.plans.cleaning import Job, clean_year
from landsieve.plans.mask import Mask
from landsieve.runtime import materialize
from landsieve.sources import archives, shapefile, wkb
from landsieve.sources.inputs import read
from landsieve.sources.warehouse import Table
from tests.sketches import rect_ring, ring, shape_array


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_batch_bytes(session) -> int:
    """Return the size in bytes of the largest Arrow batch a worker receives from a 20 MB partition."""

    def get_batch_bytes(values: pa.Array) -> pa.Array:
        return pa.array([values.nbytes] * len(values))

    df = session.range(0, 200, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS value"
    )
    return df.select(F.max(arrow_udf(get_batch_bytes, "bigint")("value"))).first()[0]


def test_archive_geometries_are_decoded_and_tiled_in_one_arrow_eval(spark, odd_folder):
    features_df = archives.unpack(
        read(spark, odd_folder, "mask_archives")
    ).current_features()
    assert (
        get_executed_plan(grid.cut_to_grid(features_df, "geom")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_cut_to_grid_limits_arrow_batch_size(spark, odd_folder):
    session = spark.newSession()
    grid.cut_to_grid(read(session, odd_folder, "alerts"), "ogr_geometry")
    assert measure_max_batch_bytes(session) < 4_000_000


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_filter_by_row_position_matches_join(tight_spark, how):
    df = materialize(
        tight_spark.range(0, 9000, 1, 3).selectExpr("nullif(id % 4000, 7) AS key", "id")
    )
    keys_df = tight_spark.range(0, 3000, 7).selectExpr("nullif(id % 1400, 14) AS key")
    actual_df = filter_by_keys(
        df.selectExpr("*", *ROW_POSITION_COLUMNS), keys_df, how
    ).select("id")
    assert sorted(actual_df.collect()) == sorted(
        df.join(keys_df, "key", how).select("id").collect()
    )


def test_full_alert_rows_are_written_without_shuffle(
    spark, odd_folder, tmp_path, monkeypatch
):
    session = spark.newSession()
    plans = {}
    original_replace = Table.replace
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(TuningSetting.TASK_BYTES.key, 1)

    def replace_spy(table, df, *args):
        plans[table.name] = get_executed_plan(df)
        return original_replace(table, df, *args)

    monkeypatch.setattr(Table, "replace", replace_spy)
    alerts_df, features_df = (
        read(session, odd_folder, name) for name in ("alerts", "mask_features")
    )
    clean_year(session, Job(str(tmp_path), alerts_df, features_df, in_place="alerts"))
    assert not [
        name
        for name in ("removables_2023", "result_mask_2023", "alerts")
        if "hashpartitioning" in plans[name]
    ]


def test_archives_are_written_in_small_batches(spark, odd_folder, tmp_path):
    session = spark.newSession()
    archives.write_folder(
        read(session, odd_folder, "mask_archives"), str(tmp_path / "deliveries")
    )
    assert measure_max_batch_bytes(session) < 4_000_000


def test_memory_scales_with_vertex_count_for_polygon_with_many_holes():
    zigzag_vertices = [(k / 100, 2 - k % 2 * 1.5) for k in range(1000, -1, -1)]
    holes = [rect_ring(11 + k / 100, 1, 11.005 + k / 100, 1.5) for k in range(1500)]
    shapes = shape_array([[[ring((0, 0), (30, 0), (30, 2), *zigzag_vertices), *holes]]])
    tracemalloc.start()
    try:
        decoded = shapefile.decode.kernel(shapefile.encode.kernel(shapes))
        (inspection,) = regions.inspect.kernel(decoded).to_pylist()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(map(len, decoded[0].as_py())) == [1501] and inspection["fault"] is None
    assert peak_bytes < 60_000_000


def test_publishing_uses_one_python_worker_per_task(spark, odd_folder, warehouse):
    tables = publishing.results(
        read(spark, odd_folder, "alerts"),
        read(spark, odd_folder, "mask_features"),
        Rules(),
    )
    for name, n_scans in {
        "kept": 1,
        "removables": 2,
        "result_mask": 1,
        "prepared_mask": 1,
    }.items():
        geometry_col = tables[name].columns[-1]
        assert (
            get_executed_plan(
                tables[name].withColumn(geometry_col, wkb.encode(geometry_col))
            ).count("ArrowEvalPython")
            == n_scans
        )
    summary_df = publishing.summarize_published_tables(
        spark, publishing.publish(warehouse["results"], tables, 2023)
    )
    assert get_executed_plan(summary_df).count("ArrowEvalPython") == len(tables)


def test_resume_at_result_mask_stage_routes_only_clearing_alerts(
    spark, odd_folder, warehouse, monkeypatch
):
    job = Job(
        warehouse.root.path,
        read(spark, odd_folder, "alerts"),
        read(spark, odd_folder, "mask_features"),
    )
    clean_year(spark, job, stop_after="write_removables")
    routed_classes = set()
    original_route = routing.route

    def route_spy(alerts_df, *args):
        routed_classes.update(
            name for name, in alerts_df.select("class_name").collect()
        )
        return original_route(alerts_df, *args)

    monkeypatch.setattr(routing, "route", route_spy)
    clean_year(spark, job)
    assert routed_classes and routed_classes <= set(job.rules.clearing_classes)
    expected_df = routing.result_mask(
        job.alerts, Mask.of_year(job.mask, job.rules), job.rules
    )
    actual_df = warehouse["result_mask_2023"].read()
    assert sorted(actual_df.select("object_id").collect()) == sorted(
        expected_df.select("object_id").collect()
    )
