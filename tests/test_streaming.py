"""Test every streaming query with out-of-order input across several micro-batches and a mid-batch crash."""

from __future__ import annotations

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landsieve.queries import streams
from landsieve.sources.warehouse import Table, Warehouse
from landsieve.streaming import deliveries, edits, inserts
from tests import odd_tables
from tests.brute_force import expected
from tests.brute_force.compare import assert_same_rows
from tests.brute_force.tables import Tables


@pytest.mark.parametrize(
    ("name", "feed", "first_written"),
    [
        ("stream_route_alerts", "alert_changes", edits.DESTINATIONS_TABLE),
        ("stream_county_totals", "alert_changes", edits.COUNTY_TOTALS_TABLE),
        ("stream_daily_masked_area", "alert_changes", inserts.DAILY_TOTALS_TABLE),
        ("stream_repeat_detections", "alert_changes", inserts.REPEAT_DETECTIONS_TABLE),
        ("stream_mask_import", "mask_archives", deliveries.RAW_MASK_TABLE),
    ],
)
def test_results_are_unaffected_by_batching_order_and_crash(
    spark, odd_folder, tmp_path, warehouse, monkeypatch, name, feed, first_written
):
    (tmp_path / f"{feed}.parquet").mkdir()
    for table in ("alerts", "mask_features"):
        shutil.copy(f"{odd_folder}/{table}.parquet", tmp_path)
    rows = odd_tables.rows()[feed]
    random.Random(2).shuffle(rows)
    monkeypatch.setattr(Warehouse, "fresh", lambda *_: warehouse)
    commit = Table._commit

    def run_batch(batch_index: int):
        file = tmp_path / f"{feed}.parquet" / f"{batch_index}.parquet"
        pq.write_table(odd_tables.to_arrow_table(feed, rows[batch_index::3]), file)
        # Backdate each file so its modification time is months earlier than the previous file's.
        os.utime(file, (file.stat().st_mtime - batch_index * 1e7,) * 2)
        return getattr(streams, name)(spark, str(tmp_path))

    def commit_and_crash(table: Table, *args):
        manifest = commit(table, *args)
        if table.folder == warehouse[first_written].folder:
            raise OSError("the machine is gone")
        return manifest

    run_batch(0)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_commit", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="machine is gone"):
            run_batch(1)
    assert_same_rows(
        run_batch(2).collect(), getattr(expected, name)(Tables(odd_folder))
    )
