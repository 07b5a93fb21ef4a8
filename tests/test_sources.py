"""Tests for WKB geometries and zipped shapefiles. All corrupted inputs are synthetic."""

from __future__ import annotations

import io
import os
import random
import struct
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from landsieve.config import Tables
from landsieve.plans import mask, publishing
from landsieve.sources import archives, shapefile, wkb
from landsieve.sources.inputs import read
from tests import odd_tables
from tests.brute_force import formats
from tests.brute_force.tables import as_polygons
from tests.sketches import (
    box,
    dbf,
    rect_ring,
    make_mask_archive,
    shape_array,
    shp,
    make_zip,
)

SHAPES = [
    box(0, 0, 1, 1),
    [
        [rect_ring(0, 0, 9, 9), rect_ring(1, 1, 8, 8)[::-1]],
        [rect_ring(2, 2, 7, 7), rect_ring(3, 3, 4, 4)[::-1]],
    ],
]


def make_corrupted_copies(content: bytes, count: int) -> list[bytes]:
    rng = random.Random(1)
    offsets = (rng.randrange(len(content)) for _ in range(count))
    return [
        content[:offset] + rng.randbytes(rng.randrange(3)) + content[offset + 1 :]
        for offset in offsets
    ]


def decode_archive_shapes(content: bytes) -> list:
    _, batches = shapefile.read_zip(content, archives.MASK_FIELDS)
    records = pa.array(
        [record for batch in batches for record in batch["record"]], pa.binary()
    )
    return list(map(as_polygons, shapefile.decode.kernel(records).to_pylist()))


def test_wkb_round_trip(spark):
    df = spark.createDataFrame(pa.table({"shape": shape_array([*SHAPES, [], None])}))
    for row in (
        df.withColumn("value", wkb.encode("shape"))
        .withColumn("back", wkb.decode("value")["shape"])
        .collect()
    ):
        assert row.back == row.shape
        assert row.value == (
            None if row.shape is None else formats.to_wkb(as_polygons(row.shape))
        )


def test_corrupted_wkb_decoding_matches_reference_model(spark):
    values = [
        value
        for original in odd_tables.EXPORTED_WKB[:4]
        for value in make_corrupted_copies(original, 200)
    ]
    decoded = spark.createDataFrame(pa.table({"value": values})).select(
        "value", wkb.decode("value")["shape"]
    )
    for value, shape in decoded.collect():
        assert as_polygons(shape) == formats.from_wkb(value)


def test_shapefile_round_trip(spark, tmp_path):
    fields = {"object_id": [-1, 2**62, 5], "class_name": ["açaí", None, "x" * 200]}
    records = pa.table(
        {"name": ["out"] * 3, "geom": shape_array([*SHAPES, None]), **fields}
    )
    archives.export(spark.createDataFrame(records), str(tmp_path))
    content = (tmp_path / "out.zip").read_bytes()
    assert zipfile.ZipFile(io.BytesIO(content)).namelist() == [
        "out.shp",
        "out.shx",
        "out.dbf",
        "out.prj",
        "out.cpg",
    ]
    clockwise = [
        *(
            [[points[::-1] for points in polygon] for polygon in shape]
            for shape in SHAPES
        ),
        None,
    ]
    assert [record["geom"] for record in formats.from_archive(content)[1]] == clockwise
    assert decode_archive_shapes(content) == clockwise
    _, (batch,) = shapefile.read_zip(content, list(fields))
    assert {
        "object_id": list(map(int, batch["object_id"])),
        "class_name": batch["class_name"],
    } == fields
    shp, shx = (
        zipfile.ZipFile(io.BytesIO(content)).read(name)
        for name in ("out.shp", "out.shx")
    )
    index = struct.iter_unpack(">ii", shx[100:])
    assert [
        shp[2 * offset + 8 : 2 * (offset + size) + 8] for offset, size in index
    ] == batch["record"]


def test_export_fails_at_shapefile_size_limit():
    layout = shapefile.Layout(1, 2**31, [0, 0, 0, 0], [], [], [])
    with pytest.raises(ValueError, match="more data than a shapefile"):
        shapefile.write_zip(io.BytesIO(), "out", layout, [], [], [])


def test_large_archive_is_read_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(shapefile, "BATCH_BYTES", 1000)
    content = make_mask_archive(
        *((f"c{k}", rect_ring(k, 0, k + 1, 1)) for k in range(100))
    )
    n_records, batches = shapefile.read_zip(content, ["class_name"])
    names = [batch["class_name"] for batch in batches]
    assert (
        n_records == 100
        and max(map(len, names)) < 10
        and sum(names, []) == [f"c{k}" for k in range(100)]
    )


def test_extra_dbf_fields_do_not_collide_with_internal_columns(spark):
    values = dict.fromkeys(
        ["n_records", "status", "record", "record_no", "file_name"], ["x"]
    ) | {"class_name": ["d"]}
    content = make_zip(
        {"mask.shp": shp([[rect_ring(0, 0, 1, 1)]]), "mask.dbf": dbf(values)}
    )
    delivery = {"archive_id": 1, "file_name": "a.zip", "zip_bytes": content}
    unpacked = archives.unpack(
        spark.createDataFrame(odd_tables.to_arrow_table("mask_archives", [delivery]))
    )
    assert unpacked.deliveries.select("status", "n_records").collect() == [("ok", 1)]
    assert unpacked.records.drop("record").collect() == [
        (1, "a.zip", 1, "d", None, None)
    ]


def test_corrupted_archives_raise_only_unreadable_archive_error():
    members = odd_tables.NESTED_ARCHIVE_MEMBERS
    contents = [
        make_zip(members | {name: corrupted})
        for name in members
        for corrupted in make_corrupted_copies(members[name], 300)
    ]
    statuses = set()
    for content in contents + make_corrupted_copies(make_zip(members), 1500):
        try:
            decode_archive_shapes(content)
        except shapefile.UnreadableArchiveError as error:
            statuses.add(error.args[0])
    assert statuses >= {"not_zip", "corrupt", "no_class"}


def test_plain_folder_import_is_idempotent(spark, warehouse, tmp_path):
    folder = tmp_path / "mask zips"
    table_names = Tables().of(2023)
    folder.mkdir()
    files = {
        "são 100%+.zip": make_mask_archive(("d2023", rect_ring(0, 0, 1, 1))),
        "nothing.zip": b"",
        "notes.zip": b"text",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    for _ in range(2):
        features = mask.write_import(
            warehouse,
            archives.unpack(archives.read_folder(spark, str(folder))),
            table_names,
        )
    assert [row.file_name for row in features.collect()] == ["são 100%+.zip"]
    assert features.schema["geom"].metadata == {"crs": "EPSG:4674"}
    rejected = (
        warehouse[table_names.rejected_archives].read().filter("reason IS NOT NULL")
    )
    assert sorted(row.file_name for row in rejected.collect()) == [
        "notes.zip",
        "nothing.zip",
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_folder_round_trip_preserves_delivery_names_and_timestamps(
    spark, odd_folder, tmp_path, zone
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    # This local time falls in a daylight saving gap in America/Sao_Paulo.
    delivered_at = expr(
        "TIMESTAMP_NTZ '2018-11-04 00:30:00' + archive_id * INTERVAL 0.00025 SECONDS"
    )
    deliveries = read(session, odd_folder, "mask_archives").withColumn(
        "delivered_at", delivered_at
    )
    archives.write_folder(deliveries, str(tmp_path))
    assert sorted(archives.read_folder(session, str(tmp_path)).collect()) == sorted(
        deliveries.collect()
    )


def test_new_export_replaces_all_previous_archives(spark, odd_folder, warehouse):
    alerts = read(spark, odd_folder, "alerts")
    counties = read(spark, odd_folder, "counties")
    first_export_path = publishing.export_by_state(
        warehouse["export"], alerts, counties
    )
    assert publishing.summarize_exported_archives(warehouse["export"]).count() == 3
    publishing.export_by_state(
        warehouse["export"], alerts.filter("county_id = 2"), counties
    )
    assert len(os.listdir(first_export_path)) == 3
    assert [
        row.uf
        for row in publishing.summarize_exported_archives(warehouse["export"]).collect()
    ] == ["B.B"]
