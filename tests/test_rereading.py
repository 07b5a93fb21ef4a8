"""Check that a cleaning run avoids redundant scans while still detecting every change to its input."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from landsieve.operators.selection import filter_by_keys, materialize_with_row_numbers
from landsieve.plans import backup, reports
from landsieve.plans.cleaning import Job, clean_year
from landsieve.sources import archives
from landsieve.sources.inputs import PRODUCTION_TABLES, read, read_tables
from landsieve.sources.warehouse import Table
from tests.brute_force import expected, tables


@pytest.fixture
def job(spark, odd_folder, warehouse):
    alerts, features = read_tables(
        spark, odd_folder, "alerts", "mask_features"
    ).values()
    return Job(
        warehouse.root.path,
        alerts,
        features,
        production=read_tables(spark, odd_folder, *PRODUCTION_TABLES),
    )


@pytest.fixture
def hashed(monkeypatch):
    """Record the DataFrames that are scanned to compute a checksum."""
    recorded, fingerprints = [], backup.fingerprints
    monkeypatch.setattr(
        backup,
        "fingerprints",
        lambda tables: recorded.extend(tables.values()) or fingerprints(tables),
    )
    return recorded


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrame passed to `Table.replace`, keyed by table name."""
    recorded, original_replace = {}, Table.replace

    def record_and_replace(table, df, *args):
        recorded[table.name] = df
        return original_replace(table, df, *args)

    monkeypatch.setattr(Table, "replace", record_and_replace)
    return recorded


def count_scans(df, column: str) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum(
        "Relation [" in line and f"{column}#" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    ("how", "chosen"),
    [("semi", "id % 7 = 0"), ("anti", "key IS NULL"), ("semi", "false")],
)
def test_filter_by_row_number_distinguishes_null_and_duplicate_keys(
    tight_spark, how, chosen
):
    df = materialize_with_row_numbers(
        tight_spark.range(0, 9000, 1, 3).selectExpr("nullif(id % 4000, 7) AS key", "id")
    )
    row_numbers = df.filter(chosen).select("_row_no")
    actual = filter_by_keys(df, row_numbers.union(row_numbers), how).select(df.columns)
    assert Counter(actual.collect()) == Counter(
        df.filter(chosen if how == "semi" else f"NOT {chosen}").collect()
    )


def test_cleaning_in_place_scans_the_snapshot_once_per_table(
    spark, job, warehouse, hashed, written
):
    source = warehouse["alerts"].replace(job.alerts)
    clean_year(
        spark,
        replace(
            job, alerts="alerts", in_place="alerts", production={}, keep_decisions=True
        ),
    )
    assert not any(set(df.inputFiles()) & set(source.inputFiles()) for df in hashed)
    decisions = warehouse["decisions_2023"].read()
    assert decisions.columns == ["object_id", "uuid", "rule", "destination"]
    for target, name in {
        "removed": "removables_2023",
        "result_mask": "result_mask_2023",
        "kept": "alerts",
    }.items():
        df, routed_df = warehouse[name].read(), decisions.filter(
            f"destination = '{target}'"
        )
        assert count_scans(written[name], "ogr_geometry") == 1 and sorted(
            df.columns
        ) == sorted(source.columns)
        assert Counter(df.select("object_id").collect()) == Counter(
            routed_df.select("object_id").collect()
        )


def test_concurrent_write_aborts_run_before_any_delete(
    spark, job, warehouse, monkeypatch
):
    audit = reports.audit

    def append_and_audit(*args):
        warehouse["alerts"].append(job.alerts.limit(1))
        return audit(*args)

    warehouse["alerts"].replace(job.alerts)
    monkeypatch.setattr(reports, "audit", append_and_audit)
    with pytest.raises(RuntimeError, match="alerts have changed"):
        clean_year(spark, replace(job, alerts="alerts"))
    assert not set(PRODUCTION_TABLES) & set(warehouse.names())


@pytest.mark.parametrize("uuid", ["uuid", "string(NULL)", "'shared by all'"])
def test_resume_between_deletes_does_not_read_geometry(
    spark, job, warehouse, odd_folder, uuid
):
    job = replace(job, alerts=job.alerts.withColumn("uuid", expr(uuid)))
    clean_year(spark, job, stop_after="delete_from_production_alerts")
    raise_on_read = expr(
        "if(object_id IS NULL, ogr_geometry, raise_error('a shape was read'))"
    )
    resumed = clean_year(
        spark, replace(job, alerts=job.alerts.withColumn("ogr_geometry", raise_on_read))
    )
    assert resumed.ran == ["delete_from_production_mask"]

    before = job.production["production_mask"].select("object_id", "uuid").collect()
    expected_rows = {
        "uuid": [
            row[1:]
            for row in expected.yearly_clean(tables.Tables(odd_folder))
            if row[0] == "production_mask"
        ],
        "string(NULL)": before,
        "'shared by all'": [row for row in before if row.uuid is None],
    }
    actual = warehouse["production_mask"].read().select("object_id", "uuid").collect()
    assert Counter(actual) == Counter(expected_rows[uuid])


def test_resume_between_deletes_rejects_null_duplicate_and_missing_keys(
    spark, job, warehouse
):
    clean_year(spark, job, stop_after="delete_from_production_alerts")
    null_key_df = job.alerts.limit(1).withColumn("object_id", expr("bigint(NULL)"))
    for modified_df in (
        job.alerts.union(null_key_df),
        job.alerts.union(job.alerts),
        job.alerts.filter("false"),
    ):
        with pytest.raises(RuntimeError, match="alerts have changed"):
            clean_year(spark, replace(job, alerts=modified_df))
    assert not warehouse["production_mask"].exists()


def test_archives_are_validated_without_rescanning_records(
    spark, job, warehouse, odd_folder, tmp_path, written
):
    folder = tmp_path / "deliveries"
    archives.write_folder(read(spark, odd_folder, "mask_archives"), str(folder))
    (folder / "empty.zip").touch()
    clean_year(
        spark, replace(job, mask=None, archives=str(folder)), stop_after="import_mask"
    )
    assert [
        count_scans(written["rejected_archives_2023"], column)
        for column in ("status", "record")
    ] == [1, 0]

    unpacked = archives.unpack(archives.read_folder(spark, str(folder)))
    expected_tables = {
        "rejected_archives_2023": unpacked.rejected(),
        "imported_mask_2023": unpacked.current_features(),
    }
    for name, expected_df in expected_tables.items():
        actual = warehouse[name].read().collect()
        assert actual and Counter(map(repr, actual)) == Counter(
            map(repr, expected_df.collect())
        )
