"""Tests for job output tables, including interrupted runs, reruns and invalid input."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import date_format, expr, lit, upper

from landsieve import cli
from landsieve.config import Columns, Rules, Tables
from landsieve.operators import grid
from landsieve.plans import (
    alerts,
    cleaning,
    mask,
    production,
    publishing,
    reports,
    revisions,
    routing,
)
from landsieve.plans.cleaning import Job, clean_year, get_journal
from landsieve.plans.mask import Mask
from landsieve.runtime import get_shared_folder
from landsieve.sources.inputs import (
    PRODUCTION_TABLES,
    read,
    read_tables,
    copy_to_warehouse,
)
from landsieve.sources.warehouse import Table, Warehouse
from tests import odd_tables
from tests.brute_force import expected, formats, tables
from tests.brute_force.regions import Region
from tests.odd_tables import CLEARING, DEGRADATION, ENTERED_AT
from tests.sketches import box, stored

RULES = Rules()
EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def job(spark, odd_folder, warehouse):
    alerts_df, features_df = read_tables(
        spark, odd_folder, "alerts", "mask_features"
    ).values()
    return Job(
        warehouse.root.path,
        alerts_df,
        features_df,
        production=read_tables(spark, odd_folder, *PRODUCTION_TABLES),
    )


@pytest.fixture(scope="module")
def model(odd_folder):
    return tables.Tables(odd_folder)


def write_example_config(name: str, folder: str, tmp_path: Path) -> str:
    text = (
        (EXAMPLES_DIR / f"{name}.toml").read_text().replace('"tables/', f'"{folder}/')
    )
    (tmp_path / "job.toml").write_text(
        text.replace(f'"warehouse/{name}', f'"{tmp_path}/warehouse')
    )
    return str(tmp_path / "job.toml")


def contents(df) -> Counter:
    return Counter(map(repr, df.collect()))


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse[name].version() for name in warehouse.names()}


def fail(*_, **__):
    raise OSError("the disk is gone")


def assert_complete_and_valid(
    output_df, columns: list[str], routed_alerts: list
) -> None:
    assert output_df.columns == columns
    actual_regions = {
        row.object_id: Region(tables.as_polygons(row.ogr_geometry))
        for row in output_df.collect()
    }
    assert all(region.is_valid for region in actual_regions.values())
    expected_ha = {alert.object_id: alert.region.ha for alert in routed_alerts}
    assert {key: region.ha for key, region in actual_regions.items()} == pytest.approx(
        expected_ha
    )


def test_example_job_from_dry_run_to_restore(
    spark, odd_folder, tmp_path, warehouse, model, capsys
):
    config_path = write_example_config("forest", odd_folder, tmp_path)
    cli.main(["clean", config_path, "--dry-run"])
    (plan_path,) = Path(warehouse.root.path).glob("_runs/*/plan-*.json")
    assert {"stage": "write_removables", "targets": ["removables_2023"]} in json.loads(
        plan_path.read_text()
    )
    assert warehouse.root.names() == ["_runs"]

    cli.main(["clean", config_path])
    yearly_tables = ["prepared_mask_2023", "removables_2023", "result_mask_2023"]
    assert warehouse.names() == sorted(["audit", *yearly_tables, *PRODUCTION_TABLES])
    columns = read(spark, odd_folder, "alerts").columns
    assert_complete_and_valid(
        warehouse["removables_2023"].read(),
        columns,
        tables.sent_to(model.routed, "removed"),
    )
    result_mask_alerts = tables.sent_to(model.routed, "result_mask")
    assert_complete_and_valid(
        warehouse["result_mask_2023"].read(), sorted(columns), result_mask_alerts
    )
    n_retained = sum(not row.deletes for row in model.reconciled(model.routed))
    assert (
        sum(warehouse[name].read().count() for name in PRODUCTION_TABLES) == n_retained
    )

    cli.main(["restore", config_path])
    for name in PRODUCTION_TABLES:
        assert contents(warehouse[name].read()) == contents(
            read(spark, odd_folder, name)
        )
    capsys.readouterr()
    cli.main(["status", config_path])
    log = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert {line[1] for line in log} == {"OK"}
    assert [line[-1] for line in log[-2:]] == [
        f"delete_from_{name}" for name in PRODUCTION_TABLES
    ]


def test_export_profile_preserves_schema_and_encoding(
    spark, odd_folder, tmp_path, warehouse, model
):
    cli.main(["clean", write_example_config("savanna", odd_folder, tmp_path)])
    kept_ids = {
        key
        for key, _, target in expected.yearly_clean_second_profile(model)
        if target == "kept"
    }
    assert (
        warehouse["savanna_alerts"].read().schema
        == read(spark, odd_folder, "savanna_alerts").schema
    )
    assert {
        row.object_id for row in warehouse["savanna_alerts"].read().collect()
    } == kept_ids
    shapes = [
        formats.from_wkb(row.geom)
        for row in warehouse["savanna_mask_2023"].read().collect()
    ]
    assert len(shapes) == 2 and all(Region(shape).is_valid for shape in shapes)
    reasons = {
        row.quarantine_reason for row in warehouse["quarantine_2023"].read().collect()
    }
    assert reasons > {
        "null key",
        "shared key",
        "the value is cut off",
        "bytes follow the geometry",
    }


def test_failure_aborts_run_and_restart_skips_completed_stages(
    spark, job, warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(cleaning, "alphabetical", fail)
        with pytest.raises(OSError, match="disk"):
            clean_year(spark, job)
    failed_stages = [
        entry["stage"]
        for entry in get_journal(spark, job).entries()
        if entry["outcome"] == "FAIL"
    ]
    assert failed_stages == ["write_result_mask"]
    assert (
        set(get_table_versions(warehouse).values()) == {1}
        and not warehouse["result_mask_2023"].exists()
    )

    with pytest.raises(ValueError, match="other settings"):
        clean_year(spark, replace(job, rules=Rules(keep_share=0.9)))
    with pytest.raises(RuntimeError, match="alerts have changed"):
        clean_year(
            spark,
            replace(
                job, alerts=job.alerts.withColumn("object_id", expr("object_id + 1"))
            ),
        )

    assert clean_year(spark, job).ran == [
        "write_result_mask",
        *(f"delete_from_{name}" for name in PRODUCTION_TABLES),
    ]
    final_versions = get_table_versions(warehouse)
    assert (
        clean_year(spark, job).ran == []
        and get_table_versions(warehouse) == final_versions
    )


def test_resume_rejects_modified_input_without_data_loss(spark, job, warehouse, model):
    clean_year(spark, job, stop_after="route_alerts")
    versions_at_stop = get_table_versions(warehouse)
    removed_id = next(
        a.object_id for a in model.routed if a.rule == "by_date" and a.region
    )
    for column, value in (
        ("data_img", "TIMESTAMP_NTZ '2024-01-01'"),
        ("uuid", "'other'"),
        ("ogr_geometry", "NULL"),
    ):
        modified_df = job.alerts.withColumn(
            column, expr(f"if(object_id = {removed_id}, {value}, {column})")
        )
        with pytest.raises(RuntimeError, match="alerts have changed"):
            clean_year(spark, replace(job, alerts=modified_df))
    assert get_table_versions(warehouse) == versions_at_stop

    # A view over production loses rows after the first delete; this must not prevent the run from completing.
    clean_year(spark, job, stop_after="delete_from_production_alerts")
    with pytest.raises(RuntimeError, match="alerts have changed"):
        clean_year(
            spark, replace(job, alerts=job.alerts.withColumn("uuid", lit("other")))
        )
    clean_year(
        spark, replace(job, alerts=job.alerts.filter(f"object_id != {removed_id}"))
    )
    table_names = {
        "removables": "removables_2023",
        "result_mask": "result_mask_2023",
    } | {n: n for n in PRODUCTION_TABLES}
    rows_by_target = {
        target: warehouse[name].read().collect() for target, name in table_names.items()
    }
    actual = (
        (target, row.object_id, row.uuid)
        for target in rows_by_target
        for row in rows_by_target[target]
    )
    assert Counter(actual) == Counter(expected.yearly_clean(model))


def test_concurrent_input_change_aborts_run_before_deletes(
    spark, job, warehouse, monkeypatch
):
    original_audit = reports.audit
    intermediates = get_shared_folder(spark).names()

    def modify_input_and_audit(*args):
        job.alerts.withColumn("uuid", upper("uuid")).createOrReplaceTempView("live")
        return original_audit(*args)

    job.alerts.createOrReplaceTempView("live")
    monkeypatch.setattr(reports, "audit", modify_input_and_audit)
    with pytest.raises(RuntimeError, match="alerts have changed"):
        clean_year(spark, replace(job, alerts="live"))
    assert (
        not set(PRODUCTION_TABLES) & set(warehouse.names())
        and get_shared_folder(spark).names() == intermediates
    )


def test_failed_audit_publishes_no_results_and_mask_is_tiled_once(
    spark, job, warehouse, monkeypatch
):
    calls, original_grounds = [], mask.grounds
    monkeypatch.setattr(
        mask, "grounds", lambda *args: calls.append(args) or original_grounds(*args)
    )
    monkeypatch.setattr(
        reports, "routing_counts", lambda _: dict.fromkeys(routing.DESTINATIONS, 0)
    )
    with pytest.raises(RuntimeError, match="but 0 were routed"):
        clean_year(spark, job)
    assert warehouse.names() == ["audit", "prepared_mask_2023"] and len(calls) == 1


def test_published_tables_are_plain_parquet_with_valid_wkb(job, warehouse):
    results = publishing.results(
        job.alerts.filter("class_name IS NULL"), job.mask, RULES
    )
    previous_paths = publishing.publish(
        warehouse["results"], {"kept": job.alerts}, RULES.year
    )
    paths = publishing.publish(warehouse["results"], results, RULES.year)
    assert (
        warehouse["results"].paths()
        == [str(Path(paths["kept"]).parent)]
        != [str(Path(previous_paths["kept"]).parent)]
    )
    *routed_tables, prepared_mask = map(pq.read_table, paths.values())
    assert [table.column_names for table in routed_tables] == [
        job.alerts.columns
    ] * 3 and len(routed_tables[2]) == 0
    assert (
        sum(map(len, routed_tables)) == job.alerts.filter("class_name IS NULL").count()
    )
    assert all(
        Region(formats.from_wkb(value)).is_valid
        for value in prepared_mask["geom"].to_pylist()
    )
    geometry_metadata = json.loads(
        Path(paths["prepared_mask"], "_geometry.json").read_text()
    )
    assert geometry_metadata == {
        "column": "geom",
        "encoding": "WKB",
        "crs": "EPSG:4674",
    }


def test_year_thresholds_and_names_are_configurable(spark, job, warehouse, model):
    column_renames = {
        "object_id": "id",
        "uuid": "link",
        "class_name": "kind",
        "data_img": "seen",
        "ogr_geometry": "outline",
    }
    renamed_df = job.alerts.withColumn(
        "object_id", expr("string(object_id)")
    ).withColumnsRenamed(column_renames)
    renamed_df.withColumn(
        "seen", date_format("seen", "dd/MM/yyyy")
    ).createOrReplaceTempView("renamed")
    columns = replace(
        Columns(*column_renames.values()), date="to_date(seen, 'dd/MM/yyyy')"
    )
    clean_year(
        spark,
        Job(
            job.warehouse,
            "renamed",
            job.mask,
            rules=Rules(2022, keep_share=0.6, remove_share=0.1),
            columns=columns,
            tables=Tables(removables="gone_{year}"),
        ),
    )
    routed_alerts = [
        tables.route(alert, model.mask(2022), 2022) for alert in model.alerts
    ]
    rule_by_id = {
        str(a.object_id): (
            tables.candidate_rule(a, 0.6, 0.1) if a.is_candidate else a.rule
        )
        for a in routed_alerts
    }
    removed_ids = {
        key for key, rule in rule_by_id.items() if tables.destination(rule) == "removed"
    }
    assert {row.id for row in warehouse["gone_2022"].read().collect()} == removed_ids


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (
            lambda job: {
                "alerts": job.alerts.union(job.alerts.filter("object_id = 1"))
            },
            "null or repeated object_id",
        ),
        (
            lambda job: {
                "alerts": job.alerts.withColumn(
                    "object_id", expr("nullif(object_id, 1)")
                )
            },
            "null or repeated",
        ),
        (lambda job: {"alerts": job.alerts.drop("uuid")}, "uuid is missing"),
        (
            lambda job: {"alerts": job.alerts.withColumn("data_img", lit("today"))},
            "data_img of alerts is string",
        ),
        (
            lambda job: {"alerts": job.alerts.drop("data_img")},
            "data_img cannot be computed",
        ),
        (lambda job: {"mask": job.mask.drop("geom")}, "geom is missing"),
        (lambda job: {"production": {"other": job.mask}}, "uuid is missing from other"),
    ],
)
def test_invalid_input_aborts_run_before_any_write(
    spark, job, warehouse, spoil, message
):
    with pytest.raises(ValueError, match=message):
        clean_year(spark, replace(job, **spoil(job)))
    assert warehouse.names() == []


def test_missing_or_unreadable_archives_abort_run_before_any_write(
    spark, job, warehouse, tmp_path
):
    job = replace(job, mask=None, archives=str(tmp_path / "zips"))
    with pytest.raises(FileNotFoundError, match="no archive"):
        clean_year(spark, job)
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips" / "mask.zip").write_bytes(b"made up for the test")
    with pytest.raises(ValueError, match="readable"):
        clean_year(spark, job)
    assert warehouse.names() == []


def test_combined_mask_is_reusable_in_later_run(spark, job, warehouse, model):
    year_mask = Mask.of_year(job.mask, RULES, "gid").stored()
    warehouse["combined"].replace(
        publishing.build_combined_mask(
            year_mask, routing.result_mask(job.alerts, year_mask, RULES)
        )
    )
    clean_year(
        spark,
        replace(job, mask="combined", keep_decisions=True),
        stop_after="write_decisions",
    )
    rule_by_id = dict(
        warehouse["decisions_2023"].read().select("object_id", "rule").collect()
    )
    assert {
        rule_by_id[alert.object_id]
        for alert in tables.sent_to(model.routed, "result_mask")
    } == {"covered"}


def test_audit_records_failure_and_raises_on_row_count_mismatch(warehouse):
    with pytest.raises(RuntimeError, match="5 alerts were read, but 4"):
        reports.audit(
            warehouse["audit"],
            {"alerts_read": 5, "kept": 2, "removed": 1, "result_mask": 1},
            1.5,
        )
    assert {
        (row.outcome, row.run_seconds) for row in warehouse["audit"].read().collect()
    } == {("FAIL", 1.5)}


def test_incremental_reclean_after_crash_matches_full_refresh(
    spark, odd_folder, job, warehouse, monkeypatch
):
    year_mask = Mask.of_year(job.mask, RULES).stored()
    changes_df = read(spark, odd_folder, "alert_changes")
    reference_warehouse = copy_to_warehouse(spark, odd_folder, "alerts")
    revisions.write_destinations(warehouse, job.alerts, year_mask, RULES)
    original_update = Table.update

    def update_only_result_mask(table: Table, *args):
        return (
            original_update(table, *args)
            if table.folder.path.endswith("result_mask_2023")
            else fail()
        )

    with monkeypatch.context() as patch:
        patch.setattr(Table, "update", update_only_result_mask)
        with pytest.raises(OSError, match="disk"):
            revisions.reclean(warehouse, changes_df, year_mask, RULES)
    revisions.reclean(warehouse, changes_df, year_mask, RULES)
    for _ in range(2):
        merged_df = alerts.merge_changes(reference_warehouse["alerts"], changes_df)
    assert merged_df.schema == job.alerts.schema
    revisions.write_destinations(reference_warehouse, merged_df, year_mask, RULES)
    for name in ("kept_2023", "removables_2023", "result_mask_2023"):
        assert contents(warehouse[name].read()) == contents(
            reference_warehouse[name].read()
        )


def test_mask_merge_preserves_unaffected_polygons(spark, warehouse, monkeypatch):
    def make_features_df(*shapes):
        rows = [
            {"gid": 1, "class_name": "d2023", "geom": stored(shape)} for shape in shapes
        ]
        return spark.createDataFrame(odd_tables.to_arrow_table("mask_features", rows))

    table = warehouse["prepared"]
    initial_df = make_features_df(
        box(0, 0, 32, 4), box(40, 0, 44, 4), box(36, 4, 38, 9), box(60, 0, 61, 1)
    )
    new_mask = Mask.of_year(
        make_features_df(box(32, 1, 41, 3), box(34, 3, 36, 4)), RULES, "class_name"
    )
    before_df = table.replace(mask.prepare_mask(initial_df, RULES))
    new_mask = new_mask.stored()
    cut_row_counts = []
    original_cut = grid.cut_stored
    monkeypatch.setattr(
        grid,
        "cut_stored",
        lambda df, geometry_col: cut_row_counts.append(df.count())
        or original_cut(df, geometry_col),
    )
    for _ in range(2):
        after_df = mask.merge_into(table, new_mask)
        assert (
            after_df.count() == 3
            and (contents(after_df) & contents(before_df)).total() == 2
        )
    assert cut_row_counts == [3, 2]


def test_history_move_retry_after_partial_write_has_no_lost_or_duplicate_rows(
    spark, odd_folder, model, monkeypatch
):
    copies = copy_to_warehouse(spark, odd_folder, "alerts", "alert_history")
    args = (
        copies["alerts"],
        copies["alert_history"],
        read(spark, odd_folder, "counties"),
        RULES,
    )
    with monkeypatch.context() as patch:
        patch.setattr(Table, "replace", fail)
        with pytest.raises(OSError, match="disk"):
            production.move_to_history(*args)
    assert copies["alerts"].read().count() == len(model.alerts)
    history_df = production.move_to_history(*args)
    assert history_df.schema == read(spark, odd_folder, "alert_history").schema
    assert history_df.count() == len(list(expected.history_move(model)))
    assert copies["alerts"].read().count() == len(model.later)


@pytest.mark.parametrize(
    "feeds", [["true", "true"], ["change_id <= 6", "change_id > 3"]]
)
def test_write_rules(spark, warehouse, feeds):
    def make_df(table, columns, *values):
        return spark.createDataFrame(
            odd_tables.to_arrow_table(
                table, [dict(zip(columns.split(), row)) for row in values]
            )
        )

    def collect_ids_and_classes(table):
        return sorted(
            (row.object_id, row.class_name) for row in warehouse[table].read().collect()
        )

    columns = "object_id uuid class_name date_audit"
    audit_date = ENTERED_AT.date()
    open_alerts = [
        (1, "a", DEGRADATION, audit_date),
        (2, "b", DEGRADATION),
        (3, "c", CLEARING),
        (4, "d"),
    ]
    warehouse["production_alerts"].replace(
        make_df("production_alerts", columns, *open_alerts)
    )
    warehouse["production_mask"].replace(
        make_df("production_mask", columns, *[(5, "e", CLEARING, audit_date)] * 2)
    )
    changes_df = make_df(
        "alert_changes",
        "change_id changed_at object_id change_kind class_name ogr_geometry",
        (1, ENTERED_AT, 1, "update", CLEARING),
        (2, ENTERED_AT, 2, "delete"),
        (3, ENTERED_AT, 3, "update", CLEARING),
        (4, ENTERED_AT, 5, "update", DEGRADATION),
        *[(5, ENTERED_AT, 6, "insert", DEGRADATION)] * 2,
        (6, ENTERED_AT, 7, "insert", DEGRADATION),
        (7, ENTERED_AT, 7, "delete"),
        (8, ENTERED_AT, 7, "insert", CLEARING, stored(box(0, 0, 9, 9))),
    )
    audits_df = make_df(
        "change_audits",
        "change_id date_audit",
        (2, audit_date),
        (3, None),
        (8, audit_date),
    )

    batch_results = (
        production.apply_write_rules(
            warehouse, changes_df.filter(predicate), audits_df, RULES
        )
        for predicate in feeds
    )
    effects = [
        row
        for batch_df in batch_results
        for row in batch_df.orderBy("change_id").collect()
    ]
    flags = ("uuid_added", "new_degradation", "removed_degradation", "moved_to_mask")
    flagged_ids = [[row.object_id for row in effects if row[flag]] for flag in flags]
    assert flagged_ids == [[6, 7, 7], [5, 6, 7], [1, 2, 7], [1, 7]]
    assert [row.uuid for row in effects[:4]] == list("abce") and len(
        effects[4].uuid
    ) == 36
    assert effects[7].area == pytest.approx(Region(box(0, 0, 9, 9)).ha / 100)

    assert collect_ids_and_classes("production_mask") == [(1, CLEARING), (7, CLEARING)]
    assert collect_ids_and_classes("production_alerts") == [
        (3, CLEARING),
        (4, None),
        (5, DEGRADATION),
        (6, DEGRADATION),
    ]
    assert collect_ids_and_classes("new_degradations") == [
        (5, DEGRADATION),
        (6, DEGRADATION),
        (7, DEGRADATION),
    ]
    assert collect_ids_and_classes("removed_degradations") == [
        (1, DEGRADATION),
        (2, DEGRADATION),
        (7, DEGRADATION),
    ]


def test_cli_lists_and_runs_queries(spark, odd_folder, tmp_path, model, capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.get_builtin_queries()
    )
    cli.main(
        ["query", "mask_year_filter", odd_folder, "--output", str(tmp_path / "result")]
    )
    assert sorted(spark.read.parquet(str(tmp_path / "result")).collect()) == sorted(
        expected.mask_year_filter(model)
    )
