"""Test each built-in query against the brute-force reference and, where available, its SQL equivalent."""

from __future__ import annotations

import sys
import tomllib
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark import TaskContext

from landsieve.functions import columns
from landsieve.sources.inputs import SCHEMAS
from tests import odd_tables
from tests.brute_force import expected
from tests.brute_force.compare import assert_same_rows
from tests.runs import QUERIES, QueryRun

BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(expected, name)]
SQL_BY_QUERY = {
    name: text
    for name, query in QUERIES.items()
    if (text := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)
# Together, these queries cover every splitting, salting and deduplication strategy.
SKEW_SENSITIVE_QUERIES = """
    alert_routing alert_confirmation bbox_pairs touching_pairs candidate_pairs top_mask_features overlay_inside
    mask_omission mask_prepare mask_edition_diff mask_complexes mask_import alert_self_overlaps alert_clusters
    mask_contact_hops degradation_then_clearing alert_area_by_county key_violations duplicate_alerts
    history_move result_mask_export stream_repeat_detections sliver_sweep tolerance_sweep outside_fractions
    results_publish
""".split()
BORDER_SENSITIVE_QUERIES = """
    alert_routing bbox_pairs touching_pairs overlay_inside overlay_outside outside_fractions covered_alerts
    mask_prepare mask_complexes mask_tile_store alert_clusters
""".split()
EMPTY_INPUT_QUERIES = """
    yearly_clean alert_routing overlay_inside mask_prepare mask_tile_store alert_clusters mask_contact_hops
    class_imputation duplicate_alerts result_mask_export stream_route_alerts stream_repeat_detections
    degradation_then_clearing touching_pairs mask_omission kept_on_result_mask
""".split()


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return QueryRun(spark, sample_folder, QUERIES)


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return QueryRun(spark, odd_folder, QUERIES)


@pytest.fixture(scope="module")
def crowded(tight_spark, odd_folder):
    return QueryRun(tight_spark, odd_folder, SKEW_SENSITIVE_QUERIES)


@pytest.fixture(scope="module")
def scribbled(spark, tmp_path_factory, pytestconfig):
    tables = odd_tables.scribbled(pytestconfig.getoption("--seed"), 150)
    return QueryRun(
        spark,
        odd_tables.write(tmp_path_factory.mktemp("scribbled"), tables),
        BORDER_SENSITIVE_QUERIES,
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return QueryRun(
        spark,
        odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
        EMPTY_INPUT_QUERIES,
    )


def test_all_queries_except_trigger_rules_have_a_reference():
    assert QUERIES.keys() - {*BRUTE_FORCE_QUERIES, *SQL_BY_QUERY} == {
        "production_trigger_rules"
    }


@pytest.mark.parametrize("name", QUERIES)
def test_result_schema_matches_expected(sample, name):
    assert sample.columns[name] == RESULT_COLUMNS[name]


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_matches_reference_on_sample_tables(sample, name):
    sample.check(name)


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_matches_reference_on_edge_case_tables(odd, name):
    odd.check(name)


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_results_do_not_depend_on_task_limits(crowded, name):
    crowded.check(name)


@pytest.mark.parametrize("name", BORDER_SENSITIVE_QUERIES)
def test_matches_reference_on_random_geometries_at_cell_borders(scribbled, name):
    scribbled.check(name)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_empty_input_returns_no_rows(empty, name):
    assert empty[name] == []


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_reference_sql(sample, odd, name):
    for run in (sample, odd):
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{run.folder}/{table}.parquet'"
                )
            assert_same_rows(
                run[name], connection.execute(SQL_BY_QUERY[name]).fetchall()
            )


def test_approx_outside_share_mean_error_is_within_tolerance(sample):
    estimates = dict(sample["approx_outside_share"])
    errors = [
        estimates[alert.object_id] - alert.outside.ha / alert.region.ha
        for alert in sample.tables.candidates
    ]
    assert np.abs(errors).mean() < 0.01
    assert 0 <= min(estimates.values()) and max(estimates.values()) <= 1


@pytest.mark.parametrize(
    "name", ["route_summary", "mask_prepare", "alert_clusters", "result_mask_export"]
)
def test_task_retries_do_not_change_results(spark, odd, monkeypatch, name):
    make_udf = columns._udf

    def make_flaky_udf(context, function: columns.ColumnFunction, **options):
        kernel = function.kernel

        def fail_on_first_attempt(*arrays, **options):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the task is lost")
            return kernel(*arrays, **options)

        return make_udf(
            context,
            columns.ColumnFunction(function.returns, fail_on_first_attempt),
            **options,
        )

    monkeypatch.setattr(columns, "_udf", make_flaky_udf)
    assert_same_rows(
        QUERIES[name](spark, odd.folder).collect(), getattr(expected, name)(odd.tables)
    )
