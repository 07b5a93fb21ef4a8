from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import explode, expr, lit, spark_partition_id

from landsieve.plans import backup
from landsieve.runtime import (
    discarding_intermediates,
    materialize,
    inline_or_materialize,
    get_shared_folder,
    repartition_small_scan,
    stored_bytes,
    run_concurrently,
)
from landsieve.sources.warehouse import Warehouse


def make_numbers_df(spark, *values, tag="old"):
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias("n"), lit(tag).alias("tag")
    )


def listed(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_reads_are_snapshot_isolated_and_writes_are_atomic(spark, warehouse):
    table = warehouse["t"]
    before = table.replace(make_numbers_df(spark, 1))
    table.replace(make_numbers_df(spark, 2))
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(
            make_numbers_df(spark, 3, 4).filter("n < 4 OR raise_error('lost')")
        )
    assert (listed(before), listed(table.read()), table.version()) == (
        [(1, "old")],
        [(2, "old")],
        2,
    )


def test_append_matches_columns_by_name_and_is_idempotent_per_label(spark, warehouse):
    table = warehouse["t"]
    table.append(make_numbers_df(spark, 1))
    for _ in range(2):
        table.append(make_numbers_df(spark, 2).select("tag", "n"), label="batch")
    assert listed(table.read()) == [(1, "old"), (2, "old")]
    with pytest.raises(ValueError, match="columns"):
        table.append(make_numbers_df(spark, 3).drop("tag"))


def read_as_plain_parquet(table) -> list[tuple]:
    arrow_tables = (pq.read_table(path, partitioning=None) for path in table.paths())
    return sorted(
        (row["n"], row["tag"])
        for arrow_table in arrow_tables
        for row in arrow_table.to_pylist()
    )


def test_current_paths_are_readable_as_plain_parquet(spark, warehouse):
    table = warehouse["t"]
    table.replace(make_numbers_df(spark, 0, 1, 2))
    table.append(make_numbers_df(spark, 3))
    for tag, keys, added in (
        ("a", [0, 1], [1]),
        ("b", [1, 2], [2]),
        ("c", [0, 9], [0]),
    ):
        table.update(
            make_numbers_df(spark, *keys).select("n"),
            make_numbers_df(spark, *added, tag=tag),
        )
    expected = [(0, "c"), (2, "b"), (3, "old")]
    assert (
        listed(table.read())
        == listed(spark.read.parquet(*table.paths()))
        == read_as_plain_parquet(table)
        == expected
    )


def test_update_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "ware house 100%"))["t"]
    before = table.replace(
        spark.range(400, numPartitions=4).selectExpr("int(id) AS n", "'old' AS tag")
    )
    after = table.update(
        make_numbers_df(spark, 150, 151).select("n"),
        make_numbers_df(spark, 150, tag="new"),
    )
    assert listed(after) == [
        (n, "new" if n == 150 else "old") for n in range(400) if n != 151
    ]
    assert len(set(before.inputFiles()) & set(after.inputFiles())) == 3


def test_distribute_writes_every_target_table(spark, warehouse):
    columns = {"odd": ["n", "tag"], "even": ["tag", "n"], "none": ["n", "tag"]}
    written = warehouse.distribute(
        make_numbers_df(spark, 1, 2, 3), expr("if(n % 2 = 1, 'odd', 'even')"), columns
    )
    assert [listed(df) for df in written.values()] == [
        [(1, "old"), (3, "old")],
        [("old", 2)],
        [],
    ]
    assert [read_as_plain_parquet(warehouse[name]) for name in columns] == [
        [(1, "old"), (3, "old")],
        [(2, "old")],
        [],
    ]
    assert warehouse.names() == sorted(columns)


def test_restore_needs_only_the_backup_and_rejects_corrupted_backups(spark, warehouse):
    warehouse["t"].replace(make_numbers_df(spark, 1, 1, None))
    backup_name = backup.create(warehouse, ["t"])
    warehouse["t"].replace(make_numbers_df(spark, 2))
    assert [row.n for row in backup.restore(warehouse)["t"].orderBy("n").collect()] == [
        None,
        1,
        1,
    ]

    make_numbers_df(spark, 5).write.mode("append").parquet(
        (warehouse.root / "_backups" / backup_name / "t").path
    )
    with pytest.raises(RuntimeError, match="differs"):
        backup.restore(warehouse, backup_name)
    with pytest.raises(FileNotFoundError):
        backup.restore(warehouse, "1999")


def test_intermediates_are_stored_in_shared_folder_and_deleted_on_context_exit(spark):
    with discarding_intermediates():
        materialized = run_concurrently(
            spark,
            lambda: materialize(make_numbers_df(spark, 1)),
            lambda: materialize(make_numbers_df(spark, 2)),
        )
        files = [
            Path(file.removeprefix("file://"))
            for df in materialized
            for file in df.inputFiles()
        ]
        assert materialize(materialized[0]) is materialized[0]
        assert stored_bytes(materialized[0].union(materialized[1])) == sum(
            file.stat().st_size for file in files
        )
        assert all(
            file.parent.name in get_shared_folder(spark).names() for file in files
        )
    assert not any(file.parent.exists() for file in files)


def test_repartition_small_scan_increases_parallelism(spark, tmp_path):
    folder = str(tmp_path / "a b")
    spark.range(300_000, numPartitions=2).selectExpr("xxhash64(id) AS n").write.parquet(
        folder
    )
    n_partitions = (
        repartition_small_scan(spark.read.parquet(folder))
        .select(spark_partition_id())
        .distinct()
        .count()
    )
    assert n_partitions == min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(("n_rows", "has_files"), [(3, False), (5000, True)])
def test_inline_or_materialize_preserves_rows_and_inlines_only_small_inputs(
    spark, n_rows, has_files
):
    result_df = inline_or_materialize(spark.range(n_rows))
    assert (result_df.count(), bool(result_df.inputFiles())) == (n_rows, has_files)
    assert inline_or_materialize(spark.range(0)) is None
