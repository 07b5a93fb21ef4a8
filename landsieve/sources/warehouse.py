"""Versioned output tables with atomic commits on plain Parquet.

Spark's overwrite mode deletes a folder before writing, so readers can see a partial table and a
failed job loses the data. Here every write goes to a new folder and is committed by a small numbered
manifest that lists exactly the table's Parquet paths, which any tool can read. Versions are never
deleted or overwritten. Each table supports only one writer at a time.
"""

from __future__ import annotations

import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StructType

from landsieve.files import HadoopPath
from landsieve.functions.shapes import SHAPE
from landsieve.operators.selection import ROW_POSITION_COLUMNS, filter_by_keys
from landsieve.runtime import (
    COMPRESSION_OPTIONS,
    discarding_intermediates,
    new_folder_path,
    run_concurrently,
)


class Warehouse:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, new_folder_path(spark, purpose))

    def __getitem__(self, name: str) -> Table:
        return Table(self.root, name)

    def names(self) -> list[str]:
        return [name for name in self.root.names() if self[name].exists()]

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return their new snapshots."""
        snapshots = run_concurrently(
            self.spark,
            *(partial(self[name].replace, rows) for name, rows in tables.items()),
        )
        return dict(zip(tables, snapshots))

    def distribute(
        self, rows: DataFrame, target: Column, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables in one pass over ``rows``, routing each row to the table named by ``target``.

        ``columns`` maps each table to its column order; all tables must have the same set of columns.
        A table that receives no rows is written empty.
        """
        quoted_columns = {
            name: [f"`{column}`" for column in order] for name, order in columns.items()
        }
        table_no = array_position(lit(list(columns)), target).alias("table_no")
        routed_df = rows.select(*next(iter(quoted_columns.values())), table_no)
        batch_path = f"_batches/{uuid.uuid4().hex}"
        _create_writer(routed_df).partitionBy("table_no").parquet(
            (self.root / batch_path).path
        )

        def commit_table(table_idx: int, name: str) -> DataFrame:
            path = f"{batch_path}/table_no={table_idx}"
            empty_df = rows.select(quoted_columns[name]).filter("false")
            return (
                self[name]._commit(empty_df.schema, [path])
                if (self.root / path).exists()
                else self[name].replace(empty_df)
            )

        return {
            name: commit_table(table_idx, name)
            for table_idx, name in enumerate(columns, 1)
        }

    def update(self, keys: DataFrame, tables: Mapping[str, DataFrame]) -> None:
        """Update several tables concurrently, deleting rows that match ``keys`` and inserting each table's new rows."""
        run_concurrently(
            self.spark,
            *(partial(self[name].update, keys, rows) for name, rows in tables.items()),
        )


class Table:
    """A versioned table. Each write returns the resulting snapshot.

    A write may include a ``label`` as an idempotency key, such as a micro-batch ID. The write is
    skipped if the current version has the same label, so it is safe to retry after a crash.
    """

    def __init__(self, root: HadoopPath, name: str) -> None:
        self.spark = root.spark
        self.name = name
        self.folder = root / name
        self._root = root

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def version(self) -> int:
        """Find the current version (0 before any write) by binary search, as streams create too many to list."""
        upper_bound = 1
        while self._manifest_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._manifest_file(n).exists(),
        )

    def has_label(self, label: str | None) -> bool:
        return (
            label is not None and self.exists() and self._manifest()["label"] == label
        )

    def paths(self) -> list[str]:
        """Return the data folders and files of the current version. Any others belong to earlier versions."""
        return [(self._root / path).path for path in self._manifest()["paths"]]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(*self._contents())

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows``. Passing the table's own rows compacts the small files left by appends."""
        if self.has_label(label):
            return self.read()
        return self._commit(
            rows.schema,
            [self._store(_create_writer(rows).partitionBy(*partition_by).parquet)],
            label,
        )

    def replace_files(self, write: Callable[[str], None]) -> str:
        """Call ``write`` with a new folder, commit its files as the current version and return the folder."""
        self._switch({"label": None, "paths": [self._store(write)]})
        return self.paths()[0]

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows, matching their columns to the table schema by name."""
        if not self.exists() or self.has_label(label):
            return self.replace(rows, label)
        schema, paths = self._contents()
        return self._commit(
            schema,
            [
                *paths,
                self._store(_create_writer(_conform_to_schema(rows, schema)).parquet),
            ],
            label,
        )

    def update(
        self, keys: DataFrame, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Delete rows that match ``keys`` and insert ``rows``. Only files containing a match are rewritten."""
        if not self.exists() or self.has_label(label):
            return self.replace(rows, label)
        schema, paths = self._contents()
        existing_df = self._scan(schema, paths).select(
            *keys.columns, col("_metadata.file_name").alias("_file")
        )
        # Spark gives every output file a unique name, so the base name is enough to identify it.
        affected_names = {
            name
            for name, in existing_df.join(keys, keys.columns, "semi")
            .select("_file")
            .distinct()
            .collect()
        }
        files_to_rewrite, unchanged_paths = [], []
        for path in paths:
            files = self._files(path)
            files_to_rewrite += (
                affected_files := [
                    file for file in files if posixpath.basename(file) in affected_names
                ]
            )
            unchanged_paths += (
                sorted(set(files) - set(affected_files)) if affected_files else [path]
            )
        with discarding_intermediates():
            unmatched_df = filter_by_keys(
                self._scan(schema, files_to_rewrite).selectExpr(
                    "*", *ROW_POSITION_COLUMNS
                ),
                keys,
                "anti",
            ).to(schema)
            new_path = self._store(
                _create_writer(
                    _conform_to_schema(rows, schema).unionByName(unmatched_df)
                ).parquet
            )
        return self._commit(schema, [*unchanged_paths, new_path], label)

    def _files(self, path: str) -> list[str]:
        if path.endswith(".parquet"):
            return [path]
        names = [
            name for name in (self._root / path).names() if not name.startswith("_")
        ]
        if not all(name.endswith(".parquet") for name in names):
            raise ValueError(
                f"{self.name} is partitioned, and can only be replaced as a whole"
            )
        return [f"{path}/{name}" for name in names]

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *((self._root / path).path for path in paths)
        )

    def _store(self, write: Callable[[str], None]) -> str:
        path = f"{self.name}/data-{uuid.uuid4().hex}"
        write((self._root / path).path)
        return path

    def _commit(
        self, schema: StructType, paths: list[str], label: str | None = None
    ) -> DataFrame:
        self._switch(
            {"label": label, "paths": paths, "schema": schema.toNullable().jsonValue()}
        )
        return self._scan(schema, paths)

    def _switch(self, manifest: dict) -> None:
        self._manifest_file(self.version() + 1).publish_json(manifest)

    def _contents(self) -> tuple[StructType, list[str]]:
        manifest = self._manifest()
        return StructType.fromJson(manifest["schema"]), manifest["paths"]

    def _manifest(self) -> dict:
        version = self.version()
        if not version:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return self._manifest_file(version).read_json()

    def _manifest_file(self, version: int) -> HadoopPath:
        return self.folder / "_versions" / f"{version:010d}.json"


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer with Parquet dictionary encoding disabled for coordinates, which rarely repeat."""
    column_paths = (
        f"{name}{3 * '.list.element'}.{axis}"
        for name, dtype in rows.dtypes
        if dtype == SHAPE
        for axis in "xy"
    )
    return rows.write.options(
        **COMPRESSION_OPTIONS,
        **{f"parquet.enable.dictionary#{path}": "false" for path in column_paths},
    )


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    if sorted(rows.columns) != sorted(schema.names):
        raise ValueError(
            f"the table has the columns {sorted(schema.names)}, the rows have {sorted(rows.columns)}"
        )
    return rows.to(schema)
