"""Create and restore timestamped, compressed, self-contained backups of warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from landsieve.functions.rows import digest
from landsieve.plans.stages import timestamp
from landsieve.runtime import run_concurrently
from landsieve.sources.warehouse import Warehouse

CONTENTS = "contents.json"


def create(warehouse: Warehouse, table_names: Sequence[str]) -> str:
    """Back up the given tables and return the backup name. A backup is complete only once its manifest exists."""
    backup = timestamp()
    backup_dir = warehouse.root / "_backups" / backup
    tables = {name: warehouse[name].read() for name in table_names}
    writes = [
        partial(df.write.parquet, (backup_dir / name).path, compression="zstd")
        for name, df in tables.items()
    ]
    manifest, *_ = run_concurrently(
        warehouse.spark, partial(fingerprints, tables), *writes
    )
    (backup_dir / CONTENTS).publish_json(manifest)
    return backup


def list_backups(warehouse: Warehouse) -> list[str]:
    """Return the names of all complete backups, oldest first."""
    backup_root = warehouse.root / "_backups"
    return [
        name for name in backup_root.names() if (backup_root / name / CONTENTS).exists()
    ]


def restore(warehouse: Warehouse, backup: str | None = None) -> dict[str, DataFrame]:
    """Restore tables from a backup (the latest by default) and verify them against its manifest."""
    backup_names = [name for name in list_backups(warehouse) if backup in (None, name)]
    if not backup_names:
        raise FileNotFoundError(f"{warehouse.root.path} has no such backup")
    backup_dir = warehouse.root / "_backups" / backup_names[-1]
    manifest = (backup_dir / CONTENTS).read_json()

    def verify(tables: dict[str, DataFrame], error_prefix: str) -> dict[str, DataFrame]:
        if fingerprints(tables) != manifest:
            raise RuntimeError(
                f"{error_prefix} {backup_dir.path} differs from the tables that were backed up"
            )
        return tables

    saved = verify(
        {
            name: warehouse.spark.read.parquet((backup_dir / name).path)
            for name in manifest
        },
        "the backup in",
    )
    return verify(warehouse.replace(saved), "what was restored from")


def fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, dict]:
    """Return each table's schema, row count and order-independent checksum."""
    row_hashes = (
        df.select(lit(name).alias("name"), xxhash64(digest(df)).alias("hash"))
        for name, df in tables.items()
    )
    totals = (
        reduce(DataFrame.union, row_hashes)
        .groupBy("name")
        .agg(expr("count(*)"), expr("string(sum(CAST(hash AS decimal(20, 0))))"))
    )
    stats = {
        name: {"rows": n_rows, "checksum": checksum}
        for name, n_rows, checksum in totals.collect()
    }
    return {
        name: stats.get(name, {"rows": 0})
        | {"schema": tables[name].schema.simpleString()}
        for name in tables
    }
