"""Handle data skew by detecting hot keys and salting them across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from landsieve.config import TuningSetting
from landsieve.runtime import (
    repartition_without_coalescing,
    inline_or_materialize,
    stored_bytes,
)

# Rows that need more copies than this are replicated in two steps, with a shuffle in between.
REPEATS_PER_STEP = 4096

BLOCK = ("salt_a", "salt_b")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{k}" for k, key in enumerate(keys)}
    condition = " AND ".join(
        f"`{key}` <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are cheap to hash and bit-for-bit reproducible on task retry."""
    return [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if "<" not in dtype and dtype not in ("double", "binary")
    ]


def broadcast_if_few(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` is within the limit; otherwise leave it to a shuffle join."""
    return (
        broadcast(rows)
        if row_count <= TuningSetting.BROADCAST_ROWS.of(rows.sparkSession)
        else rows
    )


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a key, each with its number of salt buckets in ``salts``.

    ``most`` is the maximum salt count. An instance with no hot keys is falsy.
    """

    keys: Sequence[str]
    table: DataFrame | None = None
    most: int = 1

    def __bool__(self) -> bool:
        return self.table is not None

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], limit: int, weight: str = "1"
    ) -> HotKeys:
        """Find the keys, including null, whose total row ``weight`` exceeds ``limit``."""
        return cls.listed(
            rows.groupBy(*keys).agg(expr(f"ceil(sum({weight}) / {limit}) AS salts")),
            keys,
        )

    @classmethod
    def listed(cls, salt_counts: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Build an instance from a table of salt counts, keeping the keys with more than one salt."""
        hot_df = inline_or_materialize(
            salt_counts.filter("salts > 1").select(*keys, "salts")
        )
        if hot_df is None:
            return cls(keys)
        n_hot_keys, max_salts = hot_df.selectExpr("count(*)", "max(salts)").first()
        return cls(keys, broadcast_if_few(hot_df, n_hot_keys), max_salts)

    def with_salts(self, rows: DataFrame) -> DataFrame:
        """Add a ``salts`` column with the salt count of each row's key, which is 1 unless the key is hot."""
        if self.table is None:
            return rows.selectExpr("*", "1L AS salts")
        return join_null_safe(rows, self.table, self.keys, "left").withColumn(
            "salts", expr("coalesce(salts, 1)")
        )

    def only(self, rows: DataFrame, hot: bool = True) -> DataFrame:
        """Return the rows with a hot key, or all other rows if ``hot`` is false."""
        return (
            self.with_salts(rows)
            .filter("salts > 1" if hot else "salts = 1")
            .drop("salts")
        )

    def scatter(
        self, rows: DataFrame, by: Sequence[str], salt_col: str = "salt"
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets and add an ``is_hot`` flag.

        The salt is a hash of the ``by`` expressions, so it is deterministic across task retries.
        """
        salt_expr = f"pmod(xxhash64({', '.join(by)}), salts) AS {salt_col}"
        return (
            self.with_salts(rows)
            .selectExpr("*", salt_expr, "salts > 1 AS is_hot")
            .drop("salts")
        )

    def replicate(self, rows: DataFrame, salt_col: str = "salt") -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        rows = self.with_salts(rows)
        first_salt = "0L"
        last_salt = "salts - 1"
        if self.most > REPEATS_PER_STEP:
            rows = rows.selectExpr(
                "*",
                f"explode(sequence({first_salt}, {last_salt}, {REPEATS_PER_STEP})) AS _first",
            )
            rows = repartition_without_coalescing(rows, *self.keys, "_first")
            first_salt = "_first"
            last_salt = f"least(_first + {REPEATS_PER_STEP}, salts) - 1"
        return rows.selectExpr(
            "*", f"explode(sequence({first_salt}, {last_salt})) AS {salt_col}"
        ).drop("salts", "_first")


def assign_salt_blocks(
    sides: Sequence[DataFrame], hot: Sequence[HotKeys], by: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Add the ``BLOCK`` columns to both join sides, so each pair of rows with the same key shares exactly one block.

    Each side is salted on its own hot keys using its ``by`` expressions, then replicated for the other side's salts.
    """
    salted = (hot[k].scatter(sides[k], by[k], BLOCK[k]).drop("is_hot") for k in (0, 1))
    return [
        repartition_without_coalescing(
            hot[k].replicate(df, BLOCK[k]), *hot[k].keys, *BLOCK
        )
        for k, df in zip((1, 0), salted)
    ]


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    The lookup table must be no larger than its source files, and is broadcast if those are small.
    Otherwise, hot keys in large inputs are detected and salted before the join.
    """
    spark = rows.sparkSession
    if stored_bytes(table) <= TuningSetting.BROADCAST_BYTES.of(spark):
        return rows.join(broadcast(table), list(keys), how)
    hot_keys = stored_bytes(rows) > TuningSetting.TASK_BYTES.of(spark) and HotKeys.find(
        rows, keys, TuningSetting.KEY_ROWS.of(spark)
    )
    if not hot_keys:
        return rows.join(table, list(keys), how)
    # Hash the input partition ID too, so exact duplicate rows can get different salts.
    rows = rows.selectExpr("*", "spark_partition_id() AS _partition")
    salted = hot_keys.scatter(rows, deterministic_columns(rows))
    return salted.join(hot_keys.replicate(table), [*keys, "salt"], how).drop(
        "salt", "is_hot", "_partition"
    )
