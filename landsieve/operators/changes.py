"""Deduplicate change feeds and deliveries to the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

# Ordering columns that determine the latest change to an alert.
CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_records(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record for each key.

    Uses an aggregation instead of a window, so hot keys are reduced map-side.
    """
    value_cols = [name for name in df.columns if name != key]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("last")
    return df.groupBy(key).agg(latest).select(key, "last.*")


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each alert, regardless of arrival order."""
    return get_latest_records(changes, "object_id", CHANGE_ORDER)


def filter_newer_records(
    incoming: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep incoming records with a new key or a newer version. Both inputs must have one row per key."""
    version = f"struct({', '.join(order_by)})"
    # Semi-join first so a small batch can filter a large table, avoiding a shuffle of the full table.
    existing = existing.join(incoming.select(key), key, "left_semi")
    existing = existing.selectExpr(f"{key} AS known_key", f"{version} AS known_version")
    return incoming.join(
        existing, expr(f"{key} = known_key AND {version} <= known_version"), "left_anti"
    )
