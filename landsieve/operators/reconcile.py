"""Identify the production rows to delete because their uuid matches no retained alert."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from landsieve.operators.skew import lookup_join
from landsieve.runtime import materialize


class ReconcileResult(NamedTuple):
    surviving: DataFrame
    deleted: DataFrame


@dataclass(frozen=True)
class KeepList:
    """The uuids of the retained alerts, with the semantics of ``DELETE ... WHERE uuid NOT IN (list)``.

    An empty list deletes everything and a list containing null deletes nothing. Otherwise a row is
    deleted if its uuid is non-null and not in the list. Spark can only run ``NOT IN`` by broadcasting
    the list, so the two special cases are detected by a count and the general case uses a regular join.
    """

    uuids: DataFrame
    size: int
    has_null: bool

    @classmethod
    def of(cls, retained_alerts: DataFrame, uuid_col: str = "uuid") -> KeepList:
        uuids = materialize(retained_alerts.select(uuid_col).distinct())
        return cls(
            uuids,
            *uuids.selectExpr(
                "count(*)", f"count_if(`{uuid_col}` IS NULL) > 0"
            ).first(),
        )

    def split(self, production_df: DataFrame) -> ReconcileResult:
        """Split a production table into rows to retain and rows to delete, leaving their values unchanged."""
        flagged = self.marked(production_df)
        return ReconcileResult(
            *(
                flagged.filter(condition).drop("_goes")
                for condition in ("NOT _goes", "_goes")
            )
        )

    def marked(self, production_df: DataFrame) -> DataFrame:
        """Add a ``_goes`` flag to a production table, set to true for rows to delete."""
        if not self.size or self.has_null:
            return production_df.selectExpr("*", f"{not self.size} AS _goes")
        (uuid_col,) = self.uuids.columns
        joined = lookup_join(
            production_df, self.uuids.selectExpr("*", "true AS _listed"), [uuid_col]
        )
        production_cols = (f"`{name}`" for name in production_df.columns)
        return joined.selectExpr(
            *production_cols, f"`{uuid_col}` IS NOT NULL AND _listed IS NULL AS _goes"
        )
