"""Deduplicate identical geometries into one representative row.

A geometry that appears n times produces n^2 overlapping pairs. To avoid this, pairs are generated and
measured on distinct geometries, and the results are expanded back to the duplicates as the final step.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, struct

from landsieve.config import TuningSetting
from landsieve.functions.rows import digest
from landsieve.operators import grid
from landsieve.operators.grid import CELL, FRAGMENT, Layer
from landsieve.operators.skew import HotKeys, lookup_join, deterministic_columns
from landsieve.runtime import (
    DeferredDataFrame,
    repartition_without_coalescing,
    materialize,
    materialize_all,
    run_concurrently,
)

# Columns added by ``marked``. Fragments must include them to be deduplicated.
DEDUP_COLUMNS = ("digest", "n")


@dataclass(frozen=True)
class DeduplicatedLayer:
    """A layer in which each row represents ``n`` duplicates. Its first attribute is the key.

    A representative row holds the minimum of each attribute across its duplicates, or the maximum for
    ``max_`` columns. ``copies`` lists the merged rows, each with its representative's key in ``stand_in``.
    """

    layer: Layer
    copies: DataFrame | None = None

    def for_all_copies(self, results: DataFrame, suffix: str = "") -> DataFrame:
        """Expand each result row to one row per duplicate it represents, restoring that duplicate's attributes.

        The key and any other attribute columns in ``results`` must have names ending in ``suffix``.
        """
        if self.copies is None:
            return results
        attribute_cols = [
            name
            for name in self.layer.attributes
            if name not in DEDUP_COLUMNS and name + suffix in results.columns
        ]
        duplicates = self.copies.select(
            "stand_in", struct(*attribute_cols).alias("copy")
        )
        salts_expr = f"greatest(2, ceil(count(*) / {TuningSetting.CELL_FRAGMENTS.of(results.sparkSession)})) AS salts"
        hot_keys = HotKeys.listed(
            duplicates.groupBy("stand_in").agg(expr(salts_expr)), ["stand_in"]
        )

        keyed = hot_keys.with_salts(
            results.withColumn("stand_in", col(attribute_cols[0] + suffix))
        )
        replicated = hot_keys.replicate(keyed.withColumnRenamed("salts", "n_salts"))
        # A key without duplicates can still be skewed. Its rows have no join match, so any salt is safe.
        salt = expr(
            f"if(n_salts = 1, xxhash64({', '.join(deterministic_columns(results))}), salt)"
        )
        return (
            repartition_without_coalescing(
                replicated.withColumn("salt", salt), "stand_in", "salt"
            )
            .join(hot_keys.scatter(duplicates, ["copy"]), ["stand_in", "salt"], "left")
            .filter("n_salts = 1 OR copy IS NOT NULL")
            .withColumns(
                {
                    name + suffix: expr(f"if(n_salts = 1, {name}{suffix}, copy.{name})")
                    for name in attribute_cols
                }
            )
            .select(*results.columns)
        )


def marked(df: DataFrame, shape_col: str, *match_cols: str) -> DataFrame:
    """Add the deduplication columns: a ``digest`` of the stored geometry and ``match_cols``, and ``n`` set to 1."""
    return df.select(
        "*", digest(df, shape_col, *match_cols).alias("digest"), expr("1L AS n")
    )


def align(
    *fragments: DataFrame | DeferredDataFrame,
    by: Callable[..., list[Layer]] | None = None,
) -> list[DeduplicatedLayer]:
    """Align fragments, by default as in ``grid.align``. If there are hot cells, deduplicate first."""
    fragments = materialize_all(*fragments)
    if not grid.has_hot_cells(*fragments):
        return list(
            map(DeduplicatedLayer, by(*fragments) if by else map(Layer, fragments))
        )
    deduplicated, duplicates = zip(
        *run_concurrently(
            fragments[0].sparkSession,
            *(partial(_deduplicate_fragments, df) for df in fragments),
        )
    )
    return list(
        map(DeduplicatedLayer, (by or grid.align_stored)(*deduplicated), duplicates)
    )


def _deduplicate_fragments(fragments: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return deduplicated fragments and their duplicates. Only heavily repeated geometries are shuffled and merged."""
    threshold = TuningSetting.SHAPE_COPIES.of(fragments.sparkSession)
    hot_digests = "digest" in fragments.columns and HotKeys.find(
        fragments.filter("is_first"), ["digest"], threshold
    )
    if not hot_digests:
        return fragments, None
    cold_df = hot_digests.only(fragments, hot=False)
    hot_df = hot_digests.only(fragments)

    group_keys = [*CELL, "digest"]
    max_cols = (name for name in fragments.columns if name.startswith("max_"))
    agg_funcs = (
        {"n": F.sum} | dict.fromkeys(FRAGMENT, first) | dict.fromkeys(max_cols, F.max)
    )
    agg_exprs = (
        agg_funcs.get(name, F.min)(name).alias(name)
        for name in fragments.columns
        if name not in group_keys
    )
    merged = materialize(hot_df.groupBy(*group_keys).agg(*agg_exprs))
    representatives = merged.filter("is_first").selectExpr(
        "digest", f"{fragments.columns[0]} AS stand_in"
    )
    duplicates = lookup_join(
        hot_df.filter("is_first").drop(*CELL, *FRAGMENT), representatives, ["digest"]
    )
    return cold_df.unionByName(merged), materialize(duplicates)
