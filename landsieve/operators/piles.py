"""Overlap and contact queries that avoid emitting every pair of shapes in a pile.

Where n shapes overlap m others, a join would emit and shuffle n * m rows. Instead, each pile is
partitioned into blocks so that any pair of shapes, with all their fragments, shares exactly one block.
A block can therefore fully evaluate its pairs and emit only aggregates or the few pairs of interest.
Shapes with no fragment in a pile use the regular join.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from landsieve.config import TuningSetting
from landsieve.functions.regions import ContactType
from landsieve.kernels.regions import overlap_matrix, touch_matrices
from landsieve.operators import joins
from landsieve.operators.grid import CELL, Layer
from landsieve.operators.skew import BLOCK, HotKeys, assign_salt_blocks, lookup_join
from landsieve.runtime import materialize, materialize_all, run_concurrently


def aggregate_overlaps(
    left: Layer, right: Layer, least: str, above: str | None = None
) -> DataFrame:
    """For each left shape with overlaps, sum ``n`` and take the minimum of column ``least`` over the overlapping right shapes.

    The first attribute of each layer is its key. If ``above`` names a left column, only right shapes
    whose ``least`` value exceeds it are included. None of these columns may contain nulls.
    """
    left_key = left.attributes[0]
    right_key = right.attributes[0]

    def aggregate_block(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        left_rows, right_rows, geometry = _read_block(
            left_block, right_block, left_key, right_key
        )
        candidate_mask = np.ones((len(left_rows), len(right_rows)), bool)
        if above:
            candidate_mask = (
                left_rows[above].to_numpy()[:, None] < right_rows[least].to_numpy()
            )
        overlap_mask = overlap_matrix(*geometry, candidate_mask)
        has_overlap = overlap_mask.any(axis=1)
        order = pc.sort_indices(right_rows, [(least, "ascending")]).to_numpy()
        min_idx = (
            order[overlap_mask[has_overlap][:, order].argmax(axis=1)]
            if has_overlap.any()
            else order[:0]
        )
        counts = overlap_mask[has_overlap] @ right_rows["n"].to_numpy()
        return pa.table(
            {
                left_key: left_rows[left_key].filter(has_overlap),
                "n": counts,
                least: right_rows[least].take(min_idx),
            }
        )

    *regular_layers, blocks = _part(left, right)
    matches = (
        joins.overlaps(*regular_layers)
        .where(f"{least} > {above}" if above else "true")
        .select(left_key, "n", least)
    )
    if blocks:
        matches = matches.union(
            blocks.applyInArrow(aggregate_block, matches.schema.toNullable())
        )
    return matches.groupBy(left_key).agg(expr("sum(n) AS n"), F.min(least).alias(least))


def find_touching_pairs(left: Layer, right: Layer) -> DataFrame:
    """Return the key pairs whose regions touch without overlapping, with an ``along_edge`` flag.

    The layers must come from ``joins.align_for_contact``. The first attribute of each is its key.
    """
    left_key = left.attributes[0]
    right_key = right.attributes[0]

    def find_touching_in_block(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        left_rows, right_rows, geometry = _read_block(
            left_block, right_block, left_key, right_key
        )
        overlap_mask = overlap_matrix(
            *geometry, np.ones((len(left_rows), len(right_rows)), bool)
        )
        edge_contact, point_contact = touch_matrices(*geometry, ~overlap_mask)
        i, j = np.nonzero(edge_contact | point_contact)
        return pa.table(
            {
                left_key: left_rows[left_key].take(i),
                right_key: right_rows[right_key].take(j),
                "along_edge": edge_contact[i, j],
            }
        )

    *regular_layers, blocks = _part(left, right)
    pairs = joins.find_contacts(*regular_layers).where(
        f"contact < {ContactType.OVERLAP}"
    )
    pairs = pairs.selectExpr(
        left_key, right_key, f"contact = {ContactType.EDGE} AS along_edge"
    )
    return (
        pairs.union(
            blocks.applyInArrow(find_touching_in_block, pairs.schema.toNullable())
        )
        if blocks
        else pairs
    )


def _part(left: Layer, right: Layer) -> tuple[Layer, Layer, PandasCogroupedOps | None]:
    """Split the inputs into two layers without piles, plus cogrouped blocks covering all remaining pairs.

    Each right shape with a fragment in a pile is assigned one such cell as its ``home`` grouping key.
    All its fragments are grouped under that key, along with the left fragments in the same cells.
    """
    if not left.piles and not right.piles:
        return left, right, None
    right_key = right.attributes[0]
    in_piles = left.piles.only(right.rows).union(right.piles.only(right.rows))
    home_cells = materialize(
        in_piles.groupBy(right_key).agg(F.min(xxhash64(*CELL)).alias("home"))
    )
    right_by_home = lookup_join(right.rows, home_cells, [right_key], "inner")
    left_by_home = lookup_join(
        left.rows,
        materialize(right_by_home.select(*CELL, "home").distinct()),
        CELL,
        "inner",
    )
    return (
        Layer(left.piles.only(left.rows, hot=False), replicated=left.replicated),
        Layer(
            lookup_join(right.rows, home_cells, [right_key], "left_anti"),
            replicated=right.replicated,
        ),
        _cogroup_blocks(
            replace(left, rows=left_by_home),
            replace(right, rows=right_by_home),
            (left.attributes[0], right_key),
        ),
    )


def _cogroup_blocks(
    left: Layer, right: Layer, keys: tuple[str, str]
) -> PandasCogroupedOps:
    """Cogroup two layers by ``home``. Large groups are salted by ``keys``, so each shape's fragments stay together."""
    spark, sides = left.rows.sparkSession, []
    for layer in (left, right):
        df = layer.rows.select(*layer.attributes, "outline")
        sides.append(df.distinct() if layer.replicated else df)
    sides, max_rows = materialize_all(*sides), TuningSetting.CELL_FRAGMENTS.of(spark)
    hot_keys = run_concurrently(
        spark, *(partial(HotKeys.find, df, ["home"], max_rows) for df in sides)
    )
    left_grouped, right_grouped = (
        df.groupBy("home", *BLOCK)
        for df in assign_salt_blocks(sides, hot_keys, by=[[key] for key in keys])
    )
    return left_grouped.cogroup(right_grouped)


def _read_block(
    left_block: pa.Table, right_block: pa.Table, left_key: str, right_key: str
) -> tuple[pa.Table, pa.Table, list]:
    """Return each side deduplicated by key, then a list of both sides' outlines and each outline's row index."""
    unique_rows, outlines, row_indices = [], [], []
    for fragments, key in ((left_block, left_key), (right_block, right_key)):
        _, first_idx, inverse_idx = np.unique(
            fragments[key].to_numpy(), return_index=True, return_inverse=True
        )
        unique_rows.append(fragments.drop_columns("outline").take(first_idx))
        outlines.append(fragments["outline"].combine_chunks())
        row_indices.append(inverse_idx)
    return *unique_rows, outlines + row_indices
