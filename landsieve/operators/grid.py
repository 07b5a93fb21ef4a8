"""Partition regions on a square grid whose cells serve as join and grouping keys.

Regions are cut at cell boundaries, so an oversized polygon becomes many normal-sized rows and areas
can be summed across cells. The load of each cell is then measured. A hot cell is split until its
fragments are about as large as the cell itself. A cell that is still hot holds a *pile*: shapes
stacked at one location, which no finer grid can separate. Piles are recorded for salting downstream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline_outer, lit, posexplode

from landsieve.config import TuningSetting
from landsieve.functions import regions
from landsieve.functions.shapes import BOX_FIELDS
from landsieve.operators.skew import HotKeys, broadcast_if_few, lookup_join
from landsieve.runtime import (
    COMPRESSION_OPTIONS,
    mark_materialized,
    repartition_without_coalescing,
    limit_batch_bytes,
    materialize,
    materialize_all,
    inline_or_materialize,
    repartition_small_scan,
)

# A cell spans cell_x to cell_x + 1 and cell_y to cell_y + 1, in units of 2 ** -cell_level degrees.
CELL = ["cell_x", "cell_y", "cell_level"]
CELLS_PER_DEGREE = "pow(2, cell_level)"
FRAGMENT = ["is_first", "box", "area_m2", "vertices", "outline"]

FINEST_LEVEL = 20
LEVELS_PER_SPLIT = 4
# A shape is oversized if it is wider than a cell this many levels coarser.
LEVELS_PER_CUT = 6
# Vertex limit per cell, as a multiple of the vertex limit per fragment.
LARGE_FRAGMENTS_PER_CELL = 16
# Maximum width of a bounding box, in cells of its initial grid.
CELLS_PER_BOX = 64


@dataclass(frozen=True)
class Layer:
    """Fragments keyed by grid cell, along with the cells that contain piles.

    In a ``replicated`` layer, rows are copied to every cell their bounding box intersects instead of being cut.
    """

    rows: DataFrame
    piles: HotKeys = HotKeys(CELL)
    replicated: bool = False

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.rows.columns if name not in CELL + FRAGMENT]

    def select(self, *attributes: str) -> Layer:
        """Select the given attribute expressions, keeping the geometry columns."""
        geometry_cols = [name for name in self.rows.columns if name in CELL + FRAGMENT]
        return replace(self, rows=self.rows.selectExpr(*attributes, *geometry_cols))


def cut_to_grid(
    rows: DataFrame,
    shape: str,
    sliver_m2: float | None = None,
    level: int | None = None,
    vast_level: int | None = None,
) -> DataFrame:
    """Explode the ``shape`` column into one fragment row per cell that its region overlaps.

    Rows with an empty region are dropped. Exactly one fragment per region has ``is_first`` set.
    """
    level = TuningSetting.GRID_LEVEL.of(rows.sparkSession) if level is None else level
    limit_batch_bytes(rows.sparkSession)
    parts = regions.cut_shape(
        shape, level=level, sliver_m2=sliver_m2, vast_level=vast_level
    ).alias("_parts")
    attribute_cols = [name for name in rows.columns if name != shape]
    # Projecting the cut as a plain column lets it share a Python worker with the UDF that decodes the shape.
    # A non-outer explode of that column would make Spark evaluate it twice.
    return (
        repartition_small_scan(rows)
        .select(*attribute_cols, parts)
        .select(*attribute_cols, inline_outer("_parts"))
        .filter("is_first IS NOT NULL")
    )


def cut_stored(
    rows: DataFrame, shape: str, sliver_m2: float | None = None
) -> DataFrame:
    """Like ``cut_to_grid``, but materialize the result and support shapes of any size.

    Oversized shapes are first cut on a coarse grid. The coarse fragments are then repartitioned so
    that the final cut runs in parallel across tasks.
    """
    level = TuningSetting.GRID_LEVEL.of(rows.sparkSession)
    fragments = materialize(
        cut_to_grid(rows, shape, sliver_m2, level, vast_level=level - LEVELS_PER_CUT),
        **COMPRESSION_OPTIONS,
    )
    coarse = fragments.filter(f"cell_level < {level}")
    if not coarse.count():
        return fragments
    refined = _cut_finer(
        repartition_without_coalescing(coarse, *CELL).withColumn(
            "finer", lit(LEVELS_PER_CUT)
        )
    )
    return mark_materialized(
        fragments.filter(f"cell_level = {level}").unionByName(materialize(refined))
    )


def to_default_grid(layer: Layer) -> DataFrame:
    """Re-key a layer's fragments to the default grid level so they can be realigned with other tables."""
    level = TuningSetting.GRID_LEVEL.of(layer.rows.sparkSession)
    tiled = (
        layer.rows.selectExpr("*", *enclosing_tile(level))
        .drop(*CELL)
        .withColumn("cell_level", lit(level))
    )
    return tiled.withColumnsRenamed(
        {"tile_x": "cell_x", "tile_y": "cell_y"}
    ).withColumn("is_first", lit(True))


def align(*fragments: DataFrame) -> list[Layer]:
    """Convert ``cut_to_grid`` results into layers on a shared set of cells, rebalancing hot cells."""
    return align_stored(*materialize_all(*fragments))


def align_stored(*fragments: DataFrame) -> list[Layer]:
    """Like ``align``, but for fragments that are already materialized."""
    return _rebalance_cells(fragments, _cut_finer)


def has_hot_cells(*fragments: DataFrame) -> bool:
    """Return whether aligning the materialized fragments would split a cell or detect a pile."""
    return not _find_hot_cells(fragments).isEmpty()


def filter_to_shared_cells(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Return the fragments of ``large_df`` whose cell also appears in ``small_df``."""
    return large_df.join(small_df.select(*CELL).distinct(), CELL, "left_semi")


def split_by_pile_cores(layer: Layer) -> tuple[Layer, Layer]:
    """Split a layer into fragments whose box intersects the median box of their cell's pile, and the rest."""
    median_bounds = ", ".join(
        f"percentile_approx(box.{bound}, 0.5) AS {bound}" for bound in BOX_FIELDS
    )
    cores = materialize(
        layer.piles.only(layer.rows)
        .groupBy(*CELL)
        .agg(expr(f"struct({median_bounds}) AS core"))
    )
    intersects_core = " AND ".join(
        f"box.{axis}min <= core.{axis}max AND core.{axis}min <= box.{axis}max"
        for axis in "xy"
    )
    joined = lookup_join(layer.rows, cores, CELL)
    return tuple(
        replace(
            layer,
            rows=joined.filter(f"({intersects_core}) IS {truth_value}").drop("core"),
        )
        for truth_value in ("TRUE", "NOT TRUE")
    )


def level_for_boxes(*box_dfs: DataFrame) -> int:
    """Return the default grid level, or a coarser one if any ``box`` would span too many cells."""
    boxes = reduce(DataFrame.union, (df.select("box") for df in box_dfs))
    max_extent = boxes.selectExpr(
        "max(greatest(box.xmax - box.xmin, box.ymax - box.ymin))"
    ).first()[0]
    level = TuningSetting.GRID_LEVEL.of(boxes.sparkSession)
    return (
        min(level, math.floor(math.log2(CELLS_PER_BOX / max_extent)))
        if max_extent
        else level
    )


def align_boxes(
    *box_dfs: DataFrame, margin: float = 0.0, level: int | None = None
) -> list[Layer]:
    """Build replicated layers from materialized DataFrames, first expanding each ``box`` by ``margin``.

    Unlike cut fragments, replicated rows can match neighbours across a cell boundary.
    """
    level = (
        TuningSetting.GRID_LEVEL.of(box_dfs[0].sparkSession) if level is None else level
    )
    expanded_box = expr(
        f"""struct(box.xmin - {margin}D AS xmin, box.ymin - {margin}D AS ymin,
                                box.xmax + {margin}D AS xmax, box.ymax + {margin}D AS ymax)"""
    )
    box_dfs = [
        df.filter("box.xmin IS NOT NULL")
        .withColumn("box", expanded_box)
        .drop(*CELL, "vertices")
        for df in box_dfs
    ]
    replicated_dfs = [
        df.selectExpr("*", f"{level} AS cell_level")
        .selectExpr(
            "*",
            f"explode(sequence({cell_of('box.xmin')}, {cell_of('box.xmax')})) AS cell_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({cell_of('box.ymin')}, {cell_of('box.ymax')})) AS cell_y",
        )
        for df in box_dfs
    ]
    return [
        replace(layer, replicated=True)
        for layer in _rebalance_cells(replicated_dfs, _replicate_to_subcells)
    ]


def cell_of(coordinate: str) -> str:
    """Return SQL for the cell index of a coordinate at the row's ``cell_level``."""
    return f"int(floor({coordinate} * {CELLS_PER_DEGREE}))"


def enclosing_tile(level: int) -> list[str]:
    """Return SQL for ``tile_x`` and ``tile_y``, the parent of the row's cell at a coarser ``level``."""
    shift = f"if(cell_level >= {level}, cell_level - {level}, raise_error('cells are larger than tiles'))"
    return [f"shiftright(cell_{axis}, {shift}) AS tile_{axis}" for axis in "xy"]


def _rebalance_cells(
    dfs: Sequence[DataFrame], split_fn: Callable[[DataFrame], DataFrame]
) -> list[Layer]:
    """Split hot cells consistently across all DataFrames. Each pass rewrites only the rows in those cells."""
    df_indices = range(len(dfs))
    finished_parts: list[list[DataFrame]] = [[] for _ in dfs]
    hot_cell_dfs, total_hot_cells, max_salts = [], 0, [1 for _ in dfs]
    while (hot_cells := inline_or_materialize(_find_hot_cells(dfs))) is not None:
        max_salt_exprs = (
            f"nvl(max(salts_{k}) FILTER (WHERE finer = 0), 1)" for k in df_indices
        )
        n_hot_cells, n_splits, *salts = hot_cells.selectExpr(
            "count(*)", "count_if(finer > 0)", *max_salt_exprs
        ).first()
        hot_cell_dfs, total_hot_cells, max_salts = (
            [*hot_cell_dfs, hot_cells],
            total_hot_cells + n_hot_cells,
            list(map(max, max_salts, salts)),
        )
        if not n_splits:
            break
        cells_to_split = broadcast_if_few(
            hot_cells.filter("finer > 0").select(*CELL, "finer"), n_splits
        )
        for parts, df in zip(finished_parts, dfs):
            parts.append(df.join(cells_to_split, CELL, "left_anti"))
        dfs = materialize_all(*(split_fn(df.join(cells_to_split, CELL)) for df in dfs))

    def get_piles(k: int) -> HotKeys:
        if max_salts[k] == 1:
            return HotKeys(CELL)
        piles = reduce(DataFrame.union, hot_cell_dfs).filter(
            f"finer = 0 AND salts_{k} > 1"
        )
        return HotKeys(
            CELL,
            broadcast_if_few(
                piles.selectExpr(*CELL, f"salts_{k} AS salts"), total_hot_cells
            ),
            max_salts[k],
        )

    return [
        Layer(reduce(DataFrame.unionByName, [*finished_parts[k], dfs[k]]), get_piles(k))
        for k in df_indices
    ]


def _find_hot_cells(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the hot cells with the number of levels to subdivide (``finer``) and each input's salt count."""
    spark = dfs[0].sparkSession
    max_rows = TuningSetting.CELL_FRAGMENTS.of(spark)
    max_vertices = TuningSetting.FRAGMENT_VERTICES.of(spark)
    fragment_stats = reduce(
        DataFrame.union,
        (
            df.selectExpr(
                *CELL,
                f"{k} AS frame",
                "box.*",
                "vertices" if "vertices" in df.columns else "0L AS vertices",
            )
            for k, df in enumerate(dfs)
        ),
    )
    salt_cols = [f"salts_{k}" for k in range(len(dfs))]
    task_vertices = (
        f"avg(vertices) * least(count(*), {max_rows}) / {LARGE_FRAGMENTS_PER_CELL}"
    )
    # span is the mean box size and scatter is the spread of box positions, both as fractions of the cell width.
    cell_stats = fragment_stats.groupBy(*CELL).agg(
        *(
            expr(f"ceil(count_if(frame = {k}) / {max_rows}) AS {name}")
            for k, name in enumerate(salt_cols)
        ),
        expr(f"avg(greatest(xmax - xmin, ymax - ymin)) * {CELLS_PER_DEGREE} AS span"),
        expr(f"sqrt(var_pop(xmin) + var_pop(ymin)) * {CELLS_PER_DEGREE} AS scatter"),
        expr(
            f"greatest(max(vertices), {task_vertices}) / {max_vertices} AS vertex_load"
        ),
    )

    def build_levels_expr(load: str) -> str:
        return f"if({load} > 1, ceil(log(4, {load})) + 1, 0)"

    # Subdividing only separates fragments smaller than the new cells, and only helps if most of
    # them, or more than the per-cell limit, are spatially dispersed.
    row_load = f"greatest(1, {', '.join(salt_cols)})"
    max_useful_levels = f"if(scatter > span / 2 OR {row_load} * pow(2 * scatter, 2) > 1, floor(-log2(2 * span)), 0)"
    target_levels = f"greatest(least({build_levels_expr(row_load)}, {max_useful_levels}), {build_levels_expr('vertex_load')})"
    return cell_stats.filter(f"{row_load} > 1 OR vertex_load > 1").selectExpr(
        *CELL,
        *salt_cols,
        f"int(least({target_levels}, {LEVELS_PER_SPLIT}, {FINEST_LEVEL} - cell_level)) AS finer",
    )


def _cut_finer(fragments: DataFrame) -> DataFrame:
    attribute_cols = [
        name for name in fragments.columns if name not in [*CELL, *FRAGMENT, "finer"]
    ]
    parts = posexplode(
        regions.cut_outline("outline", expr("cell_level + finer"))
    ).alias("_no", "_part")
    fragments = fragments.select(*attribute_cols, "is_first", parts)
    return fragments.selectExpr(
        *attribute_cols, "is_first AND _no = 0 AS is_first", "_part.*"
    )


def _replicate_to_subcells(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("cell_level", expr("cell_level + finer"))
    for axis in "xy":
        first_cell = (
            f"greatest({cell_of(f'box.{axis}min')}, shiftleft(cell_{axis}, finer))"
        )
        last_cell = (
            f"least({cell_of(f'box.{axis}max')}, shiftleft(cell_{axis} + 1, finer) - 1)"
        )
        rows = rows.withColumn(
            f"cell_{axis}", expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
    return rows.drop("finer")
