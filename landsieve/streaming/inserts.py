"""Compute area and overlap metrics for newly inserted alerts.

Changes are deduplicated using Spark's state store. There is no watermark, because an insert must
be processed however late it arrives; the state grows by one ID per insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from landsieve.config import TuningSetting
from landsieve.operators import copies, grid, joins
from landsieve.operators.grid import CELL, Layer
from landsieve.operators.skew import HotKeys
from landsieve.plans import overlay
from landsieve.plans.alerts import fragments
from landsieve.plans.mask import Mask
from landsieve.sources.warehouse import Warehouse
from landsieve.streaming import batches

DAILY_TOTALS_TABLE = "daily_masked_area"
REPEAT_DETECTIONS_TABLE = "repeat_detections"
INSERTED_SHAPES_TABLE = "entered_ground"

INSERT_COLUMNS = ("change_id", "object_id", "changed_at")


def daily_masked_area(
    changes: DataFrame,
    mask: Mask,
    warehouse: Warehouse,
    late_hours: int = 24,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain insert counts, total area and masked area per day and class in ``daily_masked_area``."""
    totals_table, mask = warehouse[DAILY_TOTALS_TABLE], mask.stored()

    def process_batch(inserts: DataFrame, batch_label: str) -> None:
        metrics = inserts.join(
            overlay.measure_mask_coverage(inserts, mask, "change_id"),
            "change_id",
            "left",
        ).selectExpr(
            "date(changed_at) AS change_date",
            "class_name",
            "1L AS n_inserts",
            f"bigint(received_at > changed_at + INTERVAL {late_hours:d} HOURS) AS n_late",
            "coalesce(own_m2, 0) / 1e4 AS area_ha",
            "coalesce(inside_m2, 0) / 1e4 AS inside_ha",
        )
        metrics = (
            metrics.union(totals_table.read()) if totals_table.exists() else metrics
        )
        sum_exprs = (expr(f"sum({name}) AS {name}") for name in metrics.columns[2:])
        totals_table.replace(
            metrics.groupBy("change_date", "class_name").agg(*sum_exprs), batch_label
        )

    return batches.start(
        _get_distinct_inserts(changes),
        warehouse,
        DAILY_TOTALS_TABLE,
        process_batch,
        trigger_interval,
    )


def repeat_detections(
    changes: DataFrame,
    warehouse: Warehouse,
    within_hours: int = 720,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append pairs of overlapping alerts inserted at most ``within_hours`` apart to ``repeat_detections``.

    Each batch is joined to itself and to earlier inserts in the same grid cells and time range, so a
    pair is emitted when its second insert arrives. Time is bucketed into periods of ``within_hours``,
    and an insert is only compared with those in the same or an adjacent period.
    """
    detections_table = warehouse[REPEAT_DETECTIONS_TABLE]
    history_table = warehouse[INSERTED_SHAPES_TABLE]

    def process_batch(inserts: DataFrame, batch_label: str) -> None:
        new_fragments = entered_ground(inserts, within_hours)
        pairs = find_nearby_pairs(new_fragments, new_fragments).filter(
            "change_id_a < change_id_b"
        )
        if history_table.exists():
            min_period, max_period = new_fragments.selectExpr(
                "min(period) - 1", "max(period) + 1"
            ).first()
            recent_fragments = history_table.read().filter(
                col("period").between(lit(min_period), lit(max_period))
            )
            pairs = pairs.union(
                find_nearby_pairs(
                    new_fragments,
                    grid.filter_to_shared_cells(recent_fragments, new_fragments),
                )
            )
        pairs = pairs.filter(
            f"object_id_a != object_id_b AND abs(changed_at_a - changed_at_b) <= INTERVAL {within_hours:d} HOURS"
        )
        detections_table.append(
            pairs.selectExpr(
                "least(change_id_a, change_id_b) AS change_id_a",
                "greatest(change_id_a, change_id_b) AS change_id_b",
                "shared_m2 / 1e4 AS overlap_ha",
            ),
            batch_label,
        )
        history_table.append(new_fragments.sortWithinPartitions("period"), batch_label)

    return batches.start(
        _get_distinct_inserts(changes),
        warehouse,
        REPEAT_DETECTIONS_TABLE,
        process_batch,
        trigger_interval,
    )


def entered_ground(inserts: DataFrame, period_hours: int) -> DataFrame:
    """Split inserts into fragments tagged with their ``period``. Shapes are deduplicated only within a period."""
    period_expr = f"floor(timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', changed_at) / {period_hours:d}) AS period"
    marked = copies.marked(
        inserts.selectExpr("*", period_expr), "ogr_geometry", "period"
    )
    return fragments(
        marked,
        *INSERT_COLUMNS,
        "period",
        expr("object_id AS max_id"),
        *copies.DEDUP_COLUMNS,
    )


def find_nearby_pairs(fragments_a: DataFrame, fragments_b: DataFrame) -> DataFrame:
    """Return pairs of overlapping inserts in the same or adjacent periods, with columns suffixed ``_a`` and ``_b``."""
    a, b = copies.align(fragments_a, fragments_b)
    join_keys = [*CELL, "slot"]
    skew_threshold = TuningSetting.CELL_FRAGMENTS.of(fragments_a.sparkSession)

    def prepare_join_side(layer: Layer, suffix: str, slot_expr: str) -> Layer:
        df = layer.select(
            *(f"{name} AS {name}{suffix}" for name in (*INSERT_COLUMNS, "max_id")),
            f"{slot_expr} AS slot",
        ).rows
        return Layer(
            df,
            (
                HotKeys.find(df, join_keys, skew_threshold)
                if layer.piles
                else HotKeys(join_keys)
            ),
        )

    join_sides = prepare_join_side(a.layer, "_a", "period"), prepare_join_side(
        b.layer, "_b", "explode(sequence(period - 1, period + 1))"
    )
    # Skip measuring the overlap when all inserts of both shapes belong to the same alert.
    overlaps = joins.overlaps(*join_sides, on=["slot"]).filter(
        "least(object_id_a, object_id_b) < greatest(max_id_a, max_id_b)"
    )
    return b.for_all_copies(a.for_all_copies(overlaps, "_a"), "_b")


def _get_distinct_inserts(changes: DataFrame) -> DataFrame:
    return changes.filter("change_kind = 'insert'").dropDuplicates(["change_id"])
