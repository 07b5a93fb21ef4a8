"""Find the regions reported after a given day, for layers with an integer ``day`` column.

In a hot cell, the union of all later shapes would be recomputed for every day. Instead, shapes are pre-dissolved
by day and by progressively longer periods, as in a segment tree, so a few periods cover the time after any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landsieve.config import TuningSetting
from landsieve.operators import dissolve
from landsieve.operators.grid import CELL, Layer
from landsieve.operators.joins import BOXES_INTERSECT
from landsieve.operators.skew import HotKeys
from landsieve.runtime import materialize

# Period lengths in days. Each must divide the next.
PERIODS = (1, 8, 64, 512)
# Up to this many reports per cell, bucketing saves nothing: a day would match about as many periods as reports.
SPARSE_CELL_REPORT_LIMIT = 32


def pair_with_later_reports(subject: Layer, reports: Layer) -> tuple[Layer, Layer]:
    """Return two layers to measure with ``day`` as a join key: the subject, and the nearby later reports for each of its days."""
    daily_bounds = subject.rows.groupBy(*CELL, "day").agg(
        expr(
            "struct(min(box.xmin) AS xmin, min(box.ymin) AS ymin, max(box.xmax) AS xmax, max(box.ymax) AS ymax) AS box_a"
        )
    )
    later_reports = daily_bounds.join(_bucket_by_period(reports), CELL).filter(
        f"day < begins AND (day < since) IS NOT TRUE AND {BOXES_INTERSECT}"
    )
    if subject.piles:
        max_rows = TuningSetting.CELL_FRAGMENTS.of(subject.rows.sparkSession)
        subject = Layer(
            subject.rows, HotKeys.find(subject.rows, [*CELL, "day"], max_rows)
        )
    return subject, Layer(later_reports.select(*CELL, "day", "outline"))


def _bucket_by_period(reports: Layer) -> DataFrame:
    """Return outlines with their period's start day as ``begins``. Hot cells yield at most one outline per period.

    ``since`` is the start of the parent period, if any. Days before it get the same region from a longer period.
    """
    geometry_exprs = [*CELL, "box AS box_b", "outline"]
    hot_cells = HotKeys.find(reports.rows, CELL, SPARSE_CELL_REPORT_LIMIT)
    sparse_reports = hot_cells.only(reports.rows, hot=False).selectExpr(
        *geometry_exprs, "day AS begins", "int(NULL) AS since"
    )
    if not hot_cells:
        return sparse_reports
    period_starts = [*(f"day - pmod(day, {length})" for length in PERIODS), "int(NULL)"]
    period_structs = ", ".join(
        f"struct({start} AS begins, {parent_start} AS since)"
        for start, parent_start in zip(period_starts, period_starts[1:])
    )
    bucketed = hot_cells.only(reports.rows).selectExpr(
        *CELL, "outline", f"inline(array({period_structs}))"
    )
    bucketed = bucketed.filter("NOT since <=> begins")
    period_cols = ["begins", "since"]
    piles = HotKeys.find(
        bucketed,
        [*CELL, *period_cols],
        TuningSetting.CELL_FRAGMENTS.of(bucketed.sparkSession),
    )
    return sparse_reports.union(
        materialize(
            dissolve.union(Layer(bucketed, piles), period_cols).rows.selectExpr(
                *geometry_exprs, *period_cols
            )
        )
    )
