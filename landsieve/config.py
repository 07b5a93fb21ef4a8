"""Configuration for cleaning rules, column and table names, and Spark task size limits."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date
from enum import Enum

from pyspark.sql import SparkSession

# Alert classes that indicate a clearing. All other classes indicate degradation.
CLEARING_CLASSES = ("MINERACAO", "DESMATAMENTO_CR", "DESMATAMENTO_VEG")

# A season runs from August 1 through July 31 and is named after the year in which it ends.
SEASON_END = (7, 31)


@dataclass(frozen=True)
class Rules:
    """Rules that determine which output an alert is routed to.

    An alert that overlaps the mask is kept if at least ``keep_share`` of its area is outside the mask,
    and removed if at most ``remove_share`` is. It counts as overlapping if it still intersects the mask
    after a negative buffer of ``tolerance`` degrees. Mask polygons no larger than ``sliver_m2`` are ignored.
    """

    year: int = 2023
    keep_share: float = 0.95
    remove_share: float = 0.3
    tolerance: float = 1e-9
    sliver_m2: float = 1.0
    clearing_classes: tuple[str, ...] = CLEARING_CLASSES

    def __post_init__(self) -> None:
        if not 0 <= self.remove_share < self.keep_share <= 1:
            raise ValueError("shares must satisfy 0 <= remove_share < keep_share <= 1")
        if self.tolerance < 0 or self.sliver_m2 < 0:
            raise ValueError("tolerance and sliver_m2 must not be negative")

    @property
    def date_limit(self) -> date:
        """The inclusive cutoff date of the year's mask."""
        return date(self.year, *SEASON_END)


@dataclass(frozen=True)
class Columns:
    """Maps the columns required by the cleaning job to their names in a monitoring profile.

    ``date`` may also be an SQL expression, such as ``to_date(seen, 'dd/MM/yyyy')`` for a date stored as text.
    """

    key: str = "object_id"
    uuid: str = "uuid"
    class_name: str = "class_name"
    date: str = "data_img"
    shape: str = "ogr_geometry"
    mask_class: str = "class_name"
    mask_shape: str = "geom"


@dataclass(frozen=True)
class Tables:
    """Output table names for a cleaning job. ``{year}`` is a placeholder for the mask year."""

    imported_mask: str = "imported_mask_{year}"
    rejected_archives: str = "rejected_archives_{year}"
    prepared_mask: str = "prepared_mask_{year}"
    decisions: str = "decisions_{year}"
    removables: str = "removables_{year}"
    result_mask: str = "result_mask_{year}"
    kept: str = "kept_{year}"
    quarantine: str = "quarantine_{year}"
    moves: str = "moves_{year}"
    audit: str = "audit"

    def of(self, year: int) -> Tables:
        return Tables(*(name.format(year=year) for name in astuple(self)))


class TuningSetting(Enum):
    """Spark settings that limit the work per task. They do not affect results."""

    # Cells are 2 ** -level degrees wide before dense cells are subdivided; level 5 is about 3.5 km.
    GRID_LEVEL = ("spark.landsieve.grid.level", 5)
    # Coarser grid level for large zones such as counties.
    ZONE_LEVEL = ("spark.landsieve.grid.zoneLevel", 2)
    # A cell is dense if it exceeds either limit: fragments per table or vertices per fragment.
    CELL_FRAGMENTS = ("spark.landsieve.cell.maxFragments", 512)
    FRAGMENT_VERTICES = ("spark.landsieve.fragment.maxVertices", 4096)
    # Shapes with more copies than this are deduplicated and measured once.
    SHAPE_COPIES = ("spark.landsieve.shape.maxCopies", 4)
    # Join keys with more rows than this are salted, unless the whole table fits in one task.
    KEY_ROWS = ("spark.landsieve.key.maxRows", 50_000)
    TASK_BYTES = ("spark.landsieve.task.maxBytes", 16 * 2**20)
    # Graphs with more edges than this are contracted or partitioned into blocks before traversal.
    TASK_LINKS = ("spark.landsieve.task.maxLinks", 250_000)
    # Broadcast thresholds: row count for key lists, stored bytes for everything else.
    BROADCAST_ROWS = ("spark.landsieve.broadcast.maxRows", 500_000)
    BROADCAST_BYTES = ("spark.landsieve.broadcast.maxBytes", 10 * 2**20)

    def __init__(self, key: str, default: int) -> None:
        self.key = key
        self.default = default

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))
