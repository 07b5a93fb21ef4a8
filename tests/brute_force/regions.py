"""Polygonal regions with JTS overlay operations and ellipsoidal areas computed from the authalic latitude."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, cached_property

import numpy as np
from pyspark import SparkContext

from tests.brute_force import formats

SNAP_TOLERANCE = 1e-9
# The GRS80 ellipsoid: semi-major axis in metres and flattening.
AXIS, FLATTENING = 6378137.0, 1 / 298.257222101
INTERSECTION, UNION, DIFFERENCE = 1, 2, 3


@cache
def jts(name: str):
    return getattr(SparkContext._jvm, f"org.locationtech.jts.{name}")


@cache
def _get_jts_functions():
    return (
        jts("io.WKBReader")().read,
        jts("io.WKBWriter")().write,
        jts("operation.overlayng.OverlayNG").overlay,
    )


class Region:
    """A multipolygon stored as a list of polygons. Set operations require valid geometry."""

    def __init__(self, polygons: list) -> None:
        self.polygons = polygons

    @classmethod
    def of(cls, polygons: list | None) -> Region:
        """Build a region from raw polygons, repairing invalid geometry with the even-odd rule."""
        raw = cls(polygons or [])
        # Also check minimum clearance: JTS treats a spike as valid once rounding gives it a nonzero width.
        if (
            not raw
            or raw.is_valid
            and jts("precision.MinimumClearance")(raw.geometry).getDistance()
            > SNAP_TOLERANCE
        ):
            return raw
        polygonizer = jts("operation.polygonize.Polygonizer")()
        lines = raw.geometry.getBoundary()
        polygonizer.add(_overlay(lines, lines, UNION))
        faces = []
        for face in polygonizer.getPolygons().toArray():
            point = face.getInteriorPoint()
            x, y = point.getX(), point.getY()
            if (
                sum(
                    formats.encloses(ring, x, y)
                    for polygon in polygons
                    for ring in polygon
                )
                % 2
            ):
                faces.append(cls.from_jts(face))
        return union(faces)

    @classmethod
    def from_jts(cls, geometry) -> Region:
        return cls(formats.from_wkb(bytes(_get_jts_functions()[1](geometry))))

    @classmethod
    def from_wkt(cls, wkt: str) -> Region:
        return cls.from_jts(jts("io.WKTReader")().read(wkt))

    @cached_property
    def geometry(self):
        return _get_jts_functions()[0](formats.to_wkb(self.polygons))

    @cached_property
    def is_valid(self) -> bool:
        return not self or self.geometry.isValid()

    @cached_property
    def box(self) -> np.ndarray:
        points = np.array(
            [point for polygon in self.polygons for ring in polygon for point in ring]
            or [(np.nan,) * 2]
        )
        return np.concatenate([points.min(axis=0), points.max(axis=0)])

    @cached_property
    def ha(self) -> float:
        return self._area(_ring_area_m2) / 1e4

    @property
    def deg2(self) -> float:
        return self._area(formats.signed_area)

    @cached_property
    def _core(self):
        return self.geometry.buffer(-SNAP_TOLERANCE)

    def pieces(self) -> list[Region]:
        return [Region([polygon]) for polygon in self.polygons]

    def overlaps(self, other: Region) -> bool:
        if not (self and other and self._core.intersects(other.geometry)):
            return False
        # Such a small negative buffer occasionally fails in JTS, so compute the intersection if the two checks disagree.
        return other._core.intersects(self.geometry) or bool(self & other)

    def is_entered(self, other: Region, depth: float) -> bool:
        """Return whether the other region extends at least ``depth`` degrees into this one."""
        return bool(self and other) and self.geometry.buffer(-depth, 64).intersects(
            other.geometry
        )

    def contact(self, other: Region) -> str | None:
        if self.overlaps(other):
            return "overlap"
        if not self.geometry.isWithinDistance(other.geometry, SNAP_TOLERANCE):
            return None
        shared_boundary = _overlay(
            self.geometry.getBoundary(), other.geometry.getBoundary(), INTERSECTION
        )
        return "edge" if shared_boundary.getLength() > SNAP_TOLERANCE else "point"

    def __bool__(self) -> bool:
        return bool(self.polygons)

    def __and__(self, other: Region) -> Region:
        return self._combine(other, INTERSECTION) if self and other else Region([])

    def __or__(self, other: Region) -> Region:
        return self._combine(other, UNION) if self and other else self or other

    def __sub__(self, other: Region) -> Region:
        return self._combine(other, DIFFERENCE) if self and other else self

    def __repr__(self) -> str:
        return f"<{len(self.polygons)} polygons of {self.ha} ha>"

    def _combine(self, other: Region, operation: int) -> Region:
        return Region.from_jts(_overlay(self.geometry, other.geometry, operation))

    def _area(self, area_fn) -> float:
        ring_areas = (
            [abs(area_fn(ring)) for ring in polygon] for polygon in self.polygons
        )
        return float(sum(shell - sum(holes) for shell, *holes in ring_areas))


class BoundingBoxIndex:
    """Spatial lookup for rows with a ``region``, using a linear scan of their bounding boxes."""

    def __init__(self, rows: Iterable) -> None:
        self.rows = [row for row in rows if row.region]
        self.boxes = (
            np.array([row.region.box for row in self.rows]).reshape(-1, 4).T.copy()
        )

    def near(self, region: Region, margin: float = SNAP_TOLERANCE) -> list:
        (west, south, east, north), boxes = (
            region.box + np.array([-1, -1, 1, 1]) * margin,
            self.boxes,
        )
        intersects = (
            (boxes[0] <= east)
            & (boxes[1] <= north)
            & (boxes[2] >= west)
            & (boxes[3] >= south)
        )
        return [self.rows[k] for k in np.flatnonzero(intersects)]

    def overlapping(self, region: Region) -> list:
        return [row for row in self.near(region) if region.overlaps(row.region)]

    def outside(self, region: Region) -> Region:
        """Subtract all indexed regions from ``region`` and return the difference."""
        for row in self.overlapping(region):
            region = region - row.region
        return region


def union(regions: Sequence[Region]) -> Region:
    if len(regions) < 2:
        return regions[0] if regions else Region([])
    regions = sorted(regions, key=lambda region: region.box[0])
    return union(regions[: len(regions) // 2]) | union(regions[len(regions) // 2 :])


def _overlay(a, b, operation: int):
    return _get_jts_functions()[2](
        a, b, operation, jts("noding.snap.SnappingNoder")(SNAP_TOLERANCE)
    )


def _ring_area_m2(ring: list) -> float:
    """Integrate the signed area between each edge and the parallel of the first vertex using Simpson's rule."""
    lon, lat = np.radians(np.array(ring)).T
    steps = 2 if np.abs(np.diff(lat)).max() < 1e-3 else 64
    weights = np.array([1, *[4, 2] * (steps // 2 - 1), 4, 1]) / (3 * steps)
    e = np.sqrt(FLATTENING * (2 - FLATTENING))
    sin_lat = np.sin(
        lat[:-1, None] + np.diff(lat)[:, None] * np.arange(steps + 1) / steps
    )
    q = (1 - e**2) * (sin_lat / (1 - (e * sin_lat) ** 2) + np.arctanh(e * sin_lat) / e)
    return AXIS**2 / 2 * float(np.diff(lon) @ ((q - q[0, 0]) @ weights))
