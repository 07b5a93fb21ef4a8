"""Native Spark expressions for stored shapes. Each function takes the name of a shape column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

SHAPE = "array<array<array<struct<x:double,y:double>>>>"
BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
BOX = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"


def polygon_count(shape: str) -> Column:
    return expr(f"array_size({shape})")


def ring_count(shape: str) -> Column:
    return expr(f"array_size(flatten({shape}))")


def vertex_count(shape: str) -> Column:
    """Count all stored vertices, including ring-closing vertices."""
    return expr(f"array_size(flatten(flatten({shape})))")


def bounding_box(shape: str) -> Column:
    """Return the bounding box of all stored vertices. Its fields are null for a null or empty shape."""
    bounds = (
        f"array_{agg}(flatten(flatten({shape})).{axis}) AS {axis}{agg}"
        for agg in ("min", "max")
        for axis in "xy"
    )
    return expr(f"struct({', '.join(bounds)})")
