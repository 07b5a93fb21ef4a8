"""Row-level expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landsieve.functions.shapes import SHAPE


def digest(df: DataFrame, *columns: str) -> Column:
    """Return a null-safe 128-bit row hash of the given columns (all columns by default)."""
    dtypes, hash_inputs = dict(df.dtypes), []
    for name in columns or df.columns:
        # Spark's hash ignores nulls and nested array boundaries. Reversing a shape's
        # polygons and rings encodes those boundaries in the vertex order.
        shape_exprs = (
            [f"reverse(`{name}`)", f"reverse(flatten(`{name}`))"]
            if dtypes[name] == SHAPE
            else []
        )
        hash_inputs += [
            f"isnull(`{name}`)",
            *(f"array_size({expr})" for expr in shape_exprs),
            *(shape_exprs or [f"`{name}`"]),
        ]
    return F.expr(
        f"struct(xxhash64(0, {', '.join(hash_inputs)}) AS high, xxhash64(1, {', '.join(hash_inputs)}) AS low)"
    )
