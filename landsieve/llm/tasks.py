"""What the text operators share: batch functions over texts, per-worker state and bounded broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from landsieve.kernels.edges import slice_by_load
from landsieve.operators.skew import broadcast_if_few

# A kernel sees this many bytes or list elements at a time, or one longer row.
SLICE_SIZE = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


class PerWorker:
    """An object that each Python worker builds once, from plain arguments that are broadcast.

    To leave room for it, the session sends workers small batches from then on, unless it sets their size itself.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., Any], *arguments: object
    ) -> None:
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        # A worker keeps a broadcast's value from task to task, and so also what is put into it.
        slot = self._shared.value
        if "built" not in slot:
            slot["built"] = self._build(*slot["arguments"])
        return slot["built"]


def text_or_empty(text: Column | str = "text") -> Column:
    """A text that Python can decode: null becomes empty, and bytes that are not UTF-8 become U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def batch_function(
    kernel: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """A column function that applies a kernel to slices of a string, binary or array column.

    It is declared nondeterministic only so that Spark evaluates it once, however often its result is used.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            column = (
                column.combine_chunks()
                if isinstance(column, pa.ChunkedArray)
                else column
            )
            yield from (kernel(column[part]) for part in slice_by_size(column))
        pa.default_memory_pool().release_unused()

    run.__name__ = kernel.__name__
    return arrow_udf(run, returns).asNondeterministic()


def slice_by_size(column: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Part the rows of a string, binary or list array into slices of about ``size`` bytes or elements."""
    return slice_by_load(np.diff(offsets(column)), size)


def offsets(column: pa.Array) -> np.ndarray:
    """Where each row of a string, binary or list array starts among its values, and where the last ends."""
    if not len(column):
        return np.zeros(1, np.int64)
    width = np.int64 if str(column.type).startswith("large_") else np.int32
    return np.frombuffer(column.buffers()[1], width, column.offset + len(column) + 1)[
        column.offset :
    ].astype(np.int64)


def unpack(
    column: pa.Array, kind: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array as numbers, without a copy, and the bounds of its rows among them."""
    bounds = offsets(column)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data.view(kind), (bounds - bounds[0]) // np.dtype(kind).itemsize


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The binary array whose rows hold the numbers between consecutive bounds."""
    starts = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [None, starts.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start if laid end to end, and where the last ends."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Count a materialized table of narrow rows, and broadcast it if they are few."""
    return broadcast_if_few(stored, stored.count())
