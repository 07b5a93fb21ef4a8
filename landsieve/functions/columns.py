"""Make Spark column functions of kernels, which work on a batch of Arrow arrays at a time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, inline

from landsieve.kernels.arrow import apply_in_slices

Kernel = Callable[..., pa.Array]


@dataclass(frozen=True)
class ColumnFunction:
    """Called with columns or their names, and with constant options; the kernel gets both."""

    returns: str
    kernel: Kernel

    def __call__(self, *columns: Column | str, **options: object) -> Column:
        return _udf(SparkContext._active_spark_context, self, **options)(*columns)


def column_function(returns: str) -> Callable[[Kernel], ColumnFunction]:
    """Decorate a kernel that returns values of a Spark type."""
    return partial(ColumnFunction, returns)


def fields(record: Column) -> Column:
    """Spread a struct over columns. Unlike ``.*``, this evaluates it once even under a filter."""
    return inline(array(record))


@lru_cache(maxsize=128)
def _udf(
    context: SparkContext, function: ColumnFunction, **options: object
) -> Callable[..., Column]:
    """A Spark function is bound to a context, and is serialized once for it."""
    kernel = partial(function.kernel, **options)

    def run(*arrays: pa.Array) -> pa.Array:
        return apply_in_slices(kernel, *arrays)

    run.__name__ = function.kernel.__name__
    return arrow_udf(run, function.returns)
