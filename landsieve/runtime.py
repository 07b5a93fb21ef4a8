"""Spark session setup, materialization of intermediate results and concurrent actions."""

from __future__ import annotations

import atexit
import contextvars
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache, partial
from typing import Any

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

from landsieve.files import HadoopPath, TemporaryFolder, input_paths

# Minimum input split size and maximum row group size. Spark cannot split a row group across tasks.
SPLIT_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 128 * 2**20
# Minimum input size that justifies the overhead of a separate task.
BYTES_PER_TASK = 2**19
MAX_INLINE_ROWS = 1000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHAPE_BATCH_BYTES = 3_000_000

# Geometries rarely repeat, so skip dictionary encoding. Small row groups let many tasks read one file.
INTERMEDIATE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 2**20),
}
# Coordinates and UUIDs are a third smaller with zstd than with Spark's default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# A DataFrame whose construction triggers Spark jobs. Wrapping it in a callable lets them run concurrently.
DeferredDataFrame = Callable[[], DataFrame]

_exit_cleanup_folders: list[TemporaryFolder] = []
_intermediate_folders = contextvars.ContextVar(
    "intermediates", default=_exit_cleanup_folders
)
_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution enabled. Any other Spark 4.1 session also works."""
    builder = SparkSession.builder.appName("landsieve").config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.session.timeZone": "UTC",
            # Jobs run many short steps that share generated code, and the codegen cache defaults to only 100 classes.
            "spark.sql.codegen.cache.maxEntries": "4000",
            # No session adds its own JARs, so disable isolation to avoid remote class lookups during codegen.
            "spark.sql.artifact.isolation.enabled": "false",
            # Capturing column call sites and verbose query plans adds overhead to every step.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_batch_bytes(spark: SparkSession, max_bytes: int = SHAPE_BATCH_BYTES) -> None:
    """Cap the session's Arrow batches for Python workers at about ``max_bytes``, unless a limit is already set.

    A row may hold an entire cell or archive, so the default 10,000-row batch can span a whole large partition.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, max_bytes)


def get_shared_folder(spark: SparkSession) -> HadoopPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landsieve-"))
        path = sc.getCheckpointDir()
    return HadoopPath(spark, path)


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return (get_shared_folder(spark) / f"landsieve-{purpose}-{uuid.uuid4().hex}").path


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a temporary path in the shared folder, deleted at exit or by ``discarding_intermediates``."""
    folder = TemporaryFolder(get_shared_folder(spark))
    _intermediate_folders.get().append(folder)
    return folder.path


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` once to an intermediate folder with the given Parquet options and read them back.

    The result survives executor loss, has no lineage, gives the optimizer accurate size statistics,
    and allows column pruning in later reads.
    """
    if rows in _materialized:
        return rows
    spark = spark or rows.sparkSession
    folder = new_intermediate_path(spark)
    rows.write.options(**INTERMEDIATE_OPTIONS | options).parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized.add(materialized_df)
    return materialized_df


def mark_materialized(projection: DataFrame) -> DataFrame:
    """Mark a cheap projection of a materialized DataFrame so that ``materialize`` does not write it again."""
    _materialized.add(projection)
    return projection


def materialize_all(
    first: DataFrame, *others: DataFrame | DeferredDataFrame
) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""

    def resolve_and_materialize(rows: DataFrame | DeferredDataFrame) -> DataFrame:
        return materialize(rows if isinstance(rows, DataFrame) else rows())

    return run_concurrently(
        first.sparkSession,
        *(partial(resolve_and_materialize, rows) for rows in (first, *others)),
    )


def inline_or_materialize(rows: DataFrame) -> DataFrame | None:
    """Evaluate a DataFrame that is usually empty or small, such as a list of hot keys. Return None if empty.

    Results of up to ``MAX_INLINE_ROWS`` rows are inlined in the query plan; larger ones are materialized.
    """
    head = rows.limit(MAX_INLINE_ROWS + 1).toArrow()
    if len(head) > MAX_INLINE_ROWS:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(head, rows.schema) if len(head) else None


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """Delete data materialized in a block or function when it exits. Outputs must be written before then."""
    folders: list[TemporaryFolder] = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            folder.discard()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def memoize(compute: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that calls ``compute`` on first use and caches the result."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def get_value() -> Any:
        with lock:
            return cached_compute()

    return get_value


def stored_bytes(rows: DataFrame) -> int:
    """Return the size of a DataFrame's source files without running a job. Other sources count as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan whose files are too few and too small to use the available cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = stored_bytes(rows)
    n_tasks = min(n_cores, input_bytes // BYTES_PER_TASK)
    if (
        n_tasks < 2
        or input_bytes >= n_cores * ROW_GROUP_BYTES
        or len(paths := input_paths(rows)) >= n_tasks
    ):
        return rows
    if (
        input_bytes >= n_tasks * SPLIT_BYTES
        and sum(HadoopPath(rows.sparkSession, path).row_groups() for path in paths)
        >= n_tasks
    ):
        return rows
    return rows.repartition(n_tasks)


def group_for_kernel(rows: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group rows by ``keys`` so they can be aggregated into kernel input.

    Map-side aggregation would not reduce the shuffle. Kernels are also CPU-intensive, so small
    inputs get more partitions than adaptive coalescing would leave.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = stored_bytes(rows) // BYTES_PER_TASK + 2
    shuffled_df = (
        rows.repartition(*keys)
        if n_tasks > 8 * n_cores
        else rows.repartition(min(n_tasks, n_cores), *keys)
    )
    return shuffled_df.groupBy(*keys)


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data with an explicit partition count so AQE does not coalesce it."""
    spark = rows.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(n_tasks, *keys)


@atexit.register
def _cleanup_at_exit() -> None:
    with suppress(Py4JError, OSError):
        for folder in _exit_cleanup_folders:
            folder.discard()
