"""Micro-batch runner shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landsieve.runtime import discarding_intermediates, materialize
from landsieve.sources.warehouse import Warehouse


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_label)`` for each micro-batch.

    The query runs every ``trigger_interval``. Without one, it processes all available data and stops.

    Checkpoints are stored in the warehouse, so a restarted query resumes. Spark replays an interrupted
    batch with the same label. To be idempotent, ``process_batch`` must pass the label to each write,
    and write a table only after all outputs derived from that table's previous state.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates():
            # Reading the batch back in the main session restores adaptive query execution for its joins.
            process_batch(materialize(batch_df, warehouse.spark), f"{name}-{batch_id}")

    checkpoint_dir = warehouse.root / "_streams" / name
    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint_dir.path
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
