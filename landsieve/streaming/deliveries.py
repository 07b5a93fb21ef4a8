"""Keep a raw mask table up to date as archives are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import StreamingQuery

from landsieve.functions.attributes import matches_year
from landsieve.operators.changes import filter_newer_records
from landsieve.runtime import materialize, run_concurrently
from landsieve.sources import archives
from landsieve.sources.warehouse import Warehouse
from landsieve.streaming import batches

RAW_MASK_TABLE = "raw_mask"
DELIVERIES_TABLE = "deliveries"
REJECTED_ARCHIVES_TABLE = "rejected_archives"


def import_mask(
    archive_stream: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Replace a file's features in ``raw_mask`` whenever a newer readable delivery of it arrives.

    Every archive is logged in ``deliveries``, and the unreadable ones also in ``rejected_archives``.
    """
    mask_table = warehouse[RAW_MASK_TABLE]
    log_table = warehouse[DELIVERIES_TABLE]
    rejected_table = warehouse[REJECTED_ARCHIVES_TABLE]

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        unpacked = archives.unpack(batch_df)
        latest = archives.get_current_deliveries(unpacked.deliveries)
        if log_table.exists():
            latest = filter_newer_records(
                latest,
                archives.get_current_deliveries(log_table.read()),
                "file_name",
                archives.DELIVERY_ORDER,
            )
        latest = materialize(latest)
        run_concurrently(
            warehouse.spark,
            lambda: mask_table.update(
                latest.select("file_name"), unpacked.features(latest), batch_label
            ),
            lambda: rejected_table.append(unpacked.rejected(), batch_label),
        )
        log_table.append(unpacked.deliveries, batch_label)

    return batches.start(
        archive_stream, warehouse, RAW_MASK_TABLE, process_batch, trigger_interval
    )


def get_import_status(warehouse: Warehouse, year: int) -> DataFrame:
    """Return each file's delivery counts, latest valid archive, and feature counts in total and for ``year``."""
    delivery_stats = (
        warehouse[DELIVERIES_TABLE]
        .read()
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_deliveries"),
            expr("count_if(status != 'ok') AS n_rejected"),
            expr(
                f"max(if(status = 'ok', struct({', '.join(archives.DELIVERY_ORDER)}), NULL)).archive_id AS archive_id"
            ),
        )
    )
    feature_counts = (
        warehouse[RAW_MASK_TABLE]
        .read()
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_features"),
            count_if(matches_year(year)).alias("n_of_year"),
        )
    )
    return delivery_stats.join(feature_counts, "file_name", "left").fillna(
        0, ["n_features", "n_of_year"]
    )
