"""Zipped shapefiles as DataFrames of ``archive_id``, ``file_name``, ``delivered_at`` and ``zip_bytes``.

Delivery files are named ``<yyyymmdd-hhmmss>__<archive_id>__<file_name>``, so the same file can be
delivered more than once. Files with any other name use their modification time as the delivery time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from landsieve.files import HadoopPath, TaskFolder, input_paths
from landsieve.functions.shapes import BOX_FIELDS, bounding_box
from landsieve.operators.changes import get_latest_records
from landsieve.operators.skew import lookup_join
from landsieve.runtime import (
    ROW_GROUP_BYTES,
    repartition_without_coalescing,
    limit_batch_bytes,
    materialize,
    repartition_small_scan,
    stored_bytes,
)
from landsieve.sources.shapefile import (
    Layout,
    UnreadableArchiveError,
    decode,
    encode,
    read_zip,
    write_zip,
)

MASK_FIELDS = ("class_name", "path_row", "county")
# A file's current delivery is its latest readable one, ordered by these columns.
DELIVERY_ORDER = ("delivered_at", "archive_id")
DELIVERY_SCHEMA = """archive_id bigint, file_name string, delivered_at timestamp_ntz, status string, reason string,
    n_records int"""
DELIVERY_NAME_PATTERN = "^([0-9]{8}-[0-9]{6}[.0-9]*)__(-?[0-9]+)__(.*)$"
DELIVERY_TIME_FORMAT = "yyyyMMdd-HHmmss[.SSSSSS]"


@dataclass(frozen=True)
class Unpacked:
    """Parsed archives: one status row each in ``deliveries``, and the contents of readable ones in ``records``."""

    deliveries: DataFrame
    records: DataFrame

    def rejected(self) -> DataFrame:
        return self.deliveries.where("status != 'ok'").drop("n_records")

    def features(self, deliveries: DataFrame | None = None) -> DataFrame:
        """Return records with decoded ``geom``, optionally filtered to ``deliveries``. Handles skew by archive."""
        records = repartition_small_scan(self.records)
        if deliveries is not None:
            records = lookup_join(
                records,
                materialize(deliveries).select("archive_id"),
                ["archive_id"],
                "left_semi",
            )
        return records.withColumn("geom", decode("record")).drop("record")

    def current_features(self) -> DataFrame:
        return self.features(get_current_deliveries(self.deliveries))


def validate_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's ``status``, with a ``reason`` if it is unreadable and ``n_records`` otherwise."""
    return _parse_archives(archives, DELIVERY_SCHEMA, MASK_FIELDS)


def unpack(archives: DataFrame, fields: Sequence[str] = MASK_FIELDS) -> Unpacked:
    """Validate archives and extract their records in one pass. An invalid archive only affects its own row."""
    fields_ddl = "".join(f"{field} string, " for field in fields)
    parsed_df = materialize(
        _parse_archives(
            archives,
            f"{DELIVERY_SCHEMA}, record_no int, {fields_ddl}record binary",
            fields,
        )
    )
    return Unpacked(
        deliveries=parsed_df.where("record_no IS NULL").drop(
            "record_no", *fields, "record"
        ),
        records=parsed_df.where("record_no IS NOT NULL").select(
            "archive_id", "file_name", "record_no", *fields, "record"
        ),
    )


def get_current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest readable delivery of each file. Unreadable deliveries never supersede earlier ones."""
    return get_latest_records(
        deliveries.where("status = 'ok'"), "file_name", DELIVERY_ORDER
    )


def with_current_flag(deliveries: DataFrame) -> DataFrame:
    """Add an ``is_current`` column that flags the latest readable delivery of each file."""
    deliveries = materialize(deliveries)
    current_df = get_current_deliveries(deliveries).selectExpr(
        "archive_id", "true AS is_current"
    )
    return deliveries.join(current_df, "archive_id", "left").fillna(
        False, ["is_current"]
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as archives. Raises FileNotFoundError if there are none."""
    source_df = (
        spark.read.format("binaryFile").load(folder)
        if HadoopPath(spark, folder).exists()
        else None
    )
    paths = input_paths(source_df) if source_df else []
    if not paths:
        raise FileNotFoundError(f"there is no archive in {folder}")
    name_expr = "substring_index(path, '/', -1) AS name"
    files_df = source_df.selectExpr(name_expr, "modificationTime", "content")
    # The scan creates a task for every few files, however small, so choose the partition count by size.
    n_tasks = max(
        spark.sparkContext.defaultParallelism, stored_bytes(files_df) // ROW_GROUP_BYTES
    )
    # The scan also skips empty files, which must be reported as failed deliveries.
    empty_files_df = (
        spark.createDataFrame(pa.table({"path": paths}))
        .selectExpr(name_expr)
        .join(files_df, "name", "left_anti")
    )
    files_df = files_df.unionByName(empty_files_df, allowMissingColumns=True)
    time_expr, id_expr, file_name_expr = (
        f"regexp_extract(name, '{DELIVERY_NAME_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return files_df.repartition(n_tasks, "name").selectExpr(
        f"coalesce(try_cast({id_expr} AS bigint), xxhash64(name)) AS archive_id",
        f"if({time_expr} = '', name, coalesce(try_url_decode({file_name_expr}), {file_name_expr})) AS file_name",
        f"coalesce(to_timestamp_ntz(nullif({time_expr}, ''), '{DELIVERY_TIME_FORMAT}'), CAST(modificationTime AS timestamp_ntz))"
        " AS delivered_at",
        "content AS zip_bytes",
    )


def write_folder(archives: DataFrame, folder: str) -> None:
    """Write each archive to a file, using the naming convention that ``read_folder`` expects."""
    name_expr = "concat_ws('__', translate(string(delivered_at), ' :-', '-'), archive_id, url_encode(file_name)) AS name"
    target = TaskFolder(
        HadoopPath(archives.sparkSession, folder).make_folder().qualified()
    )

    def write_files(files: Iterator[dict]) -> None:
        for file in files:
            with target.create(file["name"]) as output:
                output.write(file["zip_bytes"] or b"")

    _for_each_partition(archives.selectExpr(name_expr, "zip_bytes"), write_files)


def export(records: DataFrame, folder: str) -> None:
    """Write one zipped shapefile per ``name``, with ``geom`` as the geometry and other columns as attributes.

    Spark aggregates the header metadata and sorts it ahead of the rows for each zip member, so a task
    can stream an archive of any size the format allows directly to the file system.
    """
    fields = [column for column in records.columns if column not in ("name", "geom")]
    numeric_flags = [
        isinstance(records.schema[field].dataType, IntegralType) for field in fields
    ]
    values = array(
        *(expr(f"binary(coalesce(string(`{field}`), ''))") for field in fields)
    ).alias("values")
    bbox = bounding_box("geom").alias("box")
    encoded_df = materialize(
        records.select("name", encode("geom").alias("record"), bbox, values)
    )
    layouts_df = encoded_df.groupBy("name").agg(expr(f"""struct(
        count(*) AS n_records,
        sum(length(record)) AS record_bytes,
        array({", ".join(f"coalesce({bound[1:]}(box.{bound}), 0)" for bound in BOX_FIELDS)}) AS extent,
        array({", ".join(f"greatest(1, max(length(values[{i}])))" for i in range(len(fields)))}) AS widths
    ) AS layout"""))
    members_df = encoded_df.selectExpr(
        "name",
        "values",
        "xxhash64(record) AS digest",
        "length(record) AS size",
        "posexplode(array(record, NULL, NULL)) AS (member_no, shape)",
    )
    target = TaskFolder(
        HadoopPath(records.sparkSession, folder).make_folder().qualified()
    )

    def write_archives(rows: Iterator[dict]) -> None:
        for name, archive_rows in groupby(rows, itemgetter("name")):
            layout = Layout(
                **next(archive_rows)["layout"], fields=fields, are_numbers=numeric_flags
            )
            member_iters = [
                map(itemgetter(column), islice(archive_rows, layout.n_records))
                for column in ("shape", "size", "values")
            ]
            with target.create(f"{name}.zip") as output:
                write_zip(output, name, layout, *member_iters)

    partitioned_df = repartition_without_coalescing(
        members_df.unionByName(layouts_df, allowMissingColumns=True), "name"
    )
    _for_each_partition(
        partitioned_df.sortWithinPartitions("name", "member_no", "values", "digest"),
        write_archives,
    )


def _parse_archives(
    archives: DataFrame, schema_ddl: str, fields: Sequence[str]
) -> DataFrame:
    """Return one status row per archive, plus one row per record if ``schema_ddl`` has a ``record`` column."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def parse_archive(archive: dict) -> Iterator[pa.RecordBatch]:
        try:
            n_records, batches = read_zip(archive.pop("zip_bytes"), fields)
        except UnreadableArchiveError as error:
            yield pa.RecordBatch.from_pylist(
                [dict(archive, status=error.args[0], reason=error.args[1])], schema
            )
            return
        yield pa.RecordBatch.from_pylist(
            [dict(archive, status="ok", n_records=n_records)], schema
        )
        for batch in batches if "record" in schema.names else ():
            archive_columns = {
                name: [archive.get(name)] * len(batch["record"])
                for name in schema.names
            }
            yield pa.RecordBatch.from_pydict(archive_columns | batch, schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            parsed
            for batch in batches
            for archive in batch.to_pylist()
            for parsed in parse_archive(archive)
        )

    limit_batch_bytes(archives.sparkSession)
    input_df = archives.select("archive_id", "file_name", "delivered_at", "zip_bytes")
    return repartition_small_scan(input_df).mapInArrow(parse_partition, schema_ddl)


def _for_each_partition(
    df: DataFrame, consume: Callable[[Iterator[dict]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        consume(row for batch in batches for row in batch.to_pylist())
        yield from ()

    limit_batch_bytes(df.sparkSession)
    df.mapInArrow(process_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
