"""Read input tables with explicit schemas from a folder containing ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landsieve.functions.shapes import SHAPE
from landsieve.runtime import repartition_small_scan
from landsieve.sources.warehouse import Warehouse

PRODUCTION_SCHEMA = """object_id bigint, uuid string, class_name string, data_img timestamp_ntz, date_audit date,
    county_id bigint, area double"""

SCHEMAS = {
    "alerts": f"""object_id bigint, uuid string, class_name string, data_img timestamp_ntz, date_audit date,
        lot string, satellite string, sensor string, orbitpoint string, quadrant string, uc string,
        county_id bigint, area double, ogr_geometry {SHAPE}""",
    "savanna_alerts": """object_id bigint, geom binary, view_date date, area double, class_name string,
        county_id bigint, uuid string""",
    "alert_changes": f"""change_id bigint, object_id bigint, change_kind string, changed_at timestamp_ntz,
        received_at timestamp_ntz, uuid string, class_name string, data_img timestamp_ntz, county_id bigint,
        ogr_geometry {SHAPE}""",
    "change_audits": "change_id bigint, date_audit date",
    "alert_history": """gid bigint, classname string, quadrant string, orbitpoint string, view_date date,
        date_audit date, lot string, sensor string, satellite string, areatotalkm double, areamunkm double,
        areauckm double, county string, uf string, uc string, publish_month date""",
    "production_alerts": PRODUCTION_SCHEMA,
    "production_mask": PRODUCTION_SCHEMA,
    "mask_features": f"gid bigint, class_name string, path_row string, image_date date, geom {SHAPE}",
    "mask_archives": "archive_id bigint, file_name string, delivered_at timestamp_ntz, zip_bytes binary",
    "counties": f"county_id bigint, county string, uf string, geom {SHAPE}",
}

PRODUCTION_TABLES = ("production_alerts", "production_mask")

BYTES_PER_BATCH = 8 * 2**30


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def read_tables(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    return {table: read(spark, folder, table) for table in tables}


def copy_to_warehouse(spark: SparkSession, folder: str, *tables: str) -> Warehouse:
    """Copy the given tables into a new warehouse, where they can be modified without affecting the source."""
    warehouse = Warehouse.fresh(spark, "copies")
    warehouse.replace(
        {table: repartition_small_scan(read(spark, folder, table)) for table in tables}
    )
    return warehouse


def read_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a table as a file stream that includes both existing and newly added files."""
    # With the default maxFileAge, Spark skips late-arriving files more than a week older than the newest.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    # Use a glob so the path can be either a single file or a folder.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")
