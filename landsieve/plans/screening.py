"""Validate a profile's alert table before cleaning, and quarantine the rows that cannot be routed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from landsieve.config import Columns
from landsieve.functions import regions
from landsieve.functions.columns import fields
from landsieve.functions.shapes import SHAPE
from landsieve.operators.selection import materialize_with_row_numbers
from landsieve.operators.skew import lookup_join
from landsieve.runtime import COMPRESSION_OPTIONS, materialize, repartition_small_scan
from landsieve.sources import wkb

ANY_TYPE = ()
TEXT_TYPES = ("string",)
TEMPORAL_TYPES = ("date", "timestamp_ntz", "timestamp")
GEOMETRY_TYPES = (SHAPE, "binary")


@dataclass(frozen=True)
class Profile:
    """Alerts in a profile's source schema, with geometries stored natively or as WKB.

    ``snapshot`` is the table as it was read. ``rows`` has the same columns plus a unique ``_row_no``,
    the decoded ``_shape``, and a ``_reason`` that is set for quarantined rows.
    """

    snapshot: DataFrame
    rows: DataFrame
    columns: Columns

    @classmethod
    def of(cls, alerts: DataFrame, columns: Columns, quarantine: bool) -> Profile:
        """Validate the schema and snapshot the input rows for a run.

        With ``quarantine``, identical rows are deduplicated and rows with a null or duplicate key are quarantined.
        """
        require_columns(
            alerts,
            "alerts",
            {
                columns.key: ANY_TYPE,
                columns.uuid: ANY_TYPE,
                columns.class_name: TEXT_TYPES,
                columns.shape: GEOMETRY_TYPES,
            },
        )
        try:
            dates = alerts.selectExpr(_build_date_sql(alerts, columns)).toDF(
                columns.date
            )
        except AnalysisException as error:
            raise ValueError(
                f"the date {columns.date} cannot be computed from the columns of alerts"
            ) from error
        require_columns(dates, "alerts", {columns.date: TEMPORAL_TYPES})
        numbered = materialize_with_row_numbers(
            repartition_small_scan(alerts), **COMPRESSION_OPTIONS
        )
        snapshot = numbered.drop("_row_no")
        df = snapshot.distinct() if quarantine else numbered
        is_binary = dict(alerts.dtypes)[columns.shape] == "binary"
        if is_binary:
            df = repartition_small_scan(df).select(
                "*",
                fields(wkb.decode(columns.shape)).alias("_status", "_reason", "_shape"),
            )
        else:
            df = df.selectExpr(
                "*", "string(NULL) AS _reason", f"`{columns.shape}` AS _shape"
            )
        if is_binary or quarantine:
            df = materialize(df.drop("_status"))
        if quarantine:
            duplicate_keys = (
                df.groupBy(columns.key)
                .agg(expr("count(*) AS _copies"))
                .filter("_copies > 1")
            )
            reason = expr(
                f"if(`{columns.key}` IS NULL, 'null key', if(_copies > 1, 'shared key', _reason))"
            )
            flagged = lookup_join(df, duplicate_keys, [columns.key]).withColumn(
                "_reason", reason
            )
            df = materialize_with_row_numbers(flagged.select(df.columns))
        return cls(snapshot, df, columns)

    def check(self) -> None:
        """Raise ValueError if a key is null or repeated, or a geometry cannot be decoded."""
        n_rows, n_keys, n_undecodable = self.rows.selectExpr(
            "count(*)", f"count(DISTINCT `{self.columns.key}`)", "count(_reason)"
        ).first()
        if n_keys != n_rows:
            raise ValueError(
                f"{n_rows - n_keys} alerts have a null or repeated {self.columns.key}"
            )
        if n_undecodable:
            raise ValueError(
                f"{n_undecodable} alerts have an undecodable {self.columns.shape}"
            )

    def quarantined(self) -> DataFrame:
        rejected = self.rows.filter("_reason IS NOT NULL").drop("_shape", "_row_no")
        return rejected.withColumnRenamed("_reason", "quarantine_reason")

    def accepted(self) -> DataFrame:
        """Return the routable rows in the standard schema, with ``_row_no`` and the source columns in ``_row``."""
        source_columns = [
            f"`{name}`"
            for name in self.rows.columns
            if name not in ("_shape", "_reason", "_row_no")
        ]
        return self.rows.filter("_reason IS NULL").selectExpr(
            f"`{self.columns.key}` AS object_id",
            f"`{self.columns.uuid}` AS uuid",
            f"`{self.columns.class_name}` AS class_name",
            f"CAST({_build_date_sql(self.rows, self.columns)} AS timestamp_ntz) AS data_img",
            "_shape AS ogr_geometry",
            f"struct({', '.join(source_columns)}) AS _row",
            "_row_no",
        )

    def repaired(self, accepted: DataFrame) -> DataFrame:
        """Restore accepted rows to their source schema and encoding, repairing invalid geometries."""
        geometry_column = self.columns.shape
        if dict(self.rows.dtypes)[geometry_column] != "binary":
            return accepted.select("_row.*").withColumn(
                geometry_column, regions.make_valid(geometry_column)
            )
        df = accepted.selectExpr("_row.*", "ogr_geometry AS _shape")
        return df.withColumn(
            geometry_column,
            coalesce(wkb.encode(regions.repair("_shape")), geometry_column),
        ).drop("_shape")


def mask_features(mask: DataFrame, columns: Columns) -> DataFrame:
    """Convert a prebuilt mask table to the standard schema and decode its geometries."""
    require_columns(
        mask,
        "the mask",
        {columns.mask_class: TEXT_TYPES, columns.mask_shape: GEOMETRY_TYPES},
    )
    mask = mask.selectExpr(
        f"`{columns.mask_class}` AS class_name", f"`{columns.mask_shape}` AS geom"
    )
    if dict(mask.dtypes)["geom"] != "binary":
        return mask
    geometry_sql = "if(reason IS NULL, shape, raise_error(concat('a mask geometry is undecodable: ', reason))) AS geom"
    return (
        repartition_small_scan(mask)
        .select("class_name", fields(wkb.decode("geom")))
        .selectExpr("class_name", geometry_sql)
    )


def require_columns(
    df: DataFrame, table_name: str, required_columns: Mapping[str, Sequence[str]]
) -> None:
    """Raise ValueError unless every required column exists with one of its allowed types."""
    actual_types = dict(df.dtypes)
    for name, allowed_types in required_columns.items():
        if name not in actual_types:
            raise ValueError(f"the column {name} is missing from {table_name}")
        if allowed_types and actual_types[name] not in allowed_types:
            raise ValueError(
                f"the column {name} of {table_name} is {actual_types[name]}, not {' or '.join(allowed_types)}"
            )


def _build_date_sql(alerts: DataFrame, columns: Columns) -> str:
    """Build the SQL for the alert date, which a profile specifies as a column name or an expression."""
    return f"`{columns.date}`" if columns.date in alerts.columns else columns.date
