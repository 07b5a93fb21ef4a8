"""Filter wide materialized rows by a large set of keys without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landsieve.config import TuningSetting
from landsieve.operators.skew import lookup_join
from landsieve.runtime import materialize, stored_bytes

# A row's position across Parquet files. Relies on Spark giving each file it writes a unique name.
ROW_POSITION_COLUMNS = (
    "_metadata.file_name AS _file",
    "_metadata.row_index AS _row_no",
)

WORDS_PER_BLOCK = 16
WORD = f"int(_row_no DIV 64 % {WORDS_PER_BLOCK})"
BIT = "shiftleft(1L, int(_row_no % 64))"


def materialize_with_row_numbers(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize rows with a ``_row_no`` that is unique across files, so no file name is needed to identify a row."""
    return materialize(
        rows.selectExpr("*", "monotonically_increasing_id() AS _row_no"), **options
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str = "semi") -> DataFrame:
    """Run a ``semi`` or ``anti`` join on all columns of ``keys_df``, for rows with ``ROW_POSITION_COLUMNS`` or row numbers.

    Only keys and row positions are joined, and that join is skipped if the keys are row numbers.
    The matches are applied to the file scan as a bitmap with one bit per row, which remains small
    enough to broadcast even when the keys far exceed the broadcast limit.
    """
    by_row_number = keys_df.columns == ["_row_no"] and "_file" not in rows.columns
    if not by_row_number and stored_bytes(rows) <= TuningSetting.TASK_BYTES.of(
        rows.sparkSession
    ):
        return rows.join(keys_df, keys_df.columns, how)
    rows, block_keys = _with_block(rows), (
        ["_file", "_block"] if "_file" in rows.columns else ["_block"]
    )
    matched_positions = (
        _with_block(keys_df)
        if by_row_number
        else rows.join(keys_df, keys_df.columns, "semi")
    )
    word_exprs = ", ".join(
        f"bit_or(if({WORD} = {k}, {BIT}, 0))" for k in range(WORDS_PER_BLOCK)
    )
    bitmaps = matched_positions.groupBy(*block_keys).agg(
        expr(f"array({word_exprs}) AS _bitmap")
    )
    condition = (
        f"(coalesce(_bitmap[{WORD}], 0) & {BIT}) {'!=' if how == 'semi' else '='} 0"
    )
    return (
        lookup_join(rows, materialize(bitmaps), block_keys)
        .filter(condition)
        .drop("_block", "_bitmap")
    )


def _with_block(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", f"_row_no DIV {64 * WORDS_PER_BLOCK} AS _block")
