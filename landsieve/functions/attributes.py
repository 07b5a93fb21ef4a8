"""Column expressions for the date and class of alerts and mask features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from landsieve.config import SEASON_END, Rules


def alert_date() -> Column:
    """Return the calendar date of an alert's image."""
    return expr("date(data_img)")


def season() -> Column:
    """Return the year in which an alert's season ends, or null if its date is null."""
    return expr(f"year(date(data_img)) + int(month(date(data_img)) > {SEASON_END[0]})")


def is_on_or_before_cutoff(rules: Rules) -> Column:
    """Check whether an alert is dated on or before the cutoff. Null dates yield false rather than null."""
    # Compare the raw column so predicate pushdown can skip Parquet row groups.
    return expr(
        f"data_img IS NOT NULL AND data_img < TIMESTAMP_NTZ '{rules.date_limit}' + INTERVAL 1 DAY"
    )


def is_clearing(rules: Rules) -> Column:
    """Check whether an alert's class exactly matches a clearing class. A null class yields null."""
    return col("class_name").isin(*rules.clearing_classes)


def matches_year(year: int) -> Column:
    """Check whether a mask feature's class ends with ``year``. A null class matches every year."""
    return expr(f"class_name IS NULL OR endswith(class_name, '{year:d}')")


def mask_year() -> Column:
    """Extract the year suffix (four ASCII digits) from a mask feature's class, or null if absent."""
    return expr(
        "if(right(class_name, 4) RLIKE '[0-9]{4}', try_cast(right(class_name, 4) AS int), NULL)"
    )
