"""Deduplication to the latest row per key, change detection and SCD Type 2 validity periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of the row that sorts highest for each key. Nulls sort lowest and are valid keys.

    `aggregates` are additional aggregations over all rows of the key. The row is selected with an aggregation, so
    map-side partial aggregation shuffles only one row per key and task, however skewed the key is.
    """
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_latest"), *aggregates
    )
    return latest_df.select(
        *("_latest.*" if name == "_latest" else name for name in latest_df.columns)
    )


def with_change_flags(
    df: DataFrame, keys: Sequence[str], date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Add `is_first` and `is_changed`, which is true if any attribute differs from the key's previous row (null-safe).

    `df` must have at most one row per key and day, which bounds each window by the number of days.
    """
    current = struct(*attributes)
    previous = lag(current).over(Window.partitionBy(*keys).orderBy(date_col))
    flags = {
        "is_first": col("_previous").isNull(),
        "is_changed": col("_previous").isNotNull() & (col("_previous") != current),
    }
    return df.withColumn("_previous", previous).withColumns(flags).drop("_previous")


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from one row per key and day, collapsing consecutive rows with equal attributes.

    Adds a 1-based `version_no`, `valid_from`, and `valid_to`, which is exclusive and null for the current version.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    changes_df = with_change_flags(df, keys, date_col, attributes).filter(
        col("is_first") | col("is_changed")
    )
    return changes_df.select(
        *keys,
        *attributes,
        row_number().over(window).cast("long").alias("version_no"),
        col(date_col).alias("valid_from"),
        lead(date_col).over(window).alias("valid_to"),
    )
