"""Builders for current-state dimensions with surrogate keys, SCD Type 2 dimensions and the date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    trunc,
    year,
)

from martwright.functions.keys import surrogate_key
from martwright.functions.times import date_key, month_key, week_of_year, week_start
from martwright.models.current import (
    get_attribute_columns,
    get_latest_records_per_batch,
)
from martwright.operators.latest import build_validity_periods
from martwright.sources.catalog import CUSTOMERS, PRODUCTS, SELLERS, Source

# Default date range of the date dimension.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2020, 12, 31)

SURROGATE_KEYS = {
    CUSTOMERS: "customer_key",
    PRODUCTS: "product_key",
    SELLERS: "seller_key",
}

# Columns that identify a buyer across customer records and a product's category.
BUYER = "customer_unique_id"
CATEGORY = "product_category_name"

LOAD_MONTH = "load_month"

SUNDAY, SATURDAY = 1, 7


def dimension(source: Source, latest_df: DataFrame) -> DataFrame:
    """Prepend the surrogate key column to the latest customer, product or seller records."""
    return latest_df.select(
        surrogate_key(*source.keys).alias(SURROGATE_KEYS[source]), "*"
    )


def with_load_month(df: DataFrame) -> DataFrame:
    """Add each row's load month. Upserted dimensions are partitioned by it because older rows rarely change."""
    return df.withColumn(LOAD_MONTH, month_key("load_date"))


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from `start` to `end`, inclusive. Weeks start on Sunday, which is day 1."""
    day = col("date_day")
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("date_day")
    ).select(
        date_key(day).alias("date_key"),
        day,
        year(day).cast("long").alias("year"),
        quarter(day).cast("long").alias("quarter"),
        month(day).cast("long").alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        dayofmonth(day).cast("long").alias("day"),
        week_of_year(day).alias("week_of_year"),
        dayofweek(day).cast("long").alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dayofweek(day).isin(SUNDAY, SATURDAY).alias("is_weekend"),
        trunc(day, "month").alias("month_start_date"),
        week_start(day).alias("week_start_date"),
        trunc(day, "quarter").alias("quarter_start_date"),
        trunc(day, "year").alias("year_start_date"),
    )


def build_scd2_dimension(source: Source, staged_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension, dropping rows with a null business key.

    A new version starts whenever a batch changes any cleaned attribute.
    """
    attributes = get_attribute_columns(source, staged_df)
    versions = get_latest_records_per_batch(
        source, staged_df.dropna(subset=source.keys), attributes
    )
    return build_validity_periods(
        versions, source.keys, "load_date", attributes
    ).select(
        surrogate_key(*source.keys, "valid_from").alias("version_key"),
        "*",
        col("valid_to").isNull().alias("is_current"),
    )
