"""Row-level staging transforms that clean and cast raw data. They add or drop no rows, so they also work on streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions.text import clean_lower, clean_upper
from martwright.functions.times import parse_timestamp, utc_date
from martwright.sources.catalog import (
    CATEGORY_NAMES,
    CUSTOMERS,
    LINEAGE_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Source,
)

# Maps the timestamp string columns of raw orders to their parsed column names.
ORDER_TIMESTAMP_RENAMES = {
    "order_purchase_timestamp": "order_purchase_ts",
    "order_approved_at": "order_approved_ts",
    "order_delivered_carrier_date": "order_delivered_carrier_ts",
    "order_delivered_customer_date": "order_delivered_customer_ts",
    "order_estimated_delivery_date": "order_estimated_delivery_ts",
}

# Maps the product columns misspelled in the source export to their correct names.
CORRECTED_NAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def stage_customers(raw: DataFrame) -> DataFrame:
    """Standardise city and state."""
    return raw.withColumns(
        {
            "customer_city": clean_lower("customer_city"),
            "customer_state": clean_upper("customer_state"),
        }
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    """Standardise city and state."""
    return raw.withColumns(
        {
            "seller_city": clean_lower("seller_city"),
            "seller_state": clean_upper("seller_state"),
        }
    )


def stage_category_names(raw: DataFrame) -> DataFrame:
    """Standardise the category."""
    return raw.withColumn("product_category_name", clean_lower("product_category_name"))


def stage_products(raw: DataFrame) -> DataFrame:
    """Standardise the category and rename the two columns misspelled in the source export."""
    return stage_category_names(raw).withColumnsRenamed(CORRECTED_NAMES)


def stage_orders(raw: DataFrame) -> DataFrame:
    """Parse the five order timestamps and add the purchase date. Unparseable values become null."""
    parsed_df = raw.withColumns(
        {
            name: parse_timestamp(col(src))
            for src, name in ORDER_TIMESTAMP_RENAMES.items()
        }
    )
    purchase_date = utc_date("order_purchase_ts").alias("order_purchase_dt")
    return parsed_df.select(
        "order_id",
        "customer_id",
        "order_status",
        *ORDER_TIMESTAMP_RENAMES.values(),
        purchase_date,
        *LINEAGE_COLUMNS,
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Select the item columns, with the shipping deadline as both a timestamp and a date."""
    return raw.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        col("shipping_limit_date").alias("shipping_limit_ts"),
        utc_date("shipping_limit_date").alias("shipping_limit_dt"),
        "price",
        "freight_value",
        *LINEAGE_COLUMNS,
    )


_STAGING_TRANSFORMS = {
    CUSTOMERS: stage_customers,
    ORDER_ITEMS: stage_order_items,
    ORDERS: stage_orders,
    PRODUCTS: stage_products,
    SELLERS: stage_sellers,
    CATEGORY_NAMES: stage_category_names,
}


def stage_source(source: Source, raw: DataFrame) -> DataFrame:
    """Apply a source's staging transform. Payments, reviews and geolocation pass through unchanged."""
    return _STAGING_TRANSFORMS[source](raw) if source in _STAGING_TRANSFORMS else raw
