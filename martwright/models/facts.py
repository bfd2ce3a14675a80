"""Builders for the order fact (one row per order) and the item fact (one row per unit sold)."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from martwright.functions.keys import surrogate_key
from martwright.functions.times import date_key, days_between, month_of_key, utc_date
from martwright.operators.joins import reduce_and_lookup

# Columns holding the purchase date (YYYYMMDD) and purchase month (YYYYMM).
PURCHASE_KEY = "order_purchase_date_key"
MONTH = "year_month"

# Columns that each builder reads from the latest orders or items.
PURCHASE_INPUTS = ("order_id", "customer_id", "order_purchase_ts")
ORDER_FACT_INPUTS = (
    *PURCHASE_INPUTS,
    "order_status",
    "order_approved_ts",
    "order_delivered_customer_ts",
    "order_estimated_delivery_ts",
)
LINE_INPUTS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_dt",
    "price",
    "freight_value",
)

ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_key",
    "seller_key",
    "customer_key",
    PURCHASE_KEY,
    "shipping_limit_date_key",
    "item_qty",
    "item_price",
    "item_freight",
    "item_gmv",
)


def build_order_fact(orders: DataFrame, *carried: Column | str) -> DataFrame:
    """Compute date keys and delivery measures for each current order. Comparisons ignore the time of day.

    `delivery_delay_days` is the estimated minus the actual delivery date, so a positive value means early.
    """
    orders_with_dates = orders.withColumns(
        {
            "purchased": utc_date("order_purchase_ts"),
            "approved": utc_date("order_approved_ts"),
            "delivered": utc_date("order_delivered_customer_ts"),
            "estimated": utc_date("order_estimated_delivery_ts"),
        }
    )
    return orders_with_dates.select(
        "order_id",
        surrogate_key("customer_id").alias("customer_key"),
        date_key("purchased").alias(PURCHASE_KEY),
        date_key("approved").alias("order_approved_date_key"),
        date_key("delivered").alias("order_delivered_customer_date_key"),
        date_key("estimated").alias("order_estimated_delivery_date_key"),
        "order_status",
        col("delivered").isNotNull().alias("is_delivered"),
        days_between("purchased", "delivered").alias("delivery_days"),
        days_between("delivered", "estimated").alias("delivery_delay_days"),
        (col("delivered") <= col("estimated")).alias("is_delivered_on_time"),
        *carried,
    )


def purchases(orders: DataFrame, *carried: Column | str) -> DataFrame:
    """Return each current order's customer key and purchase date key, which the item fact inherits."""
    key_columns = surrogate_key("customer_id").alias("customer_key"), date_key(
        "purchased"
    ).alias(PURCHASE_KEY)
    return orders.withColumn("purchased", utc_date("order_purchase_ts")).select(
        "order_id", *key_columns, *carried
    )


def order_lines(items: DataFrame, *carried: Column | str) -> DataFrame:
    """Return the keys and amounts of each current item, even if its order is missing. GMV is price plus freight."""
    return items.select(
        "order_id",
        "order_item_id",
        surrogate_key("product_id").alias("product_key"),
        surrogate_key("seller_id").alias("seller_key"),
        date_key("shipping_limit_dt").alias("shipping_limit_date_key"),
        lit(1).cast("long").alias("item_qty"),
        col("price").alias("item_price"),
        col("freight_value").alias("item_freight"),
        (col("price") + col("freight_value")).alias("item_gmv"),
        *carried,
    )


def build_item_fact(
    order_purchases: DataFrame,
    lines: DataFrame,
    *carried: Column | str,
    hot_orders: Collection[str | None] = (),
    to_lines: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner join order lines to their orders, adding the customer key and purchase date key.

    `lines` may hold item versions if `to_lines` reduces them to order lines. That step then needs no extra shuffle.
    """
    joined_df = reduce_and_lookup(
        lines, to_lines, order_purchases, "order_id", hot_orders, "inner"
    )
    return joined_df.select(*ITEM_FACT_COLUMNS, *carried)


def with_purchase_month(df: DataFrame) -> DataFrame:
    """Add the purchase month, the partition column for upserted tables."""
    return df.withColumn(MONTH, month_of_key(PURCHASE_KEY))
