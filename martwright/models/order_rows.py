"""Union of staged orders and items, which lets incremental and streaming jobs keep their state in a single table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.models.current import RECENCY_COLUMNS
from martwright.models.graph import Models, current_name
from martwright.models.staging import stage_source
from martwright.operators.latest import latest_per_key
from martwright.sources.catalog import ORDER_ITEMS, ORDERS

# The order id comes first so that sorting by these keys clusters rows by order.
ROW_KEYS = (*ORDER_ITEMS.keys, "is_order")


def union_orders_and_items(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Stage and union orders and items, flagged by `is_order`. Columns missing from either side are null."""
    orders = (
        stage_source(ORDERS, raw_orders)
        .drop("order_purchase_dt")
        .withColumn("is_order", lit(True))
    )
    items = stage_source(ORDER_ITEMS, raw_items).withColumn("is_order", lit(False))
    return orders.unionByName(items, allowMissingColumns=True).drop("source_uri")


def current_order_rows(rows: DataFrame) -> DataFrame:
    """Return the latest record for each order and item.

    Columns added to the output of `union_orders_and_items` only break ties between otherwise equal versions.
    """
    order_by = [
        *RECENCY_COLUMNS,
        *(name for name in rows.columns if name not in (*ROW_KEYS, *RECENCY_COLUMNS)),
    ]
    return latest_per_key(rows, ROW_KEYS, order_by).select(*rows.columns)


def build_models_from_rows(latest_df: DataFrame) -> Models:
    """Return models that derive the facts and KPIs from only the given latest order and item records."""
    is_order = col("is_order")
    stored = {
        current_name(ORDERS): latest_df.filter(is_order),
        current_name(ORDER_ITEMS): latest_df.filter(~is_order),
    }
    return Models(None, stored)
