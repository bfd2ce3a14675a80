"""Model and column descriptions, stored as metadata on the tables and views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

TABLE_DESCRIPTIONS = {
    "stg_customers": "Every delivered version of a customer record, with city and state standardised.",
    "stg_order_items": "Every delivered version of an order item, with its shipping deadline as time and date.",
    "stg_orders": "Every delivered state of an order, with its times parsed.",
    "stg_products": "Every delivered version of a product, with its category standardised.",
    "stg_sellers": "Every delivered version of a seller, with city and state standardised.",
    "int_customers_latest": "The current version of each customer record.",
    "int_order_items_latest": "The current version of each order item, whether or not its order has arrived.",
    "int_orders_latest": "The current state of each order.",
    "int_products_latest": "The current version of each product.",
    "int_sellers_latest": "The current version of each seller.",
    "dim_customers": "One row per customer record, as last delivered. A person has one record for each order.",
    "dim_products": "One row per product, as last delivered.",
    "dim_sellers": "One row per seller, as last delivered.",
    "dim_date": "One row per calendar day.",
    "fact_orders": "One row per order of any status, with its dates and delivery measures.",
    "fact_order_items": "One row per unit sold in a known order, with amounts that add up along every dimension.",
    "agg_orders": "One row per order: its delivery measures together with the totals of its items.",
    "agg_sales_daily": "Sales and delivery KPIs per purchase day with items. Daily runs merge the newest days in.",
    "agg_seller_monthly": "Sales and delivery KPIs per seller and purchase month.",
}

# A column name has the same meaning in every model.
COLUMN_DESCRIPTIONS = {
    "load_date": "Date of the batch that delivered this version.",
    "ingestion_ts": "When this version was loaded.",
    "source_file": "Name of the file that this version came in.",
    "source_uri": "Location of the file that this version came in.",
    "customer_key": "Surrogate key of dim_customers: the MD5 of customer_id.",
    "customer_id": "The marketplace's id of the customer record of one order.",
    "customer_unique_id": "The person behind the record; the same over all their orders.",
    "customer_zip_code_prefix": "First five digits of the customer's zip code, as text.",
    "customer_city": "The customer's city, trimmed and in lower case.",
    "customer_state": "The customer's state code, trimmed and in upper case.",
    "product_key": "Surrogate key of dim_products: the MD5 of product_id.",
    "product_id": "The marketplace's id of the product.",
    "product_category_name": "The product's category, trimmed and in lower case.",
    "product_name_length": "Characters in the listing's title.",
    "product_description_length": "Characters in the listing's description.",
    "product_photos_qty": "Photos in the listing.",
    "product_weight_g": "Weight in grams.",
    "product_length_cm": "Length in centimetres.",
    "product_height_cm": "Height in centimetres.",
    "product_width_cm": "Width in centimetres.",
    "seller_key": "Surrogate key of dim_sellers: the MD5 of seller_id.",
    "seller_id": "The marketplace's id of the seller.",
    "seller_zip_code_prefix": "First five digits of the seller's zip code, as text.",
    "seller_city": "The seller's city, trimmed and in lower case.",
    "seller_state": "The seller's state code, trimmed and in upper case.",
    "date_key": "The day as the number YYYYMMDD.",
    "date_day": "The day as a date.",
    "year": "Calendar year.",
    "quarter": "Quarter of the year, 1 to 4.",
    "month": "Month of the year, 1 to 12.",
    "month_name": "English name of the month.",
    "day": "Day of the month.",
    "week_of_year": "Sunday-based week, 0 to 53; days before the first Sunday are week 0.",
    "day_of_week": "1 for Sunday to 7 for Saturday.",
    "day_name": "English name of the weekday.",
    "is_weekend": "Whether the day is a Saturday or Sunday.",
    "month_start_date": "First day of the month.",
    "week_start_date": "The Sunday on or before the day.",
    "quarter_start_date": "First day of the quarter.",
    "year_start_date": "First day of the year.",
    "order_id": "The marketplace's id of the order.",
    "order_item_id": "Number of the item within its order.",
    "order_purchase_ts": "When the order was placed; null if the delivered text is no time.",
    "order_purchase_dt": "UTC day of the purchase.",
    "order_approved_ts": "When payment was approved.",
    "order_delivered_carrier_ts": "When the order was handed to the carrier.",
    "order_delivered_customer_ts": "When the customer received the order.",
    "order_estimated_delivery_ts": "The time for which delivery was promised.",
    "shipping_limit_ts": "The time by which the seller had to hand the item to the carrier.",
    "shipping_limit_dt": "UTC day of the shipping deadline.",
    "price": "Price of the unit, as delivered.",
    "freight_value": "Freight charged for the unit, as delivered.",
    "order_purchase_date_key": "UTC day of the purchase, as YYYYMMDD.",
    "order_approved_date_key": "UTC day on which payment was approved, as YYYYMMDD.",
    "order_delivered_customer_date_key": "UTC day on which the customer received the order, as YYYYMMDD.",
    "order_estimated_delivery_date_key": "UTC day for which delivery was promised, as YYYYMMDD.",
    "shipping_limit_date_key": "UTC day by which the seller had to hand the item to the carrier, as YYYYMMDD.",
    "order_status": "The order's latest status, as delivered.",
    "is_delivered": "Whether the order has a delivery date, whatever its status.",
    "delivery_days": "Calendar days from purchase to delivery.",
    "delivery_delay_days": "Promised day minus delivery day: positive is early, negative is late.",
    "is_delivered_on_time": "Whether delivery was on or before the promised day; null if either is unknown.",
    "item_qty": "Always 1: each row is one unit.",
    "item_price": "Price of the unit.",
    "item_freight": "Freight charged for the unit.",
    "item_gmv": "Gross merchandise value: price plus freight, null if either is.",
    "order_has_items": "Whether the order has at least one item.",
    "order_items_qty": "Units in the order.",
    "order_items_price": "Sum of the order's item prices, 0 without any.",
    "order_freight": "Sum of the order's freight, 0 without any.",
    "order_gmv": "Sum of the order's item GMV, 0 without any.",
    "avg_gmv_per_item": "The order's GMV per unit; null without items.",
    "year_month": "Purchase month as the number YYYYMM.",
    "orders_cnt": "Orders with items, each counted once.",
    "items_cnt": "Units sold.",
    "items_price_sum": "Sum of item prices.",
    "freight_sum": "Sum of freight.",
    "gmv_sum": "Sum of item GMV.",
    "avg_order_value": "GMV per order with items.",
    "avg_item_value": "GMV per unit.",
    "delivered_orders_cnt": "Orders that have been delivered.",
    "on_time_orders_cnt": "Orders delivered by the promised day.",
    "on_time_rate": "On-time orders as a fraction of delivered ones; null if none was delivered.",
    "orders_in_fact_cnt": "All orders of the day, with or without items.",
    "merged_on": "Date of the incremental run that last recomputed the row.",
    "load_month": "Month of load_date, as the number YYYYMM.",
}


def table_properties(mart: str) -> dict:
    """Return the table properties that store a mart's description when its data is committed."""
    return {"description": TABLE_DESCRIPTIONS[mart]}


def with_column_comments(df: DataFrame) -> DataFrame:
    """Attach each column's description as a comment, which is persisted in Parquet files and shown by DESCRIBE."""
    return df.select(
        *(
            col(name).alias(name, metadata={"comment": COLUMN_DESCRIPTIONS[name]})
            for name in df.columns
        )
    )
