"""Entry points that each build a single model from the raw tables in `data_dir`.

Marts are written to `warehouse_dir`, or to scratch space if it is omitted, and then read back.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.numbers import cast_decimals_to_double
from martwright.models.dimensions import build_scd2_dimension
from martwright.models.graph import Models
from martwright.plans.warehouse import Warehouse
from martwright.sources.catalog import CUSTOMERS, PRODUCTS, SELLERS, Source
from martwright.sources.scratch import create_scratch_folder


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw customer rows with city and state standardised."""
    return Models.from_raw(spark, data_dir)["stg_customers"]


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw seller rows with city and state standardised."""
    return Models.from_raw(spark, data_dir)["stg_sellers"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw product rows with the category standardised and column names corrected."""
    return Models.from_raw(spark, data_dir)["stg_products"]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order rows with the five timestamp columns parsed."""
    return Models.from_raw(spark, data_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw item rows with the shipping deadline as both a timestamp and a date."""
    return Models.from_raw(spark, data_dir)["stg_order_items"]


def int_customers_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each customer record."""
    return Models.from_raw(spark, data_dir)["int_customers_latest"]


def int_sellers_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each seller."""
    return Models.from_raw(spark, data_dir)["int_sellers_latest"]


def int_products_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product."""
    return Models.from_raw(spark, data_dir)["int_products_latest"]


def int_orders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order."""
    return Models.from_raw(spark, data_dir)["int_orders_latest"]


def int_order_items_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order item."""
    return Models.from_raw(spark, data_dir)["int_order_items_latest"]


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension."""
    return _write_mart(spark, data_dir, warehouse_dir, "dim_customers")


def dim_sellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the seller dimension."""
    return _write_mart(spark, data_dir, warehouse_dir, "dim_sellers")


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the product dimension."""
    return _write_mart(spark, data_dir, warehouse_dir, "dim_products")


def fact_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the order fact: date keys, lead time, delay and on-time flag."""
    return _write_mart(spark, data_dir, warehouse_dir, "fact_orders")


def fact_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the item fact: surrogate keys, price, freight and GMV."""
    return _write_mart(spark, data_dir, warehouse_dir, "fact_order_items")


def agg_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the order summary: one row per order with its item totals."""
    return _write_mart(spark, data_dir, warehouse_dir, "agg_orders")


def agg_sales_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the daily sales and delivery KPIs as a full refresh."""
    return _write_mart(spark, data_dir, warehouse_dir, "agg_sales_daily")


def agg_seller_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the monthly sales and delivery KPIs per seller."""
    return _write_mart(spark, data_dir, warehouse_dir, "agg_seller_monthly")


def dim_customers_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, with a validity period for each version."""
    return _write_dimension_history(spark, data_dir, warehouse_dir, CUSTOMERS)


def dim_sellers_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 seller dimension, which tracks each seller's location over time."""
    return _write_dimension_history(spark, data_dir, warehouse_dir, SELLERS)


def dim_products_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 product dimension, which tracks category, size and listing attributes over time."""
    return _write_dimension_history(spark, data_dir, warehouse_dir, PRODUCTS)


def _write_dimension_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, source: Source
) -> DataFrame:
    table = Warehouse(spark, warehouse_dir or create_scratch_folder(spark)).table(
        f"dim_{source.name}_history"
    )
    table.replace(
        build_scd2_dimension(source, Models.from_raw(spark, data_dir).staged(source))
    )
    return table.read()


def _write_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, mart: str
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir or create_scratch_folder(spark))
    return cast_decimals_to_double(
        warehouse.store(Models.from_raw(spark, data_dir), [mart])[mart]
    )
