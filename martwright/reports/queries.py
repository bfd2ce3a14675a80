"""Report entry points that query the raw tables in `data_dir` and return monetary values as doubles.

If `warehouse_dir` is set, a report reads the prebuilt marts there instead of recomputing them from the raw history.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.numbers import cast_decimals_to_double
from martwright.models.dimensions import CALENDAR_START
from martwright.models.graph import Models
from martwright.plans.warehouse import open_models
from martwright.reports import buyers, delivery, products, sales, sellers

REPORT_DATE = date(2018, 10, 1)
LAST_FULL_DAY = date(2018, 9, 30)


def star_sales_by_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return sales per product category, with English category names."""
    return cast_decimals_to_double(
        sales.by_category(open_models(spark, data_dir, warehouse_dir))
    )


def star_sales_by_state_quarter(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return sales and distinct buyer counts per customer state and quarter."""
    return cast_decimals_to_double(
        sales.by_state_and_quarter(open_models(spark, data_dir, warehouse_dir))
    )


def star_sales_by_week_seller_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return weekly sales, active seller counts and weekend share per seller state."""
    return cast_decimals_to_double(
        sales.by_week_and_seller_state(open_models(spark, data_dir, warehouse_dir))
    )


def star_sales_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return dashboard totals for every combination of year, customer state and category."""
    return cast_decimals_to_double(
        sales.cube(open_models(spark, data_dir, warehouse_dir))
    )


def sales_daily_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a gap-filled daily GMV series with moving averages and the prior-year value."""
    return cast_decimals_to_double(
        sales.daily_trend(open_models(spark, data_dir, warehouse_dir))
    )


def sales_by_category_as_sold(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly sales by product category as of the purchase date."""
    return cast_decimals_to_double(
        sales.by_category_as_sold(open_models(spark, data_dir, warehouse_dir))
    )


def payment_mix_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the monthly mix of payment types and installments."""
    return cast_decimals_to_double(
        sales.payment_mix(open_models(spark, data_dir, warehouse_dir))
    )


def order_calendar(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the date dimension with daily counts of orders purchased, approved, due and delivered."""
    return sales.order_calendar(open_models(spark, data_dir, warehouse_dir))


def top_products_by_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ten best-selling products in each category."""
    return cast_decimals_to_double(
        products.best_sellers(open_models(spark, data_dir, warehouse_dir))
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify every product as A, B or C by cumulative share of sales."""
    return cast_decimals_to_double(
        products.abc_classes(open_models(spark, data_dir, warehouse_dir))
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return approximate price quantiles for each category."""
    return products.price_quantiles(open_models(spark, data_dir, warehouse_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    return products.frequently_bought_together(Models.from_raw(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return products.product_pagerank(Models.from_raw(spark, data_dir))


def seller_monthly_ranking(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each seller's monthly rank, market share and growth."""
    return cast_decimals_to_double(
        sellers.monthly_ranking(open_models(spark, data_dir, warehouse_dir))
    )


def seller_shipping_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's rate of late carrier handoffs and their average delay."""
    return sellers.shipping_deadlines(Models.from_raw(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order status transitions between batches."""
    return delivery.status_transitions(Models.from_raw(spark, data_dir))


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = CALENDAR_START,
    last_day: date = LAST_FULL_DAY,
) -> DataFrame:
    """Return open and overdue order counts per day and customer state."""
    return delivery.backlog(
        open_models(spark, data_dir, warehouse_dir), first_day, last_day
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact median and tail durations of approval, handling and transit per month."""
    return delivery.stage_times(Models.from_raw(spark, data_dir))


def delivery_by_lane(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return delivery times and on-time performance per lane (seller state to customer state)."""
    return delivery.performance_by_lane(open_models(spark, data_dir, warehouse_dir))


def freight_by_distance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return average freight by seller-to-customer distance, in 250 km buckets."""
    return delivery.freight_by_distance(open_models(spark, data_dir, warehouse_dir))


def review_score_by_delay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return review scores by delivery delay."""
    return delivery.review_scores(open_models(spark, data_dir, warehouse_dir))


def buyer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM) across all their orders."""
    return cast_decimals_to_double(
        buyers.lifetime_value(open_models(spark, data_dir, warehouse_dir), today)
    )


def buyer_cohort_retention(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly buyer retention for each first-purchase-month cohort."""
    return buyers.cohort_retention(open_models(spark, data_dir, warehouse_dir))


def approx_active_buyers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return approximate distinct buyer counts per day and over the trailing 7 and 28 days."""
    return buyers.active_buyers(open_models(spark, data_dir, warehouse_dir))


def buyer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of buyer IDs linked by account merges."""
    return buyers.identity_clusters(Models.from_raw(spark, data_dir))
