"""Training and scoring jobs over the raw tables in `data_dir`. Results include actuals alongside the predictions.

If `warehouse_dir` is set, jobs read the marts stored there instead of recomputing them from the raw history.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from martwright.functions.numbers import cast_decimals_to_double
from martwright.plans.warehouse import open_models
from martwright.predictions import delivery
from martwright.predictions.categories import predict_categories
from martwright.predictions.forecast import forecast_orders
from martwright.predictions.recommendations import recommend_products
from martwright.predictions.segments import segment_buyers
from martwright.reports.buyers import lifetime_value
from martwright.reports.queries import REPORT_DATE

TRAIN_BEFORE = date(2018, 6, 1)
FORECAST_FROM = date(2018, 8, 1)


def late_delivery_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict, at purchase time, the probability of late delivery for each order after the training period."""
    return delivery.predict_late_delivery(
        open_models(spark, data_dir, warehouse_dir), train_before
    )


def delivery_days_regression(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict, at purchase time, the days to delivery for each order after the training period."""
    return delivery.delivery_days(
        open_models(spark, data_dir, warehouse_dir), train_before
    )


def product_category_imputation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict a category for each uncategorised product and for a holdout set of 3/16 of the others."""
    is_held_out = substring("product_key", 1, 1).isin("0", "1", "2")
    return predict_categories(open_models(spark, data_dir, warehouse_dir), is_held_out)


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        segment_buyers(
            lifetime_value(open_models(spark, data_dir, warehouse_dir), today)
        )
    )


def daily_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FORECAST_FROM,
) -> DataFrame:
    """Forecast four weeks of daily orders for each customer state."""
    return forecast_orders(open_models(spark, data_dir, warehouse_dir), first_day)


def product_recommendations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recommend to each buyer ten products they have not purchased yet."""
    return recommend_products(open_models(spark, data_dir, warehouse_dir))
