"""Forecast daily orders per customer state."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, dayofweek, floor, lit

from martwright.functions.numbers import zero_if_null, safe_divide
from martwright.functions.times import date_of_key, explode_date_range
from martwright.models.dimensions import CALENDAR_START
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import Models
from martwright.reports.star import join_dimension
from martwright.sources.catalog import CUSTOMERS
from martwright.sources.scratch import materialize

# Weekly exponential decay factors. The level adapts quickly to track growth; weekly seasonality changes slowly.
LEVEL_MEMORY, RHYTHM_MEMORY = 0.8, 0.97


def forecast_orders(
    models: Models, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each state's daily orders from `first_day` using only earlier orders, and include the actual counts.

    A forecast is the state's exponentially smoothed weekly order count times the weekday's share of weekly orders.
    The shares are pooled across states, as most have too few orders to estimate their own seasonality.
    """
    orders = join_dimension(models.purchases(), models, CUSTOMERS, "customer_state")
    daily_counts = materialize(
        orders.filter(col("order_id").isNotNull() & col("customer_state").isNotNull())
        .groupBy("customer_state", PURCHASE_KEY)
        .count()
        .select("customer_state", date_of_key(PURCHASE_KEY).alias("date_day"), "count")
        .filter(col("date_day") >= CALENDAR_START)
    )
    history = daily_counts.filter(col("date_day") < first_day)
    age_weeks = floor((datediff(lit(first_day), "date_day") - 1) / 7)
    weekday = dayofweek("date_day").alias("weekday")

    levels = history.groupBy("customer_state").agg(
        (
            F.sum(col("count") * F.pow(LEVEL_MEMORY, age_weeks)) * (1 - LEVEL_MEMORY)
        ).alias("per_week")
    )
    weighted_orders = F.sum(col("count") * F.pow(RHYTHM_MEMORY, age_weeks))
    seasonality = history.groupBy(weekday).agg(
        safe_divide(weighted_orders, history.agg(weighted_orders).scalar()).alias(
            "share"
        )
    )
    horizon = levels.withColumn(
        "date_day",
        explode_date_range(first_day, first_day + timedelta(horizon_days - 1)),
    )
    return (
        horizon.select("*", weekday)
        .join(seasonality, "weekday", "left")
        .join(daily_counts, ["customer_state", "date_day"], "left")
        .select(
            "customer_state",
            "date_day",
            zero_if_null("count").alias("actual_orders"),
            F.round(col("per_week") * zero_if_null("share"), 6).alias(
                "forecast_orders"
            ),
        )
    )
