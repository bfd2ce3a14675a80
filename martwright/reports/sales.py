"""Sales reports by category, geography and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    grouping,
    grouping_id,
    lag,
    last,
    lead,
    lit,
    trunc,
    when,
)

from martwright.functions.keys import surrogate_key
from martwright.functions.numbers import zero_if_null, safe_divide, sum_columns
from martwright.functions.text import clean_lower
from martwright.functions.times import (
    date_key,
    explode_date_range,
    month_of_key,
    year_of_key,
)
from martwright.models.aggregates import aggregate_line_totals
from martwright.models.current import get_latest_records_per_batch
from martwright.models.dimensions import CATEGORY
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import Models
from martwright.operators.joins import lookup
from martwright.operators.latest import build_validity_periods
from martwright.reports.star import join_date_dimension, join_dimension
from martwright.sources.catalog import (
    CATEGORY_NAMES,
    CUSTOMERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
)
from martwright.sources.scratch import materialize


def by_category(models: Models) -> DataFrame:
    """Aggregate orders, products, sellers, units and GMV by current product category, with its English name."""
    totals = materialize(
        join_dimension(models.sold_lines(), models, PRODUCTS, CATEGORY)
        .groupBy(CATEGORY)
        .agg(
            count_distinct("order_id").alias("orders_cnt"),
            count_distinct("product_key").alias("products_cnt"),
            count_distinct("seller_key").alias("sellers_cnt"),
            count("*").alias("items_cnt"),
            F.sum("item_gmv").alias("gmv_sum"),
        )
    )
    translations = models.current(
        CATEGORY_NAMES, CATEGORY, "product_category_name_english"
    )
    return totals.join(translations, CATEGORY, "left").select(
        CATEGORY,
        col("product_category_name_english").alias("category_english"),
        *totals.columns[1:],
        safe_divide("gmv_sum", totals.agg(F.sum("gmv_sum")).scalar()).alias(
            "gmv_share"
        ),
    )


def by_state_and_quarter(models: Models) -> DataFrame:
    """Aggregate orders, distinct buyers and sales totals by calendar quarter and current customer state."""
    orders = join_date_dimension(models.purchases(), models, "year", "quarter").join(
        aggregate_line_totals(models.lines(), "order_id"), "order_id"
    )
    return (
        join_dimension(
            orders, models, CUSTOMERS, "customer_unique_id", "customer_state"
        )
        .groupBy("year", "quarter", "customer_state")
        .agg(
            count("*").alias("orders_cnt"),
            count_distinct("customer_unique_id").alias("buyers_cnt"),
            *sum_columns("items_cnt", "gmv_sum", "freight_sum"),
        )
        .withColumn("avg_order_value", safe_divide("gmv_sum", "orders_cnt"))
    )


def by_week_and_seller_state(models: Models) -> DataFrame:
    """Aggregate active sellers, orders, GMV and weekend unit share by week (starting Sunday) and seller state."""
    items = join_date_dimension(
        models["fact_order_items"], models, "week_start_date", "is_weekend"
    )
    return (
        join_dimension(items, models, SELLERS, "seller_state")
        .groupBy("week_start_date", "seller_state")
        .agg(
            count_distinct("seller_key").alias("sellers_cnt"),
            count_distinct("order_id").alias("orders_cnt"),
            count("*").alias("items_cnt"),
            F.sum("item_gmv").alias("gmv_sum"),
            avg(col("is_weekend").cast("int")).alias("weekend_share"),
        )
    )


def cube(models: Models) -> DataFrame:
    """Build a sales cube over purchase year, customer state and category, with exact order counts.

    `total_level` is a bitmask of the rolled-up dimensions: 4 for year, 2 for state and 1 for category. An order has one
    year and one state, so order counts are additive across both. Only category must be rolled up at order grain.
    """
    order_totals = (
        join_dimension(models.lines(), models, PRODUCTS, CATEGORY)
        .groupingSets([["order_id", CATEGORY], ["order_id"]], "order_id", CATEGORY)
        .agg(
            grouping(CATEGORY).alias("all_categories"),
            count("*").alias("items_cnt"),
            F.sum("item_gmv").alias("gmv_sum"),
        )
    )
    orders = join_dimension(models.purchases(), models, CUSTOMERS, "customer_state")
    category_cols = ["all_categories", CATEGORY]
    year_state_cols = ["year", "customer_state"]
    base_totals = (
        lookup(order_totals, orders, "order_id", "inner")
        .withColumn("year", year_of_key(PURCHASE_KEY))
        .groupBy(*category_cols, *year_state_cols)
        .agg(count("*").alias("orders_cnt"), *sum_columns("items_cnt", "gmv_sum"))
    )
    grouping_sets = [
        [*category_cols, *cols]
        for cols in (year_state_cols, ["year"], ["customer_state"], [])
    ]
    measures = ["orders_cnt", "items_cnt", "gmv_sum"]
    level = grouping_id() * 2 + col("all_categories")
    totals = base_totals.groupingSets(
        grouping_sets, *category_cols, *year_state_cols
    ).agg(level.alias("total_level"), *sum_columns(*measures))
    return totals.select("total_level", *year_state_cols, CATEGORY, *measures)


def daily_trend(models: Models) -> DataFrame:
    """Return gap-filled daily GMV with 7- and 28-day moving averages, month-to-date and prior-year values.

    The windows run over one row per calendar day. The prior-year value is from the same weekday 52 weeks earlier.
    """
    daily_sales = join_date_dimension(
        models["agg_sales_daily"], models, "date_day"
    ).withColumnRenamed("date_day", "sales_day")
    fill_end_date = coalesce(
        date_sub(lead("sales_day").over(Window.orderBy("sales_day")), 1), "sales_day"
    )
    has_sales = col("date_day") == col("sales_day")
    measures = ["orders_cnt", "gmv_sum"]
    series = (
        daily_sales.withColumn("last_day", fill_end_date)
        .withColumn("date_day", explode_date_range(col("sales_day"), col("last_day")))
        .select(
            "date_day",
            *(
                zero_if_null(when(has_sales, col(name))).alias(name)
                for name in measures
            ),
        )
    )
    date_window = Window.orderBy("date_day")

    def moving_average(num_days: int) -> Column:
        trailing_window = date_window.rowsBetween(1 - num_days, 0)
        return safe_divide(
            F.sum("gmv_sum").over(trailing_window), count("*").over(trailing_window)
        )

    return series.withColumns(
        {
            "gmv_avg_7d": moving_average(7),
            "gmv_avg_28d": moving_average(28),
            "gmv_month_to_date": F.sum("gmv_sum").over(
                date_window.partitionBy(trunc("date_day", "month"))
            ),
            "gmv_year_ago": lag("gmv_sum", 52 * 7).over(date_window),
        }
    )


def by_category_as_sold(models: Models) -> DataFrame:
    """Aggregate monthly sales by product category as of the purchase date.

    Sales that predate a product's first batch use its earliest category. Sales are pre-aggregated by product and day
    before the point-in-time join to each product's few validity periods, so best sellers do not skew the join.
    """
    versions = get_latest_records_per_batch(
        PRODUCTS,
        models.staged(PRODUCTS).filter(col("product_id").isNotNull()),
        [CATEGORY],
    )
    forward_window = (
        Window.partitionBy("product_id")
        .orderBy("valid_from")
        .rowsBetween(0, Window.unboundedFollowing)
    )
    periods = build_validity_periods(
        versions, PRODUCTS.keys, "load_date", [CATEGORY]
    ).select(
        surrogate_key("product_id").alias("product_key"),
        CATEGORY,
        when(col("version_no") > 1, date_key("valid_from")).alias("from_key"),
        date_key("valid_to").alias("to_key"),
        (~last(CATEGORY).over(forward_window).eqNullSafe(col(CATEGORY))).alias(
            "has_moved"
        ),
    )
    purchase_key = col(PURCHASE_KEY)
    sales = aggregate_line_totals(
        models["fact_order_items"].filter(purchase_key.isNotNull()),
        "product_key",
        PURCHASE_KEY,
    )
    in_period = coalesce(purchase_key >= col("from_key"), lit(True)) & coalesce(
        purchase_key < col("to_key"), lit(True)
    )
    return (
        lookup(sales, periods, "product_key")
        .filter(in_period)
        .groupBy(month_of_key(PURCHASE_KEY).alias("year_month"), CATEGORY)
        .agg(
            *sum_columns("items_cnt", "gmv_sum"),
            F.sum(when(col("has_moved"), col("items_cnt")).otherwise(0)).alias(
                "moved_items_cnt"
            ),
        )
    )


def payment_mix(models: Models) -> DataFrame:
    """Aggregate current payments by purchase month and type: counts, value, monthly share and average installments."""
    payments = models.current(PAYMENTS, *PAYMENTS.columns)
    dated_orders = models.purchases().filter(col(PURCHASE_KEY).isNotNull())
    installments = col("payment_installments")
    value_sum = F.sum("payment_value")
    return (
        lookup(payments, dated_orders, "order_id", "inner")
        .withColumns(
            {
                "year_month": month_of_key(PURCHASE_KEY),
                "payment_type": clean_lower("payment_type"),
            }
        )
        .groupBy("year_month", "payment_type")
        .agg(
            count("*").alias("payments_cnt"),
            count_distinct("order_id").alias("orders_cnt"),
            value_sum.alias("value_sum"),
            safe_divide(
                value_sum, F.sum(value_sum).over(Window.partitionBy("year_month"))
            ).alias("value_share"),
            avg(when(installments >= 1, installments)).alias("avg_installments"),
        )
    )


def order_calendar(models: Models) -> DataFrame:
    """Return the full date dimension with daily counts of orders purchased, approved, due and delivered."""
    event_date_keys = {
        "purchased_cnt": PURCHASE_KEY,
        "approved_cnt": "order_approved_date_key",
        "due_cnt": "order_estimated_delivery_date_key",
        "delivered_cnt": "order_delivered_customer_date_key",
    }
    counts = (
        models["fact_orders"]
        .unpivot([], list(event_date_keys.values()), "event", "date_key")
        .groupBy("date_key")
        .agg(
            *(
                count_if(col("event") == key).alias(name)
                for name, key in event_date_keys.items()
            )
        )
    )
    return (
        models["dim_date"]
        .join(counts, "date_key", "left")
        .fillna(0, list(event_date_keys))
    )
