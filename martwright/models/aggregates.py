"""The three KPI tables.

Each takes the order fact and the order lines (or the item fact, which has a superset of their columns). Lines are
pre-aggregated per order before the join to orders. This prevents join fan-out, avoids distinct counts, and reduces an
order of any size to one row. The join also drops lines with no matching order.

Item fact rows are attributed to their own purchase date, so the two facts may come from different builds.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, when

from martwright.functions.keys import packed, unpacked
from martwright.functions.numbers import zero_if_null, safe_divide, sum_columns
from martwright.functions.times import month_of_key
from martwright.models.facts import MONTH, PURCHASE_KEY
from martwright.operators.joins import reduce_and_lookup, union_all

MONEY_TOTALS = {
    "items_price_sum": "item_price",
    "freight_sum": "item_freight",
    "gmv_sum": "item_gmv",
}
LINE_TOTALS = {"items_cnt": "item_qty", **MONEY_TOTALS}


def aggregate_line_totals(
    lines: DataFrame, *keys: Column | str, **further: Column
) -> DataFrame:
    """Sum quantity, price, freight and GMV per key. `further` supplies extra aggregates, aliased by keyword."""
    aggregates = {
        name: F.sum(measure) for name, measure in LINE_TOTALS.items()
    } | further
    return lines.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def order_summary(orders: DataFrame, lines: DataFrame, **further: Column) -> DataFrame:
    """Return every order with its item totals. Orders without items get totals of 0 and a null average."""
    return orders.join(
        aggregate_line_totals(lines, "order_id", **further), "order_id", "left"
    ).select(
        *orders.columns,
        col("items_cnt").isNotNull().alias("order_has_items"),
        zero_if_null("items_cnt").alias("order_items_qty"),
        zero_if_null("items_price_sum").alias("order_items_price"),
        zero_if_null("freight_sum").alias("order_freight"),
        zero_if_null("gmv_sum").alias("order_gmv"),
        safe_divide(zero_if_null("gmv_sum"), "items_cnt").alias("avg_gmv_per_item"),
        *further,
    )


def seller_monthly(
    orders: DataFrame, lines: DataFrame, skewed_order_ids: Collection[str | None] = ()
) -> DataFrame:
    """Compute KPIs per seller and purchase month. An order counts once for each seller that has items in it."""
    year = floor(col(MONTH) / 100).alias("year")
    month = (col(MONTH) % 100).alias("month")
    date_keys, join_type = (
        ([PURCHASE_KEY], "left") if PURCHASE_KEY in lines.columns else ([], "inner")
    )

    def aggregate_by_order_and_seller(df: DataFrame) -> DataFrame:
        return aggregate_line_totals(df, "order_id", "seller_key", *date_keys)

    lines = lines.withColumn("seller_key", packed("seller_key"))
    seller_orders = reduce_and_lookup(
        lines,
        aggregate_by_order_and_seller,
        orders.drop(*date_keys),
        "order_id",
        skewed_order_ids,
        join_type,
    )
    totals = seller_orders.groupBy(
        month_of_key(PURCHASE_KEY).alias(MONTH), "seller_key"
    ).agg(*_total_aggregates())
    return totals.select(
        MONTH,
        year,
        month,
        unpacked("seller_key").alias("seller_key"),
        *_kpi_columns(MONTH),
    )


def sales_daily(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute KPIs for each purchase date that has items. Delivery KPIs include that date's orders without items."""
    if PURCHASE_KEY not in lines.columns:
        return daily_kpis(daily_totals(orders, lines))
    # The items already carry the purchase date, so skip the order-level join and aggregate both facts by day first.
    per_order = aggregate_line_totals(lines, PURCHASE_KEY, "order_id")
    daily_sales = per_order.groupBy(PURCHASE_KEY).agg(
        count("*").alias("orders_cnt"), *sum_columns(*LINE_TOTALS)
    )
    daily_orders = orders.groupBy(PURCHASE_KEY).agg(
        count("*").alias("orders_in_fact_cnt"), *delivery_counts()
    )
    return daily_kpis(daily_sales.join(daily_orders, PURCHASE_KEY, "left"))


def daily_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the sums and counts behind the daily KPIs for every date with orders. All are additive across orders."""
    non_null_counts = [count(total).alias(f"{total}_orders") for total in MONEY_TOTALS]
    return (
        orders.join(aggregate_line_totals(lines, "order_id"), "order_id", "left")
        .groupBy(PURCHASE_KEY)
        .agg(
            *_total_aggregates(),
            count("*").alias("orders_in_fact_cnt"),
            *non_null_counts,
        )
    )


def apply_daily_totals_delta(
    totals: DataFrame, retracted: DataFrame, added: DataFrame
) -> DataFrame:
    """Update daily totals incrementally, subtracting changed orders' old contributions and adding their new ones.

    Decimals keep this exact. As in a full rebuild, a sum with no values left is null, and a date with no orders left
    is dropped.
    """
    measures = [name for name in totals.columns if name != PURCHASE_KEY]
    negated = retracted.withColumns({name: -col(name) for name in measures})
    return (
        union_all([totals, negated, added])
        .groupBy(PURCHASE_KEY)
        .agg(*sum_columns(*measures))
        .filter(col("orders_in_fact_cnt") > 0)
        .withColumns(
            {
                total: when(col(f"{total}_orders") > 0, col(total))
                for total in MONEY_TOTALS
            }
        )
    )


def daily_kpis(totals: DataFrame) -> DataFrame:
    """Derive the daily KPI table from daily totals."""
    order_count = when(col(PURCHASE_KEY).isNotNull(), col("orders_in_fact_cnt")).alias(
        "orders_in_fact_cnt"
    )
    return totals.filter(col("orders_cnt") > 0).select(
        PURCHASE_KEY, *_kpi_columns(PURCHASE_KEY), order_count
    )


def delivery_counts() -> list[Column]:
    """Return aggregate expressions that count delivered and on-time orders in the order fact."""
    return [
        count_if("is_delivered").alias("delivered_orders_cnt"),
        count_if("is_delivered_on_time").alias("on_time_orders_cnt"),
    ]


def on_time_rate() -> Column:
    """Return the ratio of on-time to delivered orders, using the `delivery_counts` columns."""
    return safe_divide("on_time_orders_cnt", "delivered_orders_cnt")


def _total_aggregates() -> list[Column]:
    return [
        count("items_cnt").alias("orders_cnt"),
        *sum_columns(*LINE_TOTALS),
        *delivery_counts(),
    ]


def _kpi_columns(period_column: str) -> list[Column | str]:
    """Return the KPI columns. Delivery KPIs describe a period, so they are null for orders without a purchase date."""
    has_period = col(period_column).isNotNull()
    return [
        "orders_cnt",
        *LINE_TOTALS,
        safe_divide("gmv_sum", "orders_cnt").alias("avg_order_value"),
        safe_divide("gmv_sum", "items_cnt").alias("avg_item_value"),
        *(
            when(has_period, col(name)).alias(name)
            for name in ("delivered_orders_cnt", "on_time_orders_cnt")
        ),
        when(has_period, on_time_rate()).alias("on_time_rate"),
    ]
