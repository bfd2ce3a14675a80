"""Seller performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, when

from martwright.functions.numbers import safe_divide
from martwright.functions.times import hours_between, month_number
from martwright.models.graph import Models
from martwright.operators.joins import lookup
from martwright.operators.ranking import with_row_numbers
from martwright.sources.catalog import ORDER_ITEMS, ORDERS


def monthly_ranking(models: Models) -> DataFrame:
    """Return each seller's monthly GMV rank, market share and month-over-month growth."""
    monthly_gmv = (
        models["agg_seller_monthly"]
        .select("year_month", "seller_key", "gmv_sum")
        .dropna()
    )
    previous_month_window = (
        Window.partitionBy("seller_key")
        .orderBy(month_number("year_month"))
        .rangeBetween(-1, -1)
    )
    with_previous_gmv = monthly_gmv.withColumn(
        "previous_gmv", F.max("gmv_sum").over(previous_month_window)
    )

    ranked = with_row_numbers(
        with_previous_gmv,
        ["year_month"],
        [desc("gmv_sum"), "seller_key"],
        accumulate="gmv_sum",
    )
    gmv_ranks = ranked.groupBy("year_month", "gmv_sum").agg(
        F.min("row_no").alias("gmv_rank")
    )
    previous_gmv = col("previous_gmv")
    return lookup(ranked, gmv_ranks, ["year_month", "gmv_sum"], "inner").select(
        *monthly_gmv.columns,
        "gmv_rank",
        safe_divide("gmv_sum", "group_total").alias("gmv_share"),
        previous_gmv,
        when(
            previous_gmv > 0, safe_divide(col("gmv_sum") - previous_gmv, previous_gmv)
        ).alias("growth"),
    )


def shipping_deadlines(models: Models) -> DataFrame:
    """Return each seller's late shipment rate and the average delay of late shipments, in hours.

    A shipment is late if the carrier received it after the seller's earliest shipping deadline for that order.
    """
    shipments = (
        models.current(ORDER_ITEMS, "order_id", "seller_id", "shipping_limit_ts")
        .filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_ts").alias("deadline"))
    )
    hours_late = hours_between("deadline", "order_delivered_carrier_ts")
    measured_count = count(hours_late)
    late_count = count_if(hours_late > 0)
    return (
        lookup(
            shipments,
            models.current(ORDERS, "order_id", "order_delivered_carrier_ts"),
            "order_id",
            "inner",
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipments_cnt"),
            measured_count.alias("measured_cnt"),
            late_count.alias("late_cnt"),
            safe_divide(late_count, measured_count).alias("late_rate"),
            avg(when(hours_late > 0, hours_late)).alias("avg_hours_late"),
        )
    )
