"""Buyer reports. A buyer is a unique person (`customer_unique_id`), whereas customer records are created per order."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    min_by,
    sequence,
    when,
)

from martwright.functions.numbers import zero_if_null, safe_divide
from martwright.functions.sketches import distinct_estimate, distinct_sketch
from martwright.functions.times import (
    date_of_key,
    days_between,
    month_number,
    month_of_key,
)
from martwright.models.aggregates import aggregate_line_totals
from martwright.models.dimensions import BUYER
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import Models
from martwright.operators.components import find_connected_components
from martwright.operators.joins import lookup
from martwright.reports.star import join_date_dimension, join_dimension
from martwright.sources.catalog import CUSTOMERS
from martwright.sources.scratch import materialize


def buyer_orders(models: Models) -> DataFrame:
    """Join orders to their customer record's current buyer, dropping rows with a null id, purchase date or buyer."""
    orders_df = join_dimension(models.purchases(), models, CUSTOMERS, BUYER)
    return orders_df.select("order_id", PURCHASE_KEY, BUYER).filter(
        col("order_id").isNotNull()
        & col(PURCHASE_KEY).isNotNull()
        & col(BUYER).isNotNull()
    )


def lifetime_value(models: Models, as_of_date: date) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each buyer."""
    first_purchase_date = date_of_key("first_key")
    last_purchase_date = date_of_key("last_key")
    return (
        buyer_orders(models)
        .join(aggregate_line_totals(models.lines(), "order_id"), "order_id", "left")
        .groupBy(BUYER)
        .agg(
            count("*").alias("orders_cnt"),
            zero_if_null(F.sum("items_cnt")).alias("items_cnt"),
            zero_if_null(F.sum("gmv_sum")).alias("gmv_sum"),
            F.min(PURCHASE_KEY).alias("first_key"),
            F.max(PURCHASE_KEY).alias("last_key"),
        )
        .withColumns(
            {
                "first_purchase_date": first_purchase_date,
                "last_purchase_date": last_purchase_date,
                "recency_days": days_between(last_purchase_date, lit(as_of_date)),
                "avg_days_between": safe_divide(
                    days_between(first_purchase_date, last_purchase_date),
                    col("orders_cnt") - 1,
                ),
            }
        )
        .drop("first_key", "last_key")
    )


def cohort_retention(models: Models) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    buyer_months_df = join_date_dimension(buyer_orders(models), models).select(
        BUYER, month_of_key(PURCHASE_KEY).alias("month")
    )
    # Deduplicating limits each buyer's window partition to one row per calendar month, regardless of order volume.
    cohorts_df = buyer_months_df.distinct().withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(BUYER))
    )
    return (
        cohorts_df.groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("buyers_cnt"))
        .withColumn(
            "cohort_size",
            min_by("buyers_cnt", "months_since").over(
                Window.partitionBy("cohort_month")
            ),
        )
        .withColumn("retention", safe_divide("buyers_cnt", "cohort_size"))
    )


def active_buyers(models: Models, window_days: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Estimate distinct buyers over each trailing window in `window_days`, for every day with orders.

    Orders are scanned once to build daily sketches, which are then unioned for the longer windows.
    """
    daily_sketches_df = (
        join_date_dimension(buyer_orders(models), models, "date_day")
        .groupBy("date_day")
        .agg(count("*").alias("orders"), distinct_sketch(BUYER).alias("sketch"))
    )
    day_offset = col("age")
    return (
        daily_sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("date_day", day_offset).alias("date_day"))
        .agg(
            F.sum(when(day_offset == 0, col("orders"))).alias("orders_cnt"),
            *(
                distinct_estimate(when(day_offset < days, col("sketch"))).alias(
                    f"buyers_{days}d"
                )
                for days in window_days
            ),
        )
        .filter(col("orders_cnt").isNotNull())
    )


def identity_clusters(models: Models) -> DataFrame:
    """Cluster buyer ids that ever shared a customer record, directly or transitively, under their minimum id.

    Each buyer id is linked only to its record's minimum id, which yields the same connected components as all pairs.
    """
    customer_buyers_df = materialize(
        models.staged(CUSTOMERS).select("customer_id", BUYER).dropna().distinct()
    )
    customers_df = materialize(
        customer_buyers_df.groupBy("customer_id").agg(
            F.min(BUYER).alias("anchor"), count("*").alias("ids")
        )
    )
    edges_df = lookup(
        customer_buyers_df, customers_df.filter(col("ids") > 1), "customer_id", "inner"
    )
    components_df = find_connected_components(
        edges_df, BUYER, "anchor"
    ).withColumnRenamed("node", BUYER)

    # Attribute each customer record to its minimum buyer id (`anchor`) so it is counted exactly once in its cluster.
    record_counts_df = customers_df.select(
        col("anchor").alias(BUYER), lit(1).alias("records")
    )
    buyers_df = (
        customer_buyers_df.select(BUYER, lit(0).alias("records"))
        .unionByName(record_counts_df)
        .groupBy(BUYER)
        .agg(F.sum("records").alias("records"))
    )
    members_df = materialize(
        buyers_df.join(components_df, BUYER, "left").withColumn(
            "cluster_id", coalesce("root", BUYER)
        )
    )
    cluster_sizes_df = members_df.groupBy("cluster_id").agg(
        count("*").alias("person_ids_cnt"), F.sum("records").alias("customer_ids_cnt")
    )
    return lookup(
        members_df.select(BUYER, "cluster_id"), cluster_sizes_df, "cluster_id", "inner"
    )
