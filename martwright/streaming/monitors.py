"""Streaming monitors for hourly purchase counts and per-batch order item data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    least,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.numbers import zero_if_null, sum_columns
from martwright.gate import ERROR, PASS
from martwright.models.staging import stage_orders
from martwright.operators.merge import merge_into, collect_partition_values
from martwright.sources.catalog import ORDER_ITEMS
from martwright.sources.scratch import materialize
from martwright.sources.table import Table
from martwright.streaming.journal import Journal
from martwright.streaming.runner import MicroBatch, start_foreach_batch


def follow_hourly_purchases(
    orders: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains distinct order counts per UTC purchase hour in the table at `path`.

    Spark's state store tracks each hour's orders and the micro-batch in which they first appeared, so only new orders
    increment the stored count. Unlike `dropDuplicates`, the aggregation combines duplicates before the shuffle.
    """
    table = Table(orders.sparkSession, path)
    window_cols = ["window_start", "window_end"]
    purchase_ts = col("order_purchase_ts")
    order_updates_df = (
        stage_orders(orders)
        .filter(col("order_id").isNotNull())
        .withColumn("batch_time", current_timestamp())
        .groupBy(window(purchase_ts, "1 hour"), "order_id")
        .agg(
            (F.min("batch_time") == F.max("batch_time"))
            .cast("long")
            .alias("orders_cnt"),
            F.min(purchase_ts).alias("first_purchase_ts"),
            F.max(purchase_ts).alias("last_purchase_ts"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window", "order_id")
    )

    def aggregate_by_hour(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*window_cols).agg(
            *sum_columns("orders_cnt"),
            F.min("first_purchase_ts").alias("first_purchase_ts"),
            F.max("last_purchase_ts").alias("last_purchase_ts"),
        )

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        if micro_batch.is_applied_to(table):
            # The state store commits only when a micro-batch is consumed, so a replayed batch still needs an action.
            batch_df.count()
        else:
            merge_into(
                table,
                aggregate_by_hour(batch_df),
                window_cols,
                aggregate_by_hour,
                micro_batch.properties,
            )

    return start_foreach_batch(order_updates_df, process_batch, path, every)


def follow_item_quality(
    items: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains null ID, negative amount and duplicate key counts per batch date at `path`.

    Each micro-batch increments the stored counts. A key is counted as a duplicate in the micro-batch that contains its
    second row, as determined from the journal. Journal files for other batch dates are skipped using file statistics.
    """
    key_cols = ["load_date", *ORDER_ITEMS.keys]
    count_cols = ["row_cnt", "null_id_cnt", "negative_cnt"]
    report_table = Table(items.sparkSession, path)
    journal = Journal(
        items.sparkSession,
        f"{path}/journal",
        key_cols,
        lambda df: df.groupBy(*key_cols).agg(*sum_columns("seen")),
    )

    def aggregate_by_batch_date(counts_df: DataFrame) -> DataFrame:
        has_violations = (
            greatest("null_id_cnt", "negative_cnt", "duplicate_key_cnt") > 0
        )
        totals_df = counts_df.groupBy("load_date").agg(
            *sum_columns(*count_cols, "duplicate_key_cnt")
        )
        return totals_df.withColumn(
            "status", when(has_violations, ERROR).otherwise(PASS)
        )

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        if micro_batch.is_applied_to(journal.table):
            return
        count_exprs = count("*"), count_if("lacks_id"), count_if("is_negative")
        batch_counts_df = materialize(
            batch_df.groupBy(*key_cols).agg(*count_exprs).toDF(*key_cols, *count_cols)
        )
        if not micro_batch.is_applied_to(report_table):
            key_counts_df = batch_counts_df.withColumn("seen", lit(0))
            if journal.table.exists():
                previous_df = journal.earlier(batch_counts_df).filter(
                    col("load_date").isin(
                        collect_partition_values("load_date", batch_counts_df)
                    )
                )
                combined_df = key_counts_df.unionByName(
                    previous_df, allowMissingColumns=True
                )
                key_counts_df = combined_df.groupBy(*key_cols).agg(
                    *sum_columns(*count_cols, "seen")
                )
            is_new_duplicate = (col("seen") <= 1) & (
                col("seen") + zero_if_null("row_cnt") > 1
            )
            metrics_df = key_counts_df.withColumn(
                "duplicate_key_cnt", is_new_duplicate.cast("long")
            )
            merge_into(
                report_table,
                aggregate_by_batch_date(metrics_df),
                ["load_date"],
                aggregate_by_batch_date,
                micro_batch.properties,
            )
        journal.append(
            batch_counts_df.select(*key_cols, col("row_cnt").alias("seen")),
            micro_batch.properties,
        )

    has_null_id = (
        isnull("order_id")
        | isnull("order_item_id")
        | isnull("product_id")
        | isnull("seller_id")
    )
    is_negative = least("price", "freight_value") < 0
    flagged_df = items.select(
        *key_cols, has_null_id.alias("lacks_id"), is_negative.alias("is_negative")
    )
    return start_foreach_batch(flagged_df, process_batch, path, every)
