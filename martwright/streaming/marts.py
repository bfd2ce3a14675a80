"""Incremental updates of current orders, the order item fact table and the daily KPIs from streams of raw rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.numbers import sum_columns
from martwright.models.current import CURRENT_ORDER_COLUMNS, get_version_order_columns
from martwright.models.facts import ITEM_FACT_COLUMNS
from martwright.models.order_rows import (
    current_order_rows,
    build_models_from_rows,
    union_orders_and_items,
)
from martwright.models.staging import stage_orders
from martwright.operators.latest import latest_per_key
from martwright.plans.daily_sales import IncrementalSalesDaily
from martwright.sources.catalog import ORDER_ITEMS, ORDERS
from martwright.sources.scratch import materialize
from martwright.streaming.journal import Journal
from martwright.streaming.runner import MicroBatch, start_foreach_batch


def current_orders_journal(spark: SparkSession, path: str) -> Journal:
    """Return the journal written by `follow_current_orders`: each order's latest version and its `rows_seen` count."""

    def merge_versions(df: DataFrame) -> DataFrame:
        order_by = get_version_order_columns(ORDERS, CURRENT_ORDER_COLUMNS)
        return latest_per_key(
            df, ORDERS.keys, order_by, *sum_columns("rows_seen")
        ).select(*df.columns)

    return Journal(spark, path, ORDERS.keys, merge_versions)


def item_fact_journal(spark: SparkSession, path: str) -> Journal:
    """Return the journal written by `follow_item_fact`. `revision` is the table version that last computed each row."""

    def merge_versions(df: DataFrame) -> DataFrame:
        order_by = [
            "revision",
            *(name for name in ITEM_FACT_COLUMNS if name not in ORDER_ITEMS.keys),
        ]
        return latest_per_key(df, ORDER_ITEMS.keys, order_by).select(*df.columns)

    return Journal(spark, path, ORDER_ITEMS.keys, merge_versions)


def follow_current_orders(
    orders: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts orders into the `current_orders_journal` at `path`, with no state lookups."""
    journal = current_orders_journal(orders.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_applied_to(journal.table):
            journal.append(batch_df, batch.properties)

    staged_df = stage_orders(orders).select(
        *CURRENT_ORDER_COLUMNS, lit(1).cast("long").alias("rows_seen")
    )
    return start_foreach_batch(staged_df, process_batch, path, every)


def follow_item_fact(
    orders: DataFrame, items: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the `item_fact_journal` at `path`, recomputing the items of each affected order.

    An item that arrives before its order is buffered until the order arrives, with no timeout.
    """
    journal = item_fact_journal(orders.sparkSession, path)

    def apply_changes(
        before_df: DataFrame | None, after_df: DataFrame, batch: MicroBatch
    ) -> None:
        if not batch.is_applied_to(journal.table):
            fact_df = build_models_from_rows(after_df)["fact_order_items"].withColumn(
                "revision", lit(journal.table.version() + 1)
            )
            journal.append(fact_df, batch.properties, is_folded=True)

    return _follow_orders(orders, items, apply_changes, path, every)


def follow_sales_daily(
    orders: DataFrame, items: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the daily KPIs at `path`, updating or deleting any day affected by late data.

    For each order in a micro-batch, its previous contribution is retracted and its new contribution is added.
    """
    sales = IncrementalSalesDaily(orders.sparkSession, path)

    def apply_changes(
        before_df: DataFrame | None, after_df: DataFrame, batch: MicroBatch
    ) -> None:
        if not batch.is_applied_to(sales.totals):
            sales.revise(
                None if before_df is None else build_models_from_rows(before_df),
                build_models_from_rows(after_df),
                batch.properties,
            )
        sales.publish()

    return _follow_orders(orders, items, apply_changes, path, every)


def _follow_orders(
    orders: DataFrame,
    items: DataFrame,
    apply_changes: Callable[[DataFrame | None, DataFrame, MicroBatch], None],
    path: str,
    every: str | None,
) -> StreamingQuery:
    """Call `apply_changes` with the state of the affected orders before and after each micro-batch.

    The before state is None for the first micro-batch. One query reads both streams, so they share a checkpoint. The
    state is committed last, so a micro-batch replayed after a failure sees the same state as the original attempt.
    """
    state = Journal(
        orders.sparkSession, f"{path}/journal", ORDERS.keys, current_order_rows
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if batch.is_applied_to(state.table):
            return
        updates_df = materialize(current_order_rows(batch_df))
        if state.table.exists():
            before_df = materialize(current_order_rows(state.earlier(updates_df)))
            apply_changes(
                before_df, current_order_rows(before_df.unionByName(updates_df)), batch
            )
        else:
            apply_changes(None, updates_df, batch)
        state.append(updates_df, batch.properties, is_folded=True)

    return start_foreach_batch(
        union_orders_and_items(orders, items), process_batch, path, every
    )
