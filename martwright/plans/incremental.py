"""Incremental mart updates that match a full rebuild while recomputing only what new or reloaded batches affect.

Each table commits its checkpoint atomically with its rows, so the first run is a full load, an interrupted run changes
nothing, and a rerun is a no-op. The dimensions and the order fact read new batches directly. The other marts read the
changed month partitions of an `OrderBook`, which is stored in the mart's directory unless a shared one is passed in.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from martwright.functions.keys import while_packed
from martwright.functions.times import month_of_key
from martwright.models import facts
from martwright.models.aggregates import order_summary
from martwright.models.current import get_latest_records, get_version_order_columns
from martwright.models.descriptions import with_column_comments, table_properties
from martwright.models.dimensions import (
    LOAD_MONTH,
    SURROGATE_KEYS,
    dimension,
    with_load_month,
)
from martwright.models.facts import MONTH, PURCHASE_KEY, with_purchase_month
from martwright.models.graph import Models, dimension_name
from martwright.models.order_rows import build_models_from_rows
from martwright.models.staging import stage_source
from martwright.operators.joins import hot_keys
from martwright.operators.latest import latest_per_key
from martwright.operators.merge import merge_into
from martwright.operators.sieve import BloomFilter
from martwright.plans import order_book
from martwright.plans.order_book import OrderBook, get_folder_months
from martwright.plans.progress import PROCESSED_THROUGH, IncrementalRun
from martwright.plans.warehouse import Warehouse
from martwright.session import run_concurrently
from martwright.sources.catalog import ORDER_ITEMS, ORDERS, Source
from martwright.sources.raw import RawLayer
from martwright.sources.table import Partition, Table

# Table property listing the order book data folders that a mart was built from.
_BOOK_FOLDERS_PROPERTY = "book_pages"


class _OrderBookChanges:
    """Order book changes since a mart was last built. `months` lists the changed partitions, or is None for all."""

    def __init__(
        self, mart: str, raw: RawLayer, table: Table, day: date, book: OrderBook | None
    ):
        book = (book or OrderBook(raw.spark, f"{table.path}/book")).update(raw, day)
        folders = book.pages()
        processed = table.properties().get(_BOOK_FOLDERS_PROPERTY)
        checkpoint = book.table.properties()
        self.table = table
        self.is_due = folders != processed
        self.months = (
            None
            if processed is None
            else get_folder_months(set(folders) ^ set(processed))
        )
        self.rows = book.table.read(self.months).drop(MONTH)
        self.properties = (
            table_properties(mart) | checkpoint | {_BOOK_FOLDERS_PROPERTY: folders}
        )
        self._run = IncrementalRun(
            raw,
            table,
            date.fromisoformat(checkpoint[PROCESSED_THROUGH]),
            order_book.SOURCES,
        )

    def replace_months(self, transform: Callable[[DataFrame], DataFrame]) -> Table:
        """Recompute the changed month partitions in full and overwrite them without an extra shuffle."""
        if self.is_due:
            self.table.replace_partitions(
                with_column_comments(transform(self.rows)),
                self.months,
                self.properties,
                is_clustered=True,
            )
        return self.table

    def merge(
        self, transform: Callable[[DataFrame], DataFrame], keys: Sequence[str]
    ) -> Table:
        """Recompute and upsert only orders with new rows. A reload can delete rows, so it overwrites changed months."""
        if self.months is None or self._run.has_reloads or not self.is_due:
            return self.replace_months(transform)
        is_new = col("merged_on") > self._run.processed
        updates_df = transform(
            BloomFilter(ORDERS.keys, self.rows.filter(is_new)).passing(self.rows)
        ).filter(is_new)
        merge_into(
            self.table,
            with_column_comments(updates_df),
            keys,
            properties=self.properties,
            within=self.months,
        )
        return self.table


def update_dimension(source: Source, raw: RawLayer, path: str, run_date: date) -> Table:
    """Upsert customers, products or sellers from the unprocessed batches up to `run_date` into their dimension."""

    def transform(staged_df: DataFrame) -> DataFrame:
        return with_load_month(dimension(source, get_latest_records(source, staged_df)))

    return _merge_source(
        dimension_name(source),
        source,
        transform,
        raw,
        Table(raw.spark, path, LOAD_MONTH),
        run_date,
    )


def update_order_fact(raw: RawLayer, path: str, run_date: date) -> Table:
    """Upsert orders from the unprocessed batches up to `run_date` into the order fact at `path`."""

    def transform(staged_df: DataFrame) -> DataFrame:
        return with_purchase_month(
            facts.build_order_fact(
                get_latest_records(ORDERS, staged_df, facts.ORDER_FACT_INPUTS)
            )
        )

    return _merge_source(
        "fact_orders", ORDERS, transform, raw, Table(raw.spark, path, MONTH), run_date
    )


def _merge_source(
    mart: str,
    source: Source,
    transform: Callable[[DataFrame], DataFrame],
    raw: RawLayer,
    table: Table,
    day: date,
) -> Table:
    """Update a mart that has one row per source key, setting `merged_on` to the run date."""
    run = IncrementalRun(raw, table, day, [source])
    if run.is_due:
        df = transform(
            stage_source(source, run.versions(source, source.keys))
        ).withColumn("merged_on", lit(run.day))
        properties = table_properties(mart) | run.progress
        if run.processed:
            delete_candidates_df = run.touched(source.keys) if run.has_reloads else None
            merge_into(
                table,
                with_column_comments(df),
                source.keys,
                properties=properties,
                withdrawn=delete_candidates_df,
            )
        else:
            table.replace(with_column_comments(df), properties, is_clustered=True)
    return table


def update_item_fact(
    raw: RawLayer, path: str, run_date: date, book: OrderBook | None = None
) -> Table:
    """Upsert items that have a new item row or a new order row into the item fact at `path`."""

    def transform(df: DataFrame) -> DataFrame:
        orders_df = facts.purchases(
            df.filter("is_order"), col("merged_on").alias("order_merged_on")
        )
        lines_df = facts.order_lines(df.filter(~col("is_order")), "merged_on")
        merged_on = greatest("merged_on", "order_merged_on").alias("merged_on")
        return with_purchase_month(
            facts.build_item_fact(
                orders_df, lines_df, merged_on, hot_orders=hot_keys(df, "order_id")
            )
        )

    changes = _OrderBookChanges(
        "fact_order_items", raw, Table(raw.spark, path, MONTH), run_date, book
    )
    return changes.merge(
        partial(while_packed, ORDERS.keys, transform), ORDER_ITEMS.keys
    )


def update_order_summary(
    raw: RawLayer, path: str, run_date: date, book: OrderBook | None = None
) -> Table:
    """Upsert orders that have a new order row or a new item row into the order summary at `path`."""

    def transform(df: DataFrame) -> DataFrame:
        date_cols = "order_merged_on", "items_merged_on"
        orders_df = facts.build_order_fact(
            df.filter("is_order"), col("merged_on").alias("order_merged_on")
        )
        lines_df = facts.order_lines(df.filter(~col("is_order")), "merged_on")
        summarise = partial(order_summary, items_merged_on=F.max("merged_on"))
        summary_df = while_packed(
            ["order_id", "customer_key"], summarise, orders_df, lines_df
        )
        return with_purchase_month(
            summary_df.withColumn("merged_on", greatest(*date_cols)).drop(*date_cols)
        )

    return _OrderBookChanges(
        "agg_orders", raw, Table(raw.spark, path, MONTH), run_date, book
    ).merge(transform, ORDERS.keys)


def update_sales_daily(
    raw: RawLayer, path: str, run_date: date, book: OrderBook | None = None
) -> Table:
    """Recompute the daily KPIs at `path` for every month affected by unprocessed batches, with no lookback limit."""
    table = Table(raw.spark, path)
    changes = _OrderBookChanges("agg_sales_daily", raw, table, run_date, book)
    if changes.is_due:
        kpis_df = while_packed(
            ORDERS.keys,
            lambda df: build_models_from_rows(df)["agg_sales_daily"],
            changes.rows,
        )
        if changes.months is not None:
            kpis_df = kpis_df.unionByName(
                table.read().filter(~_in_months(changes.months))
            ).hint("rebalance")
        table.replace(with_column_comments(kpis_df), changes.properties)
    return table


def update_seller_monthly(
    raw: RawLayer, path: str, run_date: date, book: OrderBook | None = None
) -> Table:
    """Rebuild the seller KPI partitions at `path` for the previous and current purchase month of each changed order."""

    def transform(df: DataFrame) -> DataFrame:
        return build_models_from_rows(df)["agg_seller_monthly"]

    changes = _OrderBookChanges(
        "agg_seller_monthly", raw, Table(raw.spark, path, MONTH), run_date, book
    )
    return changes.replace_months(partial(while_packed, ORDERS.keys, transform))


_ORDER_BOOK_UPDATERS = {
    "fact_order_items": update_item_fact,
    "agg_orders": update_order_summary,
    "agg_sales_daily": update_sales_daily,
    "agg_seller_monthly": update_seller_monthly,
}
MART_UPDATERS = {
    **{
        dimension_name(source): partial(update_dimension, source)
        for source in SURROGATE_KEYS
    },
    "fact_orders": update_order_fact,
    **_ORDER_BOOK_UPDATERS,
}


def update_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    run_date: date,
    marts: Iterable[str] = MART_UPDATERS,
) -> None:
    """Update the given marts through `run_date`, each from its own checkpoint, and create `dim_date` if missing."""
    raw = RawLayer(spark, raw_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table("dim_date").exists():
        warehouse.store(Models(raw), ["dim_date"])
    updaters = {mart: MART_UPDATERS[mart] for mart in marts}
    if order_book_marts := updaters.keys() & _ORDER_BOOK_UPDATERS:
        book = OrderBook(spark, f"{warehouse_dir}/order_book").update(raw, run_date)
        updaters |= {
            mart: partial(updaters[mart], book=book) for mart in order_book_marts
        }

    def update_mart(mart: str) -> None:
        updaters[mart](raw, warehouse.table(mart).path, run_date)
        warehouse.renew_views([mart])

    run_concurrently(spark, update_mart, updaters)


def upsert_dimension(
    source: Source, raw_df: DataFrame, path: str, run_no: int
) -> Table:
    """Upsert newly ingested customers, products or sellers, from batches of any age, into the dimension at `path`.

    An existing row is replaced only by a higher-ranked version, so reloading an old batch never overwrites newer data.
    `first_run` is the run that inserted the key and `last_run` is the run that supplied its current row.
    """
    table = Table(raw_df.sparkSession, path, LOAD_MONTH)
    keys = [SURROGATE_KEYS[source]]
    staged_df = stage_source(source, raw_df)
    run_col = lit(run_no).cast("long")
    updates_df = with_load_month(
        dimension(source, get_latest_records(source, staged_df))
    )
    order_by = [
        *get_version_order_columns(source, staged_df.columns),
        "seniority",
        "last_run",
        LOAD_MONTH,
        *source.keys,
    ]

    def deduplicate_versions(versions_df: DataFrame) -> DataFrame:
        with_tiebreaker_df = versions_df.withColumn("seniority", -col("last_run"))
        return latest_per_key(
            with_tiebreaker_df, keys, order_by, F.min("first_run").alias("first_run")
        )

    merge_into(
        table,
        updates_df.withColumns({"first_run": run_col, "last_run": run_col}),
        keys,
        deduplicate_versions,
    )
    return table


def _in_months(months: list[Partition]) -> Column:
    is_in_months = month_of_key(PURCHASE_KEY).isin(
        [month for month in months if month is not None]
    )
    return when(col(PURCHASE_KEY).isNull(), None in months).otherwise(is_in_months)
