"""The order book: the latest record of every order and item, partitioned by purchase month.

This intermediate table sits between the raw layer and the marts that combine orders with their items. New batches are
merged into it once per run, so those marts read only the changed partitions instead of the raw history.
"""

from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date, when

from martwright.functions.keys import while_packed
from martwright.functions.times import month_key, utc_date
from martwright.models.facts import MONTH
from martwright.models.order_rows import current_order_rows, union_orders_and_items
from martwright.operators.joins import (
    repartition_by_key,
    hot_keys,
    null_safe_isin,
    salted_lookup,
)
from martwright.operators.merge import collect_partition_values
from martwright.operators.sieve import BloomFilter
from martwright.plans.progress import IncrementalRun
from martwright.sources.catalog import ORDER_ITEMS, ORDERS
from martwright.sources.raw import RawLayer
from martwright.sources.table import NULL_PARTITION, Table, partition_of

SOURCES = (ORDERS, ORDER_ITEMS)
# Sentinel partition value for items whose order has not arrived yet.
PENDING_MONTH = 0


class OrderBook:
    """A table of `union_orders_and_items` rows with the order's month and `merged_on`, the run date of their merge."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, MONTH)

    def update(self, raw: RawLayer, day: date) -> "OrderBook":
        """Merge the unprocessed and reloaded batches up to `day`.

        Month partitions with no affected orders are scanned only for order IDs and are not rewritten.
        """
        run = IncrementalRun(raw, self.table, day, SOURCES)
        if not run.is_due:
            return self
        incoming = union_orders_and_items(
            *(run.versions(source, ORDERS.keys) for source in SOURCES)
        )
        incoming = incoming.withColumn("merged_on", lit(run.day))
        if run.processed is None:
            rows = _select_versions_with_month(
                incoming, current_order_rows, hot_keys(incoming, "order_id")
            )
            self.table.replace(rows, run.progress, is_clustered=True)
            return self

        key_filter = BloomFilter(ORDERS.keys, run.touched(ORDERS.keys))
        months = [
            PENDING_MONTH,
            *collect_partition_values(
                MONTH,
                key_filter.matching(self.table.read()),
                _get_orders_with_month(incoming),
            ),
        ]
        existing = self.table.read(months)
        is_reloaded = [
            col("load_date").isin(run.reloaded[source]) for source in SOURCES
        ]
        retained = key_filter.passing(existing).filter(
            ~when(col("is_order"), is_reloaded[0]).otherwise(is_reloaded[1])
        )
        hot_orders = hot_keys(existing.drop(MONTH).unionByName(incoming), "order_id")
        merged = _select_versions_with_month(
            retained.drop(MONTH).unionByName(incoming), _get_latest_versions, hot_orders
        )
        rows = self.table.clustered(merged).unionByName(key_filter.failing(existing))
        self.table.replace_partitions(rows, months, run.progress, is_clustered=True)
        return self

    def pages(self) -> list[str]:
        """Return the relative partition folder paths. A month's path changes if and only if it is rewritten."""
        return [
            folder.removeprefix(f"{self.table.path}/")
            for folder in self.table.folders()
        ]


def get_folder_months(folders: Iterable[str]) -> list[int | None]:
    """Return the purchase months of the given partition folders. None represents orders without a purchase date."""
    months = {
        None if name == NULL_PARTITION else int(name)
        for name in map(partition_of, folders)
    }
    return list(months - {PENDING_MONTH})


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest versions, breaking ties by earliest `merged_on` so that reprocessing does not change it."""
    tiebreaker = -unix_date("merged_on")
    latest = current_order_rows(versions.withColumn("merged_on", tiebreaker))
    return latest.withColumn("merged_on", date_from_unix_date(-col("merged_on")))


def _with_purchase_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, utc_date("order_purchase_ts")).withColumn(
        MONTH, month_key(MONTH)
    )


def _get_orders_with_month(rows: DataFrame) -> DataFrame:
    return _with_purchase_month(rows.filter("is_order"))


def _select_versions_with_month(
    versions: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    hot_orders: Collection[str | None],
) -> DataFrame:
    """Deduplicate versions and add their order's month. Both steps share one shuffle, except for hot keys."""
    is_hot = null_safe_isin("order_id", hot_orders)
    order_window = Window.partitionBy("order_id")
    has_order = col("order_id").isNotNull() & F.max("is_order").over(order_window)
    month = when(
        col("is_order") | has_order, F.max(MONTH).over(order_window)
    ).otherwise(PENDING_MONTH)

    def deduplicate_and_add_month(rows: DataFrame) -> DataFrame:
        return _with_purchase_month(
            deduplicate(repartition_by_key(rows, "order_id"))
        ).withColumn(MONTH, month)

    unskewed = while_packed(
        ORDERS.keys, deduplicate_and_add_month, versions.filter(~is_hot)
    )
    return (
        unskewed.unionByName(
            _with_order_month(deduplicate(versions.filter(is_hot)), hot_orders)
        )
        if hot_orders
        else unskewed
    )


def _with_order_month(
    latest: DataFrame, hot_orders: Collection[str | None]
) -> DataFrame:
    orders = _get_orders_with_month(latest)
    order_months = orders.select("order_id", MONTH, lit(True).alias("has_order"))
    items = salted_lookup(
        latest.filter(~col("is_order")), order_months, "order_id", hot_orders
    )
    month = when(col("has_order"), col(MONTH)).otherwise(PENDING_MONTH)
    return orders.unionByName(items.withColumn(MONTH, month).drop("has_order"))
