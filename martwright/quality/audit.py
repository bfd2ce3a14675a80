"""Batch audit reports: load volumes, change counts and late-arriving data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_date

from martwright.functions.times import days_between, utc_date
from martwright.models.current import (
    get_attribute_columns,
    get_latest_records_per_batch,
    get_version_order_columns,
)
from martwright.models.graph import MODELLED_SOURCES, Models, staging_name
from martwright.operators.joins import union_all
from martwright.operators.latest import latest_per_key, with_change_flags
from martwright.sources.catalog import ORDER_ITEMS, ORDERS, SOURCES, Source
from martwright.sources.raw import RawLayer


def load_audit(raw: RawLayer) -> DataFrame:
    """Report row counts, exact duplicates, late reloads and days since the previous batch per table, batch and file."""

    def summarise_loads(source: Source) -> DataFrame:
        df = raw.read(source)
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(
                lit(source.table_name).alias("table_name"), "load_date", "source_file"
            )
            .agg(
                F.sum("count").alias("row_cnt"),
                (F.sum("count") - count("*")).alias("repeated_cnt"),
                F.max("ingestion_ts").alias("last_ingestion_ts"),
            )
        )

    load_date_window = Window.partitionBy("table_name").orderBy(unix_date("load_date"))
    previous_load_date = F.max("load_date").over(
        load_date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return union_all(map(summarise_loads, SOURCES)).withColumns(
        {
            "loaded_late": utc_date("last_ingestion_ts") > col("load_date"),
            "days_since_previous": days_between(previous_load_date, "load_date"),
        }
    )


def partition_summary(raw: RawLayer, sources: Iterable[Source]) -> DataFrame:
    """Report the row count, distinct ID count and ID range per table and batch, to show what a reload changed."""
    ids = union_all(
        raw.read(source).select(
            lit(source.table_name).alias("table_name"),
            "load_date",
            col(next(iter(source.columns))).alias("id"),
        )
        for source in sources
    )
    return (
        ids.groupBy("table_name", "load_date", "id")
        .count()
        .groupBy("table_name", "load_date")
        .agg(
            F.sum("count").alias("row_cnt"),
            count("id").alias("id_cnt"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def batch_changes(models: Models) -> DataFrame:
    """Count new, changed and unchanged keys per staging model and batch."""

    def count_changes(source: Source) -> DataFrame:
        staged = models.staged(source)
        attributes = get_attribute_columns(source, staged)
        versions = with_change_flags(
            get_latest_records_per_batch(source, staged, attributes),
            source.keys,
            "load_date",
            attributes,
        )
        return versions.groupBy(
            lit(staging_name(source)).alias("model"), "load_date"
        ).agg(
            count_if("is_first").alias("new_cnt"),
            count_if("is_changed").alias("changed_cnt"),
            count_if(~col("is_first") & ~col("is_changed")).alias("unchanged_cnt"),
        )

    cumulative_window = Window.partitionBy("model").orderBy("load_date")
    return union_all(map(count_changes, MODELLED_SOURCES)).withColumn(
        "known_cnt", F.sum("new_cnt").over(cumulative_window)
    )


def arrival_lags(models: Models) -> DataFrame:
    """Return the distribution of days from purchase to the first and last load of orders and items.

    Use this to size the lookback window for incremental merges.
    """
    load_date_aggs = F.min("load_date").alias("first"), F.max("load_date").alias("last")
    versions = models.staged(ORDERS).filter(col("order_id").isNotNull())
    orders = (
        latest_per_key(
            versions,
            ORDERS.keys,
            get_version_order_columns(ORDERS, versions.columns, ["order_purchase_ts"]),
            *load_date_aggs,
        )
        .select(
            "order_id",
            "first",
            "last",
            utc_date("order_purchase_ts").alias("purchased"),
        )
        .filter(col("purchased").isNotNull())
    )
    item_load_dates = (
        models.staged(ORDER_ITEMS).groupBy(*ORDER_ITEMS.keys).agg(*load_date_aggs)
    )
    items = models.lookup(
        item_load_dates, orders.select("order_id", "purchased"), "order_id", "inner"
    )

    def compute_lags(df: DataFrame, entity: str) -> DataFrame:
        lag_columns = [
            days_between("purchased", bound).alias(f"{entity}_{bound}")
            for bound in ("first", "last")
        ]
        return df.select(*lag_columns).unpivot([], None, "kind", "lag_days")

    counts = (
        compute_lags(orders, "order")
        .unionByName(compute_lags(items, "item"))
        .groupBy("kind", "lag_days")
        .count()
    )
    kind_window = Window.partitionBy("kind")
    share = F.sum("count").over(kind_window.orderBy("lag_days")) / F.sum("count").over(
        kind_window
    )
    return counts.select(
        "kind",
        "lag_days",
        col("count").alias("keys_cnt"),
        share.alias("cumulative_share"),
    )
