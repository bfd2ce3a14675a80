"""The warehouse: the nine marts stored as tables under one root folder."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import BooleanType

from martwright.models.descriptions import with_column_comments, table_properties
from martwright.models.dimensions import LOAD_MONTH
from martwright.models.facts import MONTH, PURCHASE_KEY
from martwright.models.graph import MARTS, Models
from martwright.plans.daily_sales import merge_sales_daily
from martwright.session import run_concurrently
from martwright.sources.raw import RawLayer
from martwright.sources.table import Table
from martwright.sources.views import (
    register_database,
    create_view,
    list_registered_databases,
)


@dataclass(frozen=True)
class Warehouse:
    """A folder with one table per mart."""

    spark: SparkSession
    root: str

    def table(self, mart: str) -> Table:
        """Return a mart's table, which is documented by its `description` property and column comments."""
        return Table(self.spark, f"{self.root}/{mart}")

    def written(self, marts: Iterable[str] = MARTS) -> dict[str, DataFrame]:
        """Read the current snapshot of each existing mart, with the same columns regardless of which job wrote it."""
        return {
            mart: _drop_incremental_columns(self.table(mart).read())
            for mart in marts
            if self.table(mart).exists()
        }

    def store(
        self, models: Models, marts: Iterable[str], incremental: bool = False
    ) -> Models:
        """Write marts that do not depend on each other, and return models backed by the written tables.

        Every table is fully overwritten, except that the daily KPIs are merged when `incremental` is set.
        """

        def write_mart(mart: str) -> DataFrame:
            table = self.table(mart)
            if incremental and mart == "agg_sales_daily":
                merge_sales_daily(models, table)
            else:
                table.replace(
                    with_column_comments(_sort_by_purchase_period(models[mart])),
                    table_properties(mart),
                )
            self.renew_views([mart])
            return table.read()

        return models.with_stored(run_concurrently(self.spark, write_mart, marts))

    def register(self, database: str) -> list[str]:
        """Publish the marts as documented views in a catalog database, and return the names of those written so far.

        SQL and BI tools read the warehouse through these views. Every later job that writes a mart refreshes its view.
        """
        register_database(self.spark, self.root, database)
        self.renew_views()
        return list(self.written())

    def renew_views(self, marts: Collection[str] = MARTS) -> None:
        """Refresh the views of existing marts to point at their current files, in every registered database."""
        for database in list_registered_databases(self.spark, self.root):
            for mart, df in self.written(marts).items():
                create_view(f"{database}.{mart}", self.table(mart), df.schema)


def open_models(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> Models:
    """Return the models over `raw_dir`. Marts stored in `warehouse_dir` are read instead of being recomputed."""
    return Models(
        RawLayer(spark, raw_dir),
        Warehouse(spark, warehouse_dir).written() if warehouse_dir else None,
    )


def control_totals(mart: str, df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row with a mart's size and any unit, GMV and delivery totals, for reconciliation across grains."""

    def sum_first_available(*names: str) -> Column:
        """Sum the first of these columns that exists in the mart, counting true as 1."""
        name = next((name for name in names if name in df.columns), None)
        if name is None:
            return lit(None)
        return (
            count_if(name) if df.schema[name].dataType == BooleanType() else F.sum(name)
        )

    return df.agg(
        lit(mart).alias("model"),
        count("*").alias("row_cnt"),
        lit(len(df.columns)).cast("long").alias("column_cnt"),
        sum_first_available("item_qty", "order_items_qty", "items_cnt")
        .cast("long")
        .alias("items_cnt"),
        sum_first_available("item_gmv", "order_gmv", "gmv_sum")
        .cast("double")
        .alias("gmv_sum"),
        sum_first_available("is_delivered", "delivered_orders_cnt")
        .cast("long")
        .alias("delivered_cnt"),
        *extra_columns,
    )


def _drop_incremental_columns(df: DataFrame) -> DataFrame:
    """Drop the run date and partition columns added by incremental runs."""
    return df.drop("merged_on", MONTH if PURCHASE_KEY in df.columns else LOAD_MONTH)


def _sort_by_purchase_period(df: DataFrame) -> DataFrame:
    """Sort within partitions by day or month, which needs no shuffle and enables page skipping for date filters."""
    sort_columns = [name for name in (PURCHASE_KEY, MONTH) if name in df.columns]
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df
