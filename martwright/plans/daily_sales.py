"""Two incremental strategies for daily KPIs: a short lookback window, and exact updates for arbitrarily late data."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, desc

from martwright.functions.times import date_key, date_of_key
from martwright.models.aggregates import (
    daily_kpis,
    daily_totals,
    apply_daily_totals_delta,
    sales_daily,
)
from martwright.models.descriptions import with_column_comments, table_properties
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import Models
from martwright.models.order_rows import build_models_from_rows
from martwright.operators.merge import merge_into
from martwright.plans.order_book import OrderBook, get_folder_months
from martwright.sources.raw import RawLayer
from martwright.sources.table import Table

LOOKBACK_DAYS = 1


def merge_sales_daily(
    models: Models, table: Table, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Recompute and upsert all days from the latest stored date minus `lookback_days` onwards. No rows are deleted.

    Earlier days keep their values even if late-arriving rows affect them; `quality.reconcile.find_stale_days` finds
    those. A table that does not exist or has no dated rows gets a full load.
    """
    _merge_days(models, table, get_lookback_cutoff(table, lookback_days))


def _merge_days(models: Models, table: Table, cutoff: int | None) -> None:
    properties = table_properties("agg_sales_daily")
    if cutoff is None:
        table.replace(with_column_comments(models["agg_sales_daily"]), properties)
    else:
        updates_df = sales_daily(*models.purchased_when(col(PURCHASE_KEY) >= cutoff))
        merge_into(
            table,
            with_column_comments(updates_df),
            [PURCHASE_KEY],
            properties=properties,
        )


def replay_daily_merges(raw: RawLayer, path: str, run_dates: Iterable[date]) -> Table:
    """Merge the daily KPIs into the table at `path` once per run date, using the batches up to that date.

    Each run merges its new batches into an `OrderBook` stored with the table, then reads it from the cutoff month on.
    """
    table = Table(raw.spark, path)
    book = OrderBook(raw.spark, f"{path}/book")
    for day in run_dates:
        months, cutoff = get_folder_months(
            book.update(raw, day).pages()
        ), get_lookback_cutoff(table, LOOKBACK_DAYS)
        recent_months = [
            month for month in months if cutoff is None or (month or 0) >= cutoff // 100
        ]
        _merge_days(
            build_models_from_rows(book.table.read(recent_months)), table, cutoff
        )
    return table


def get_lookback_cutoff(table: Table, lookback_days: int) -> int | None:
    """Return the first date key to recompute, or None if the table does not exist or has no dated rows."""
    if not table.exists():
        return None
    sorted_df = table.read().orderBy(desc(PURCHASE_KEY))
    cutoff_row = sorted_df.select(
        date_key(date_sub(date_of_key(PURCHASE_KEY), lookback_days))
    ).first()
    return cutoff_row[0] if cutoff_row else None


@dataclass(frozen=True)
class IncrementalSalesDaily:
    """Keeps the daily KPIs identical to a full rebuild while aggregating only changed orders.

    The KPIs are derived from additive totals stored alongside them. Both tables have one row per day.
    """

    spark: SparkSession
    path: str

    @property
    def kpis(self) -> Table:
        return Table(self.spark, self.path)

    @property
    def totals(self) -> Table:
        return Table(self.spark, f"{self.path}/totals")

    def revise(self, before: Models | None, after: Models, properties: dict) -> None:
        """Subtract the changed orders' `before` totals and add their `after` totals. Overwrite if `before` is None."""
        totals_df = _compute_daily_totals(after)
        if before is not None:
            totals_df = apply_daily_totals_delta(
                self.totals.read(), _compute_daily_totals(before), totals_df
            )
        self.totals.replace(totals_df, properties)

    def publish(self) -> None:
        """Rebuild the KPI table from the totals. Unlike `revise`, this is idempotent."""
        self.kpis.replace(
            with_column_comments(daily_kpis(self.totals.read())),
            table_properties("agg_sales_daily"),
        )


def _compute_daily_totals(models: Models) -> DataFrame:
    return daily_totals(models["fact_orders"], models.lines())
