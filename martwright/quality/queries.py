"""Data quality checks and diagnostic queries over the raw tables in `data_dir`.

If `warehouse_dir` is set, queries read the marts stored there instead of deriving them from the raw history.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.numbers import cast_decimals_to_double
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import (
    AGGREGATES,
    CURRENT,
    DIMENSIONS,
    FACTS,
    STAGING,
    Models,
)
from martwright.plans.build import refresh_warehouse
from martwright.plans.daily_sales import replay_daily_merges
from martwright.plans.queries import DAILY_RUNS
from martwright.plans.warehouse import Warehouse, open_models
from martwright.quality import audit, findings, profile, reconcile
from martwright.quality.dictionary import build_data_dictionary
from martwright.quality.freshness import check_freshness
from martwright.quality.suite import SUITE, check_models, declared_checks, run_suite
from martwright.sources.catalog import ORDER_ITEMS, PAYMENTS
from martwright.sources.raw import RawLayer
from martwright.sources.scratch import create_scratch_folder

CHECK_TIME = datetime(2018, 10, 2, 4, 30, tzinfo=UTC)
MONTH_END_CLOSE = date(2018, 9, 1)


def source_freshness(
    spark: SparkSession, data_dir: str, at: datetime = CHECK_TIME
) -> DataFrame:
    """Report the time since each transactional table's last load, as of `at`, and whether the table is stale."""
    return check_freshness(RawLayer(spark, data_dir), at).report


def dq_suite_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all 178 checks on the 19 models and return the results."""
    return run_suite(open_models(spark, data_dir, warehouse_dir)).report


def dq_staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging layer checks across all batches."""
    return check_models(
        declared_checks(STAGING), Models.from_raw(spark, data_dir)
    ).report


def dq_current_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current-state layer checks."""
    return check_models(
        declared_checks(CURRENT), Models.from_raw(spark, data_dir)
    ).report


def dq_dimension_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the checks on the four dimension tables."""
    return check_models(
        declared_checks(DIMENSIONS), open_models(spark, data_dir, warehouse_dir)
    ).report


def dq_fact_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the checks on the two fact tables, including foreign key checks against the dimensions."""
    return check_models(
        declared_checks(FACTS), open_models(spark, data_dir, warehouse_dir)
    ).report


def dq_aggregate_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the checks on the three KPI tables."""
    models = open_models(spark, data_dir, warehouse_dir).materialized(FACTS)
    return check_models(declared_checks(AGGREGATES), models).report


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that are duplicated within a batch."""
    return findings.find_duplicate_keys(Models.from_raw(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference orders, products, sellers or customers that have not been loaded."""
    return findings.find_orphan_keys(Models.from_raw(spark, data_dir))


def dq_rejected_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find order statuses and state codes that fail an accepted-values check."""
    return findings.find_rejected_values(
        SUITE, open_models(spark, data_dir, warehouse_dir)
    )


def dq_failing_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the invalid `fact_order_items` rows, each with all of its failed checks."""
    failing_df = findings.find_failing_rows(
        "fact_order_items", SUITE, open_models(spark, data_dir, warehouse_dir)
    )
    return cast_decimals_to_double(
        failing_df.select(
            "order_id", "order_item_id", "item_gmv", "failed_checks", "failed_cnt"
        )
    )


def dq_failing_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the invalid `fact_orders` rows, each with all of its failed checks."""
    failing_df = findings.find_failing_rows(
        "fact_orders", SUITE, open_models(spark, data_dir, warehouse_dir)
    )
    return failing_df.select(
        "order_id", "order_status", PURCHASE_KEY, "failed_checks", "failed_cnt"
    )


def warehouse_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each mart column's stored description, checks and null statistics. Builds a warehouse if none is given."""
    if warehouse_dir is None:
        warehouse_dir = create_scratch_folder(spark)
        refresh_warehouse(spark, data_dir, warehouse_dir)
    return build_data_dictionary(Warehouse(spark, warehouse_dir))


def reconcile_agg_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stored_on: date = MONTH_END_CLOSE,
) -> DataFrame:
    """Return mismatches between the stored order summary and the current order items. Any row means failure.

    If no warehouse is given, a snapshot of the summary as of `stored_on` is written first.
    """
    raw = RawLayer(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir or create_scratch_folder(spark))
    if warehouse_dir is None:
        warehouse.store(Models(raw.as_of(stored_on)), ["agg_orders"])
    return reconcile.check_order_summary(
        warehouse.table("agg_orders").read(), Models(raw).lines()
    ).report


def reconcile_sales_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find days whose stored KPIs are stale after incremental merges with a one-day lookback window.

    If no warehouse is given, a series of daily merges is replayed first.
    """
    raw = RawLayer(spark, data_dir)
    if warehouse_dir is None:
        merged_table = replay_daily_merges(
            raw, create_scratch_folder(spark), DAILY_RUNS
        )
        raw = raw.as_of(DAILY_RUNS[-1])
    else:
        merged_table = Warehouse(spark, warehouse_dir).table("agg_sales_daily")
    return cast_decimals_to_double(
        reconcile.find_stale_days(merged_table.read(), Models(raw)["agg_sales_daily"])
    )


def reconcile_seller_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    closed_on: date = MONTH_END_CLOSE,
) -> DataFrame:
    """Find seller months that were complete on `closed_on` and have since been restated."""
    closed_df = Models(RawLayer(spark, data_dir).as_of(closed_on))["agg_seller_monthly"]
    current_df = open_models(spark, data_dir, warehouse_dir)["agg_seller_monthly"]
    last_closed_day = closed_on.replace(day=1) - timedelta(1)
    return cast_decimals_to_double(
        reconcile.find_restated_seller_months(
            closed_df, current_df, int(f"{last_closed_day:%Y%m}")
        )
    )


def reconcile_order_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find orders whose payments do not match their item totals, and payments with no matching order."""
    models = open_models(spark, data_dir, warehouse_dir)
    payments_df = models.current(PAYMENTS, "order_id", "payment_value")
    return cast_decimals_to_double(
        reconcile.find_payment_mismatches(models["agg_orders"], payments_df)
    )


def raw_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every load in the raw layer using its lineage metadata."""
    return audit.load_audit(RawLayer(spark, data_dir))


def raw_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the new, changed and unchanged keys in each batch."""
    return audit.batch_changes(Models.from_raw(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival lag, in days from purchase to a row's first and last load."""
    return audit.arrival_lags(Models.from_raw(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls and approximate distinct count of every source column."""
    return profile.profile_columns(RawLayer(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sellers and products in the order item history: all above 0.5% of rows and none below 0.4%."""
    return profile.find_frequent_keys(
        RawLayer(spark, data_dir).read(ORDER_ITEMS), ["seller_id", "product_id"], 0.0045
    )
