"""Reconciliation of totals across grains, sources and time. Monetary amounts are compared using exact arithmetic."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from martwright.functions.numbers import ONE_CENT, zero_if_null
from martwright.gate import Gate
from martwright.models.facts import PURCHASE_KEY
from martwright.quality.suite import ORDER_RECONCILIATIONS


def check_order_summary(order_summary_df: DataFrame, items_df: DataFrame) -> Gate:
    """Reconcile the order summary with its items, reporting each mismatched order and measure. Any row means failure."""
    (subject,) = {check.subject for check in ORDER_RECONCILIATIONS.values()}
    comparisons = [
        struct(
            lit(measure).alias("measure"),
            check.detail_sum().cast("double").alias("items_value"),
            col(check.column).cast("double").alias("order_value"),
            check.difference().cast("double").alias("diff"),
            check.is_suspect().alias("disagrees"),
        )
        for measure, check in ORDER_RECONCILIATIONS.items()
    ]
    comparison_df = subject.rows(
        {subject.model: order_summary_df, subject.detail: items_df}
    )
    per_measure_df = comparison_df.select("order_id", inline(array(*comparisons)))
    return Gate.on_any_row(per_measure_df.filter("disagrees").drop("disagrees"))


def find_payment_mismatches(
    order_summary_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Find orders whose current payments differ from GMV by more than a cent, and payments with no matching order."""
    has_order_id = col("order_id").isNotNull()
    payment_totals_df = (
        payments_df.filter(has_order_id)
        .groupBy("order_id")
        .agg(count("*").alias("payments_cnt"), F.sum("payment_value").alias("paid_sum"))
    )
    amount_due = col("order_gmv")
    tolerance = lit(ONE_CENT)
    diff = zero_if_null("paid_sum") - amount_due
    issue = (
        when(amount_due.isNull(), "no_order")
        .when(col("payments_cnt").isNull() & (amount_due > tolerance), "unpaid")
        .when(diff > tolerance, "overpaid")
        .when(diff < -tolerance, "underpaid")
    )
    joined_df = order_summary_df.filter(has_order_id).join(
        payment_totals_df, "order_id", "full"
    )
    return joined_df.select(
        "order_id",
        issue.alias("issue"),
        zero_if_null("payments_cnt").alias("payments_cnt"),
        zero_if_null("paid_sum").alias("paid_sum"),
        amount_due,
        diff.alias("diff"),
    ).filter(col("issue").isNotNull())


def find_stale_days(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Find days whose merged KPIs differ from a full rebuild because rows arrived after the lookback window."""
    diff_to_measure = {
        "orders_diff": "orders_cnt",
        "items_diff": "items_cnt",
        "delivered_diff": "delivered_orders_cnt",
        "gmv_diff": "gmv_sum",
    }
    return _find_drift(stored_df, rebuilt_df, [PURCHASE_KEY], diff_to_measure, "stale")


def find_restated_seller_months(
    closed_df: DataFrame, current_df: DataFrame, last_month: int
) -> DataFrame:
    """Find seller months through `last_month` (YYYYMM) whose KPIs have changed since month-end close."""
    diff_to_measure = {
        "orders_diff": "orders_cnt",
        "items_diff": "items_cnt",
        "freight_diff": "freight_sum",
        "gmv_diff": "gmv_sum",
    }
    is_closed = col("year_month") <= last_month
    join_keys = ["year_month", "seller_key"]
    return _find_drift(
        closed_df.filter(is_closed),
        current_df.filter(is_closed),
        join_keys,
        diff_to_measure,
        "restated",
    )


def _find_drift(
    before_df: DataFrame,
    after_df: DataFrame,
    join_keys: Sequence[str],
    diff_to_measure: Mapping[str, str],
    changed_label: str,
) -> DataFrame:
    """Compare two snapshots and return the keys that differ.

    Keys only in `after_df` are labelled 'missing', and keys only in `before_df` are labelled 'vanished'. Keys in both
    get `changed_label` if any measure differs by more than a cent.
    """

    def pack_measures(df: DataFrame, struct_name: str) -> DataFrame:
        return df.dropna(subset=join_keys).select(
            *join_keys, struct(*diff_to_measure.values()).alias(struct_name)
        )

    diffs = {
        name: zero_if_null(f"after.{measure}") - zero_if_null(f"before.{measure}")
        for name, measure in diff_to_measure.items()
    }
    issue = (
        when(col("before").isNull(), "missing")
        .when(col("after").isNull(), "vanished")
        .when(
            reduce(or_, (F.abs(diff) > lit(ONE_CENT) for diff in diffs.values())),
            changed_label,
        )
    )
    joined_df = pack_measures(before_df, "before").join(
        pack_measures(after_df, "after"), list(join_keys), "full"
    )
    comparison_df = joined_df.select(
        *join_keys,
        issue.alias("issue"),
        *(diff.alias(name) for name, diff in diffs.items()),
    )
    return comparison_df.filter(col("issue").isNotNull())
