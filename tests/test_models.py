"""Tests for model business rules that are prone to regression, using small datasets."""

from decimal import Decimal

import pytest

from martwright.models.current import get_latest_records
from martwright.models.graph import Models
from martwright.models.staging import stage_customers
from martwright.sources.catalog import CUSTOMERS
from tests.comparing import assert_rows
from tests.rows import (
    at,
    make_customer,
    make_order_item,
    make_order,
    create_raw_df,
    september,
    write_raw,
)


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> Models:
    orders = [
        make_order(
            "punctual",
            "2018-08-01 23:00:00",
            delivered="2018-08-10 23:00:00",
            estimated="2018-08-10 09:00:00",
        ),
        make_order(
            "late", "2018-08-01", delivered="2018-08-13", estimated="2018-08-10"
        ),
        make_order("alone", "2018-08-02"),
        make_order("undated", "unknown"),
        make_order(None, "2018-08-03"),
    ]
    items = [
        make_order_item("punctual", 1),
        make_order_item("punctual", 1),
        make_order_item("punctual", 2, freight=None),
        make_order_item("punctual", None, seller="s2"),
        make_order_item("undated"),
        make_order_item("never sent"),
        make_order_item(None),
    ]
    return Models.from_raw(
        spark,
        write_raw(tmp_path_factory.mktemp("raw"), orders=orders, order_items=items),
    )


def test_versions_rank_by_batch_then_load_time_then_file_then_cleaned_values(spark):
    rows = [
        make_customer("batch", "newer", day=september(2)),
        make_customer("batch", "reloaded", day=september(1), loaded=at(september(9))),
        make_customer("load", "second", loaded=at(september(1), 9)),
        make_customer("load", "zeroth"),
        make_customer("file", "fixed", file="customers_fix.csv"),
        make_customer("file", "wrong"),
        make_customer("values", " Beta"),
        make_customer("values", "alpha"),
        make_customer("values", " "),
    ]
    staged_df = stage_customers(create_raw_df(spark, CUSTOMERS, rows))
    expected = [
        ("batch", "newer"),
        ("load", "second"),
        ("file", "fixed"),
        ("values", "beta"),
    ]
    assert_rows(
        get_latest_records(CUSTOMERS, staged_df, ["customer_id", "customer_city"]),
        expected,
    )


def test_delivery_metrics_use_calendar_days(models):
    columns = [
        "order_id",
        "is_delivered",
        "delivery_days",
        "delivery_delay_days",
        "is_delivered_on_time",
    ]
    undelivered = [
        (order_id, False, None, None, None) for order_id in ("alone", "undated", None)
    ]
    expected = [
        ("punctual", True, 9, 0, True),
        ("late", True, 12, -3, False),
        *undelivered,
    ]
    assert_rows(models["fact_orders"].select(*columns), expected)


def test_orphan_items_are_dropped_and_gmv_requires_price_and_freight(models):
    expected = [
        ("punctual", 1, 11),
        ("punctual", 2, None),
        ("punctual", None, 11),
        ("undated", 1, 11),
    ]
    assert_rows(
        models["fact_order_items"].select("order_id", "order_item_id", "item_gmv"),
        expected,
    )


def test_order_without_items_has_zero_totals_and_null_average(models):
    totals_df = models["agg_orders"].select(
        "order_id", "order_has_items", "order_gmv", "avg_gmv_per_item"
    )
    without_items = [
        (order_id, False, Decimal(0), None) for order_id in ("late", "alone", None)
    ]
    assert_rows(
        totals_df,
        [("punctual", True, 22, 22 / 3), ("undated", True, 11, 11), *without_items],
    )


def test_daily_sales_derive_dates_from_items_and_on_time_rate_from_all_orders(models):
    columns = [
        "order_purchase_date_key",
        "orders_cnt",
        "items_cnt",
        "orders_in_fact_cnt",
        "on_time_rate",
    ]
    assert_rows(
        models["agg_sales_daily"].select(*columns),
        [(20180801, 1, 3, 2, 0.5), (None, 1, 1, None, None)],
    )


def test_order_is_counted_once_per_seller(models):
    kpis_df = models["agg_seller_monthly"].select(
        "year_month", "orders_cnt", "items_cnt", "delivered_orders_cnt"
    )
    assert_rows(kpis_df, [(201808, 1, 2, 1), (201808, 1, 1, 1), (None, 1, 1, None)])
