"""Tests for incremental updates: late-arriving rows, orders that change partition, reruns and interrupted runs."""

import pytest

from martwright.cli import main
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import MARTS, Models
from martwright.plans import incremental
from martwright.plans.daily_sales import merge_sales_daily, replay_daily_merges
from martwright.plans.ingest import reload_batch
from martwright.plans.warehouse import Warehouse
from martwright.quality.reconcile import find_stale_days
from martwright.sources.catalog import CUSTOMERS, ORDER_ITEMS, ORDERS
from martwright.sources.raw import RawLayer
from martwright.sources.table import Table
from tests.comparing import assert_rows, assert_same_rows
from tests.faults import stopped_at_commit
from tests.rows import (
    at,
    make_customer,
    make_order_item,
    make_order,
    create_raw_df,
    september,
    write_batch,
    write_raw,
)

FIRST = september(1)
SECOND = september(2)
THIRD = september(3)
ORDER_MARTS = [
    "fact_orders",
    "fact_order_items",
    "agg_orders",
    "agg_sales_daily",
    "agg_seller_monthly",
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory) -> RawLayer:
    orders = [
        make_order("settled", "2018-01-15"),
        make_order("moved", "2018-02-15"),
        make_order("moved", "2018-03-15", by="c2", day=SECOND),
        make_order("repriced", "2018-04-15"),
        make_order("after its item", "2018-05-15", day=SECOND),
        make_order("dated later", None),
        make_order("dated later", "2018-06-15", day=SECOND),
        make_order("yesterday", "2018-08-31"),
        make_order("today", "2018-09-01"),
        make_order(None, None),
        make_order(None, None, status="canceled", day=SECOND),
    ]
    items = [
        *(
            make_order_item(order_id)
            for order_id in {row["order_id"] for row in orders}
        ),
        make_order_item("repriced", price="20.00", seller="s2", day=SECOND),
        make_order_item("yesterday", None, day=SECOND),
        make_order_item("today", price=None, day=SECOND),
        make_order_item("never sent", day=SECOND),
    ]
    return RawLayer(
        spark,
        write_raw(tmp_path_factory.mktemp("raw"), orders=orders, order_items=items),
    )


@pytest.mark.parametrize(
    "mart", ["fact_orders", "fact_order_items", "agg_orders", "agg_seller_monthly"]
)
def test_updates_match_full_rebuild_after_failures_and_reruns(raw, tmp_path, mart):
    update = incremental.MART_UPDATERS[mart]
    path = str(tmp_path)
    table = update(raw, path, FIRST)
    unchanged_files = table.read([201801]).inputFiles()

    with stopped_at_commit(path):
        update(raw, path, SECOND)
    assert table.version() == 1
    for day in (SECOND, SECOND, FIRST):
        update(raw, path, day)

    rebuilt_df = Models(raw)[mart]
    assert_same_rows(table.read().select(*rebuilt_df.columns), rebuilt_df)
    assert table.version() == 2
    assert unchanged_files and table.read([201801]).inputFiles() == unchanged_files
    assert not table.read([201802]).inputFiles()


@pytest.mark.parametrize("mart", ["fact_order_items", "agg_orders"])
def test_saturated_bloom_filter_preserves_merge_date_of_unchanged_rows(
    raw, tmp_path, overfull_sieves, mart
):
    for day in (FIRST, SECOND):
        table = incremental.MART_UPDATERS[mart](raw, str(tmp_path), day)
    merge_dates_df = (
        table.read()
        .filter("order_id IN ('settled', 'moved')")
        .select("order_id", "merged_on")
    )
    assert_rows(merge_dates_df, [("settled", FIRST), ("moved", SECOND)])


def test_updated_warehouse_matches_full_refresh_in_python_and_sql(
    spark, untidy_dir, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/marts")
    rebuilt = Models(RawLayer(spark, untidy_dir).as_of(september(30)))
    spark.sql(f"CREATE DATABASE updated LOCATION '{tmp_path}/database'")
    for day in ("2018-09-01", "2018-09-30"):
        path_args = "--raw", untidy_dir, "--warehouse", warehouse.root
        assert (
            main(
                ["update", *path_args, "--through", day, "--database", "updated"], spark
            )
            == 0
        )
    assert list(warehouse.written()) == list(MARTS)

    for mart, df in warehouse.written().items():
        assert df.columns == rebuilt[mart].columns and all(
            field.metadata["comment"] for field in df.schema
        )
        assert_same_rows(spark.table(f"updated.{mart}"), rebuilt[mart])
        assert spark.catalog.getTable(f"updated.{mart}").description


def test_daily_sales_match_full_rebuild_after_failures_and_reruns(raw, tmp_path):
    incremental.update_sales_daily(raw, str(tmp_path), FIRST)
    for failing_path in (tmp_path / "book", tmp_path):
        with stopped_at_commit(failing_path):
            incremental.update_sales_daily(raw, str(tmp_path), SECOND)
    assert_same_rows(
        incremental.update_sales_daily(raw, str(tmp_path), SECOND).read(),
        Models(raw)["agg_sales_daily"],
    )


def test_reloading_processed_batch_retracts_its_previous_rows(spark, tmp_path):
    raw = RawLayer(
        spark,
        write_raw(
            tmp_path / "raw",
            orders=[make_order("taken back"), make_order("kept", day=SECOND)],
        ),
    )
    incremental.update_order_fact(raw, f"{tmp_path}/fact", SECOND)

    # The CSV record is synthetic.
    for records, expected in [([], ["kept"]), (["added,c1,,,,,,"], ["kept", "added"])]:
        reload_batch(
            spark,
            write_batch(tmp_path / "landing", FIRST, orders=records),
            raw.root,
            FIRST,
            [ORDERS],
        )
        table = incremental.update_order_fact(raw, f"{tmp_path}/fact", SECOND)
        assert_rows(table.read().select("order_id"), zip(expected))
    assert incremental.update_order_fact(raw, table.path, SECOND).version() == 3


def test_incremental_run_does_not_read_processed_batches(raw, tmp_path):
    raw_copy = RawLayer(raw.spark, f"{tmp_path}/raw")
    raw_copy.import_history(raw, [ORDERS, ORDER_ITEMS])
    for day in (FIRST, SECOND):
        incremental.update_warehouse(
            raw.spark, raw_copy.root, f"{tmp_path}/marts", day, ORDER_MARTS
        )
        lookback_table = replay_daily_merges(raw_copy, f"{tmp_path}/days", [day])
        for file in tmp_path.glob(f"raw/*/*/load_date={day}/*.parquet"):
            file.write_text("made unreadable by the test")

    for mart in ORDER_MARTS:
        assert_same_rows(
            Warehouse(raw.spark, f"{tmp_path}/marts").written()[mart], Models(raw)[mart]
        )
    recent_df = (
        lookback_table.read()
        .filter(f"{PURCHASE_KEY} > 20180800")
        .select(PURCHASE_KEY, "items_cnt")
    )
    assert_rows(recent_df, [(20180831, 2), (20180901, 1)])


def test_reload_updates_only_keys_in_original_or_replacement_batch(spark, tmp_path):
    first_batch = [
        make_order("settled", "2018-01-15"),
        make_order("falls back", "2018-02-15"),
        make_order("neighbour", "2018-02-16"),
    ]
    second_batch = [
        make_order("falls back", "2018-03-15", day=SECOND),
        make_order("withdrawn", "2018-04-15", day=SECOND),
    ]
    items = [
        *(make_order_item(row["order_id"]) for row in first_batch + second_batch),
        make_order_item("falls back", price="99.00", day=SECOND),
    ]
    raw = RawLayer(
        spark,
        write_raw(
            tmp_path / "raw",
            orders=first_batch + second_batch,
            order_items=[*items, make_order_item("added")],
        ),
    )
    warehouse = Warehouse(spark, f"{tmp_path}/marts")
    for day in (FIRST, SECOND):
        incremental.update_warehouse(spark, raw.root, warehouse.root, day, ORDER_MARTS)
    unchanged_files = {
        mart: warehouse.table(mart).read([201801]).inputFiles() for mart in ORDER_MARTS
    }

    # The CSV record is synthetic.
    landing_dir = write_batch(
        tmp_path / "landing", SECOND, orders=["added,c1,,2018-05-15,,,,"]
    )
    reload_batch(spark, landing_dir, raw.root, SECOND, [ORDERS, ORDER_ITEMS])
    incremental.update_warehouse(spark, raw.root, warehouse.root, THIRD, ORDER_MARTS)

    for mart in ORDER_MARTS:
        assert_same_rows(warehouse.written()[mart], Models(raw)[mart])
        assert (
            warehouse.table(mart).read([201801]).inputFiles() == unchanged_files[mart]
        )
    for mart in ORDER_MARTS[:3]:
        merge_dates_df = warehouse.table(mart).read().select("order_id", "merged_on")
        assert_rows(
            merge_dates_df,
            [
                ("settled", FIRST),
                ("neighbour", FIRST),
                ("falls back", THIRD),
                ("added", THIRD),
            ],
        )


def test_lookback_covers_one_day_and_reconciliation_flags_older_days(raw, tmp_path):
    table = Table(raw.spark, str(tmp_path))
    for batches in (raw.newer_than(SECOND), raw.as_of(FIRST), raw):
        merge_sales_daily(Models(batches), table)

    recent_df = (
        table.read()
        .filter(f"{PURCHASE_KEY} > 20180800")
        .select(PURCHASE_KEY, "items_cnt")
    )
    assert_rows(recent_df, [(20180831, 2), (20180901, 1)])
    assert all(field.metadata["comment"] for field in table.read().schema)
    issues_df = find_stale_days(table.read(), Models(raw)["agg_sales_daily"]).select(
        PURCHASE_KEY, "issue"
    )
    missing = [(key, "missing") for key in (20180315, 20180515, 20180615)]
    assert_rows(issues_df, [(20180215, "vanished"), (20180415, "stale"), *missing])


def test_late_reload_of_old_batch_does_not_overwrite_newer_customer(spark, tmp_path):
    initial_rows = [
        make_customer("kept", "newer", day=SECOND),
        make_customer("changed", "before"),
        make_customer(None, "before"),
    ]
    updates = [
        make_customer("kept", "reloaded", loaded=at(september(9))),
        make_customer("changed", "after", day=SECOND),
        make_customer(None, "after", day=SECOND),
        make_customer("added", "after"),
    ]
    for run_number, rows in [(1, initial_rows), (2, updates), (2, updates)]:
        table = incremental.upsert_dimension(
            CUSTOMERS, create_raw_df(spark, CUSTOMERS, rows), str(tmp_path), run_number
        )
    assert_rows(
        table.read().select("customer_id", "customer_city", "first_run", "last_run"),
        [
            ("kept", "newer", 1, 1),
            ("changed", "after", 1, 2),
            (None, "after", 1, 2),
            ("added", "after", 2, 2),
        ],
    )
