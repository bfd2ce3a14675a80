"""Tests that jobs minimize shuffle count and shuffle size. All IDs are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from martwright.functions.keys import packed, unpacked
from martwright.models.catalog_views import register_history
from martwright.models.graph import Models
from martwright.operators.joins import reduce_and_lookup
from martwright.plans import incremental, order_book
from martwright.plans.build import write_marts
from martwright.predictions import recommendations
from martwright.quality.changes import mart_changes
from martwright.quality.checks import References, Unique, run_checks
from martwright.session import create_local_dataframe
from martwright.sources.catalog import ORDERS
from martwright.sources.raw import RawLayer
from martwright.sources.table import Table
from martwright.streaming.queries import stream_fact_order_items
from tests.comparing import assert_rows, assert_same_rows
from tests.rows import september
from tests.test_query_plans import get_executed_plan


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning column or function of each hash shuffle in a plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


@pytest.fixture
def raw(spark, configure, untidy_dir) -> RawLayer:
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return RawLayer(spark, untidy_dir)


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table, keyed by directory name."""
    plans, original_write = {}, Table._write_folders

    def capture_plan(table, df):
        plans[Path(table.path).name] = get_executed_plan(df)
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write_folders", capture_plan)
    return plans


def test_key_packing_halves_digests_and_round_trips_without_collisions(spark):
    digest = "61" * 16
    keys = [
        digest,
        "a" * 16,
        "AB" * 16,
        "ab" * 16,
        "0" * 32,
        f"{digest}\n",
        digest[1:],
        "",
        "\x00",
        "São",
        None,
    ]
    df = create_local_dataframe(spark, zip(keys), "id string").withColumn(
        "short", packed("id")
    )
    assert_rows(df.select("id", unpacked("short").alias("back")), zip(keys, keys))
    assert df.select("short").distinct().count() == len(keys)
    assert len(df.filter(col("id") == digest).first().short) == 17


@pytest.mark.parametrize("how", ["left", "inner"])
def test_reduce_and_lookup_matches_aggregate_then_join(spark, how):
    df = spark.range(200).select(
        (col("id") % 3).alias("part"), nullif(col("id") % 5, lit(0)).alias("key")
    )
    lookup_df = create_local_dataframe(
        spark,
        [(1, "one"), (1, "uno"), (2, "two"), (None, "none")],
        "key long, name string",
    )

    def count_by_group(input_df):
        return input_df.groupBy("key", "part").count()

    for hot_keys in ([], [1, 3, None]):
        assert_same_rows(
            reduce_and_lookup(df, count_by_group, lookup_df, "key", hot_keys, how),
            count_by_group(df).join(lookup_df, "key", how),
        )


def test_item_fact_shuffles_items_and_orders_once_each(raw):
    assert get_shuffle_keys(get_executed_plan(Models(raw)["fact_order_items"])) == [
        "order_id",
        "order_id",
    ]


def test_history_copy_uses_zstd_and_avoids_shuffle(raw, tmp_path, write_plans):
    target = RawLayer(raw.spark, str(tmp_path))
    target.import_history(raw.as_of(september(1)), [ORDERS])
    assert not get_shuffle_keys(write_plans["raw_orders"])
    target.add_history(raw.newer_than(september(1)), [ORDERS])
    assert not get_shuffle_keys(write_plans["raw_orders"])
    assert_same_rows(target.read(ORDERS), raw.read(ORDERS))
    assert (
        pq.read_metadata(next(tmp_path.rglob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )


def test_load_date_query_on_latest_view_prunes_attribute_columns(raw, tmp_path):
    linked_raw = RawLayer(raw.spark, str(tmp_path))
    linked_raw.link_history(raw.root)
    register_history(linked_raw, "dated")
    summary_df = raw.spark.sql(
        "SELECT count(*), max(load_date) FROM dated.int_order_items_latest"
    )
    assert "product_id" not in get_executed_plan(summary_df)


def test_writing_both_facts_deduplicates_orders_once(raw, tmp_path, write_plans):
    written_marts = write_marts(
        raw.spark, raw.root, str(tmp_path), marts=["fact_orders", "fact_order_items"]
    )
    assert "order_purchase_timestamp" not in write_plans["fact_order_items"]
    assert_same_rows(written_marts["fact_order_items"], Models(raw)["fact_order_items"])


def test_initial_update_shuffles_each_source_history_once(raw, tmp_path, write_plans):
    incremental.update_warehouse(
        raw.spark, raw.root, str(tmp_path), september(1), ["fact_orders", "agg_orders"]
    )
    assert (
        get_shuffle_keys(write_plans["order_book"])
        == get_shuffle_keys(write_plans["fact_orders"])
        == ["order_id"]
    )
    assert [
        key
        for key in get_shuffle_keys(write_plans["agg_orders"])
        if key != "year_month"
    ] == ["order_id", "order_id"]


def test_order_book_is_independent_of_hot_key_selection(raw, tmp_path, monkeypatch):
    expected_df = (
        order_book.OrderBook(raw.spark, f"{tmp_path}/plain")
        .update(raw, september(1))
        .table.read()
    )
    hot_keys = [None, *(row.order_id for row in expected_df.take(50))]
    monkeypatch.setattr(order_book, "hot_keys", lambda df, key: hot_keys)
    assert_same_rows(
        order_book.OrderBook(raw.spark, f"{tmp_path}/hot")
        .update(raw, september(1))
        .table.read(),
        expected_df,
    )


def purchases(spark):
    """Create purchases for 40 buyers with one to eight products each. Some products have a null category."""
    pairs = {
        (buyer, (buyer + step * step) % 30)
        for buyer in range(40)
        for step in range(buyer % 8 + 1)
    }
    rows = [
        (f"u{buyer}", f"p{product}", [None, "toys", "tools"][product % 3])
        for buyer, product in pairs
    ]
    return create_local_dataframe(
        spark,
        rows,
        "customer_unique_id string, product_id string, product_category_name string",
    )


def test_retail_buyer_candidates_are_ranked_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    downstream_plan, explode_node, _ = get_executed_plan(
        recommendations.recommend(purchases(spark))
    ).partition("Generate explode")
    assert (
        explode_node
        and "Window" in downstream_plan
        and not get_shuffle_keys(downstream_plan)
    )


def test_recommendations_are_independent_of_retail_and_broadcast_thresholds(
    spark, monkeypatch
):
    expected_df = recommendations.recommend(purchases(spark))
    monkeypatch.setattr(recommendations, "_RETAIL_PRODUCTS", 2)
    assert_same_rows(recommendations.recommend(purchases(spark)), expected_df)
    monkeypatch.setattr(recommendations, "_BROADCAST_ROWS", 0)
    assert_same_rows(recommendations.recommend(purchases(spark)), expected_df)


def test_mart_comparison_uses_case_sensitive_packed_keys(spark):
    before, after = (
        {
            "fact_orders": spark.createDataFrame(
                rows, "order_id string, order_status string"
            )
        }
        for rows in (
            [("ab" * 16, "created"), (None, "created")],
            [("AB" * 16, "created"), (None, "shipped")],
        )
    )
    changes_df = mart_changes(spark, before, after)
    assert "unhex(order_id" in get_executed_plan(changes_df)
    assert_rows(changes_df, [("fact_orders", 2, 1, 1, 1, None)])


def test_seller_totals_reuse_aggregation_shuffle_for_order_join(raw):
    models = Models(raw).materialized(["fact_orders", "fact_order_items"])
    assert get_shuffle_keys(get_executed_plan(models["agg_seller_monthly"]))[1:] == [
        "order_id",
        "order_id",
    ]


def test_marts_from_materialized_facts_are_independent_of_hot_key_selection(
    raw, monkeypatch
):
    expected = {
        mart: Models(raw)[mart] for mart in ("fact_order_items", "agg_seller_monthly")
    }
    monkeypatch.setattr(
        "martwright.models.graph.hot_keys",
        lambda df, key: [None, *(row[key] for row in df.take(90))],
    )
    models = (
        Models(raw).materialized(["fact_orders"]).materialized(["fact_order_items"])
    )
    for mart, expected_df in expected.items():
        assert_same_rows(models[mart], expected_df)


def test_rebuilt_seller_months_are_written_without_extra_shuffle(
    raw, tmp_path, write_plans
):
    incremental.update_seller_monthly(raw, f"{tmp_path}/sellers", september(1))
    assert get_shuffle_keys(write_plans["sellers"])[1:] == ["order_id", "order_id"]


def test_quality_checks_use_case_sensitive_packed_keys(spark):
    child_df = spark.createDataFrame(
        [("ab" * 16,), ("ab" * 16,), ("AB" * 16,), ("",), (None,)], "id string"
    )
    tables = {
        "child": child_df,
        "parent": create_local_dataframe(spark, [("ab" * 16,), (None,)], "id string"),
    }
    report_df = run_checks(
        [Unique("child", "id"), References("child", "id", "parent", "id")], tables
    ).report
    assert "unhex(id" in get_executed_plan(report_df)
    assert_rows(
        report_df.select("check_type", "failures"),
        [("unique", 1), ("relationships", 2)],
    )


def test_stream_does_not_deduplicate_current_rows_again(raw, tmp_path, write_plans):
    stream_fact_order_items(raw.spark, raw.root, f"{tmp_path}/fact")
    assert get_shuffle_keys(write_plans["journal"]) == ["bucket"]
    assert "partial_max" not in write_plans["fact"]


def test_initial_item_fact_load_shuffles_items_twice(raw, tmp_path, write_plans):
    incremental.update_item_fact(raw, f"{tmp_path}/fact", september(1))
    assert get_shuffle_keys(write_plans["book"]) == ["order_id"]
    assert get_shuffle_keys(write_plans["fact"]) == ["order_id", "order_id"]
    assert "unhex(order_id" in write_plans["fact"]
