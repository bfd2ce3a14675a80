"""Test the physical plan properties that determine whether the models scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from martwright.models.graph import MODELS, Models
from martwright.operators.sieve import BloomFilter
from martwright.quality.suite import check_models, declared_checks, run_suite
from martwright.reports.star import join_dimension
from martwright.sources.catalog import ORDER_ITEMS, ORDERS, SELLERS
from martwright.sources.raw import RawLayer
from tests.rows import make_order, september, write_raw


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def models(spark, configure, untidy_dir) -> Models:
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return Models.from_raw(spark, untidy_dir)


def test_models_avoid_python_udfs_forced_broadcasts_and_single_task_bottlenecks(models):
    for name in MODELS:
        assert not re.search(
            "Python|Arrow|Broadcast|Cartesian|SinglePartition|Window",
            get_executed_plan(models[name]),
        ), name


def test_deduplication_uses_partial_aggregation_before_single_shuffle(models):
    plan = get_executed_plan(models["int_orders_latest"])
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan.partition("Exchange")[2]
    )


def test_fact_order_items_prunes_unused_order_columns(models):
    plan = get_executed_plan(models["fact_order_items"])
    assert (
        plan.count("FileScan") == 2
        and "order_approved_at" not in plan
        and "source_uri" not in plan
    )


def test_model_checks_share_one_scan(models):
    assert (
        get_executed_plan(
            check_models(declared_checks(["stg_orders"]), models).report
        ).count("FileScan")
        == 1
    )


def test_relationship_checks_read_only_parent_keys(models):
    plan = get_executed_plan(
        check_models(declared_checks(["fact_orders"]), models).report
    )
    assert "raw_customers" in plan and "customer_city" not in plan


def test_quality_suite_does_not_repeat_deduplication(models):
    plan = get_executed_plan(run_suite(models).report)
    assert "partial_max" not in plan
    assert len(re.findall(r"FileScan .*/raw_", plan)) == 5


@pytest.mark.parametrize("column", ["order_id", "seller_id"])
def test_skewed_join_key_is_spread_across_all_partitions(
    spark, configure, models, column
):
    configure({"spark.sql.adaptive.enabled": "false"})
    staged_df = models.staged(ORDER_ITEMS)
    order_id = models.staged(ORDERS).dropna(subset="order_id").first().order_id
    column_exprs = {name: lit(None).cast(dtype) for name, dtype in staged_df.dtypes}
    column_exprs |= {
        "order_id": lit(order_id),
        "order_item_id": col("id"),
        "seller_id": lit("busy"),
    }
    skewed_models = models.with_stored(
        {"stg_order_items": spark.range(40_000).withColumns(column_exprs).drop("id")}
    )
    joined_df = skewed_models["fact_order_items"]
    if column == "seller_id":
        joined_df = join_dimension(joined_df, skewed_models, SELLERS, "seller_state")
    partition_sizes = (
        joined_df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.to_pylist()) < 40_000 / 4


def test_bloom_filter_shuffles_its_bitset_but_not_the_probe_side(models):
    plan = get_executed_plan(
        BloomFilter(ORDERS.keys, models.raw.read(ORDERS)).passing(
            models.raw.read(ORDER_ITEMS)
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\D+)", plan) == [
        "_groupingexpression#"
    ]


def test_load_date_range_prunes_raw_partitions(spark, tmp_path):
    raw = RawLayer(
        spark,
        write_raw(
            tmp_path, orders=[make_order("o1", day=september(day)) for day in (1, 2, 3)]
        ),
    )
    raw.import_history(raw, [ORDERS])
    latest_df = raw.newer_than(september(2)).read(ORDERS)
    assert (
        re.search(
            r"PartitionFilters: \[[^]]*load_date#\d+ > 2018-09-02",
            get_executed_plan(latest_df),
        )
        and latest_df.count() == 1
    )
