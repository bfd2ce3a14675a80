"""Tests that compare generic operators with brute-force results on data with nulls, ties and key skew."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from martwright.operators import sieve
from martwright.operators.components import find_connected_components
from martwright.operators.joins import hot_keys, lookup, salted_lookup
from martwright.operators.latest import latest_per_key, build_validity_periods
from martwright.operators.merge import merge_into
from martwright.operators.ranking import exact_percentiles, with_row_numbers
from martwright.session import create_local_dataframe
from martwright.sources.table import Table
from tests.comparing import assert_rows, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", 1, None),
        ("b", 1, "x"),
        (None, 1, "y"),
        (None, 1, "z"),
    ]
    df = create_local_dataframe(spark, rows, "id string, day int, value string")
    latest_df = latest_per_key(df, ["id"], ["day", "value"], count("*").alias("rows"))
    assert_rows(latest_df, [("a", 2, None, 2), ("b", 1, "x", 2), (None, 1, "z", 2)])


def test_validity_period_starts_when_value_changes_or_reverts(spark):
    rows = [
        ("a", day, value)
        for day, value in enumerate([None, None, "x", "x", None], start=1)
    ]
    periods_df = build_validity_periods(
        create_local_dataframe(spark, rows, "id string, day int, value string"),
        ["id"],
        "day",
        ["value"],
    )
    assert_rows(
        periods_df, [("a", None, 1, 1, 3), ("a", "x", 2, 3, 5), ("a", None, 3, 5, None)]
    )


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = create_local_dataframe(spark, [(1,), (2,), (None,)], "id int")
    lookup_df = create_local_dataframe(
        spark, [(1, "one"), (None, "none")], "id int, name string"
    )
    assert_rows(lookup(df, lookup_df, "id"), [(1, "one"), (2, None), (None, None)])
    assert_rows(
        lookup(df, lookup_df, "id", match_nulls=True),
        [(1, "one"), (2, None), (None, "none")],
    )


def test_lookup_uses_skew_join_between_two_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).select(
        "id", expr("if(id % 4 = 0, id, 1)").alias("key")
    )
    totals_df = (
        lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum(col("id") * col("count")))
    )
    assert len(totals_df.collect()) == 15_001
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_lookup_for_any_hot_keys(spark, how):
    df = spark.range(200).select("id", nullif(col("id") % 5, lit(0)).alias("key"))
    lookup_df = create_local_dataframe(
        spark,
        [(1, "one"), (1, "uno"), (2, "two"), (None, "none")],
        "key long, name string",
    )
    expected = collect_tuples(lookup(df, lookup_df, "key", how))
    for keys_to_salt in ([None], [1, 3, None, 9]):
        assert_rows(salted_lookup(df, lookup_df, "key", keys_to_salt, how), expected)


@pytest.mark.parametrize("hot", [7, None])
def test_salting_balances_skewed_partitions_without_aqe(spark, configure, hot):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(150_000).select(
        "id", when(col("id") % 3 == 0, hot).otherwise(col("id")).alias("key")
    )
    assert hot_keys(df, "key") == [hot]
    joined_df = salted_lookup(
        df, spark.range(150_000).selectExpr("id AS key", "-id AS value"), "key", [hot]
    )
    partition_sizes = [
        row[1]
        for row in collect_tuples(
            joined_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("value"))
        )
    ]
    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 1.5 * 150_000 / 8


def test_dense_bloom_filter_has_no_false_negatives_and_about_one_percent_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "ADDRESS_BITS", 10)
    df = spark.range(105_000).select(
        nullif("id", lit(0)).cast("string").alias("key"), "id"
    )
    members_df = df.filter("id < 5000")
    bloom_filter = sieve.BloomFilter(["key"], members_df, members_df)

    accepted_ids, rejected_ids = (
        {row_id for _, row_id in collect_tuples(apply_filter(df))}
        for apply_filter in (bloom_filter.passing, bloom_filter.failing)
    )
    assert accepted_ids >= set(range(5000)) and 500 < len(accepted_ids) - 5000 < 2000
    assert rejected_ids == set(range(105_000)) - accepted_ids
    assert_rows(bloom_filter.matching(df), collect_tuples(members_df))


@pytest.mark.parametrize("is_overfull", [False, True], ids=["few keys", "many keys"])
def test_merge_rewrites_only_affected_partitions(spark, tmp_path, request, is_overfull):
    if is_overfull:
        request.getfixturevalue("overfull_sieves")
    table = Table(spark, str(tmp_path), "month")
    schema = "id string, month long"
    merge_into(
        table,
        create_local_dataframe(
            spark, [("kept", 1), ("moved", 2), (None, 3), ("beside", 3)], schema
        ),
        ["id"],
    )
    unchanged_files = table.read([1]).inputFiles()

    merge_into(
        table,
        create_local_dataframe(spark, [("moved", 3), (None, None), ("new", 4)], schema),
        ["id"],
    )
    assert_rows(
        table.read(),
        [("kept", 1), ("moved", 3), (None, None), ("beside", 3), ("new", 4)],
    )
    assert table.read([1]).inputFiles() == unchanged_files


@pytest.fixture
def amounts() -> list[tuple]:
    """Return (group, id, amount) rows with one group large enough to span several partitions."""
    rng = random.Random(1)
    groups = ["large"] * 300 + [None] * 40 + ["single"]
    return [
        (group, row_id, rng.choice([5, 5, rng.randrange(100)]))
        for row_id, group in enumerate(groups)
    ]


def test_row_numbers_are_contiguous_across_partitions(spark, configure, amounts):
    configure(NO_COALESCE_CONF)
    expected = []
    for group in {row[0] for row in amounts}:
        group_rows = sorted(
            (row for row in amounts if row[0] == group),
            key=lambda row: (-row[2], row[1]),
        )
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (
                *row,
                index + 1,
                len(group_rows),
                running_totals[index],
                running_totals[-1],
            )
            for index, row in enumerate(group_rows)
        ]
    df = create_local_dataframe(spark, amounts, "kind string, id long, amount long")
    assert_rows(
        with_row_numbers(df, ["kind"], [desc("amount"), "id"], accumulate="amount"),
        expected,
    )


def test_percentiles_are_exact_across_partitions(spark, configure, amounts):
    configure(NO_COALESCE_CONF)
    df = create_local_dataframe(
        spark,
        [*amounts, ("large", -1, None), ("void", -2, None)],
        "kind string, id long, n long",
    )
    fractions = {"least": 0.0, "median": 0.5, "tail": 0.99, "most": 1.0}
    actual = {
        kind: values
        for kind, *values in collect_tuples(
            exact_percentiles(df, ["kind"], "n", fractions, col("id"))
        )
    }
    assert actual.keys() == {"large", None, "single"}
    for kind, values in actual.items():
        group_amounts = [amount for group, _, amount in amounts if group == kind]
        assert values == pytest.approx(
            np.quantile(group_amounts, list(fractions.values()))
        )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain = random.Random(2).sample(range(100), 100)
    hub_edges = [(500, spoke) for spoke in range(400, 500)]
    edges = [
        *pairwise(chain),
        *hub_edges,
        (700, 701),
        (701, 702),
        (702, 700),
        (700, 701),
        (800, 800),
        (900, None),
    ]
    components_df = find_connected_components(
        create_local_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 400) for node in range(401, 501)
    ]
    assert_rows(components_df, [*expected, (701, 700), (702, 700)])
