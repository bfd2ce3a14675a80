"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from martwright.plain_sql import SqlStatementLibrary
from martwright.quality.profile import find_frequent_keys
from martwright.quality.queries import approx_column_profile, approx_frequent_keys
from martwright.reports.products import PRICE_QUANTILES
from martwright.reports.queries import approx_active_buyers, approx_price_quantiles
from martwright.sources.catalog import SOURCES
from tests.comparing import run_sql, collect_tuples


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def read_column_values(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
        column
    ].to_pylist()


def test_column_profile(spark, sample_dir):
    profile = collect_tuples(approx_column_profile(spark, sample_dir))
    assert sorted(row[:2] for row in profile) == sorted(
        (s.table_name, name) for s in SOURCES for name in s.columns
    )
    for table, column, *counts in profile:
        values = read_column_values(sample_dir, table, column)
        assert counts == [
            len(values),
            values.count(None),
            approx_count(len(set(values) - {None})),
        ]


def test_frequent_sellers_and_products(spark, sample_dir):
    report = collect_tuples(approx_frequent_keys(spark, sample_dir))
    for column in ("seller_id", "product_id"):
        counts = Counter(
            key
            for key in read_column_values(sample_dir, "raw_order_items", column)
            if key is not None
        )
        total, estimates = counts.total(), {
            key: stats for name, key, *stats in report if name == column
        }
        assert estimates.keys() >= {
            key for key, count in counts.items() if count >= 0.005 * total
        }
        for key, (estimate, total_rows) in estimates.items():
            assert (
                counts[key] >= 0.004 * total
                and abs(estimate - counts[key]) <= 0.001 * total
                and total_rows == total
            )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 150 = 1 THEN 'rare' ELSE string(id) END"
    )
    frequent_keys_df = find_frequent_keys(
        spark.range(150_000).select(key.alias("key")), ["key"], 0.005
    )
    estimates = dict(collect_tuples(frequent_keys_df.select("key_id", "rows_estimate")))
    assert estimates == pytest.approx({"third": 50_000, "rare": 1_000}, abs=150)


def test_active_buyers(spark, sample_dir):
    buyers_by_day = defaultdict(list)
    for _, buyer, day in collect_tuples(
        run_sql(sample_dir, SqlStatementLibrary().statement("buyer_orders"))
    ):
        buyers_by_day[day].append(buyer)

    def count_active_buyers(day, window_days: int) -> int:
        return len(
            {
                buyer
                for order_day in buyers_by_day
                if 0 <= (day - order_day).days < window_days
                for buyer in buyers_by_day[order_day]
            }
        )

    expected = {
        day: [
            len(buyers_by_day[day]),
            *(approx_count(count_active_buyers(day, days)) for days in (1, 7, 28)),
        ]
        for day in buyers_by_day
    }
    assert {
        day: counts
        for day, *counts in collect_tuples(approx_active_buyers(spark, sample_dir))
    } == expected


def test_price_quantiles(spark, sample_dir):
    items = run_sql(sample_dir, SqlStatementLibrary().statement("wide_items")).sort_by(
        "item_price"
    )
    prices_by_category = defaultdict(list)
    for category, price in collect_tuples(
        items.select(["product_category_name", "item_price"])
    ):
        if price is not None:
            prices_by_category[category].append(float(price))

    report = collect_tuples(approx_price_quantiles(spark, sample_dir))
    assert len(report) == len(prices_by_category)
    for category, count, min_price, *quantiles, max_price in report:
        prices = prices_by_category[category]
        rank_tolerance = 0.005 * count + 1
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for fraction, price in zip(PRICE_QUANTILES.values(), quantiles, strict=True):
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - rank_tolerance
                <= fraction * count
                <= bisect_right(prices, price) + rank_tolerance
            )
