"""Test that the ML models beat simple baselines on held-out data, without target leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from martwright.models.graph import Models
from martwright.plain_sql import SqlStatementLibrary
from martwright.predictions import queries
from martwright.predictions.recommendations import get_purchased_products, recommend
from martwright.session import create_local_dataframe
from martwright.sources.catalog import PRODUCTS, SOURCES
from tests.comparing import assert_rows, assert_same_rows, run_sql, collect_tuples
from tests.rows import (
    make_customer,
    make_order_item,
    make_order,
    make_raw_row,
    make_valid_history,
    write_raw,
)

PURCHASES_SCHEMA = (
    "customer_unique_id string, product_id string, product_category_name string"
)


def query_model(data_dir: str, model: str) -> pd.DataFrame:
    return run_sql(data_dir, SqlStatementLibrary().statement(model)).to_pandas()


def read_history(data_dir: str) -> dict[str, list[dict]]:
    return {
        source.name: pq.read_table(
            f"{data_dir}/{source.table_name}.parquet"
        ).to_pylist()
        for source in SOURCES
    }


def test_late_delivery_classifier_meets_auc_threshold_without_target_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = queries.late_delivery_classifier(spark, sample_dir)
    rows = scored_df.toArrow().to_pandas()
    num_late = rows.is_late.sum()
    num_on_time = (~rows.is_late).sum()
    auc = (
        rows.late_probability.rank()[rows.is_late].sum() - num_late * (num_late + 1) / 2
    ) / (num_late * num_on_time)
    assert auc >= 0.65 and rows.late_probability.between(0, 1).all()

    history = read_history(sample_dir)
    scored_ids = set(rows.order_id)
    for version in history["orders"]:
        if (
            version["order_id"] in scored_ids
            and version["order_delivered_customer_date"]
        ):
            version["order_delivered_customer_date"] = "2019-06-01"
    rescored_df = queries.late_delivery_classifier(
        spark, write_raw(tmp_path, **history)
    )
    assert_same_rows(rescored_df.drop("is_late"), scored_df.drop("is_late"))


def test_delivery_days_regression_beats_median_baseline(spark, sample_dir):
    orders = (
        query_model(sample_dir, "fact_orders")
        .dropna(subset="order_id")
        .query("0 <= delivery_days <= 90")
    )
    is_training = orders.order_purchase_date_key < 20180601
    scored = queries.delivery_days_regression(spark, sample_dir).toArrow().to_pandas()
    assert (
        sorted(scored.order_id) == sorted(orders.order_id[~is_training])
        and (scored.predicted_days >= 0).all()
    )
    baseline_mae = (
        (scored.delivery_days - orders.delivery_days[is_training].median()).abs().mean()
    )
    assert (
        scored.delivery_days - scored.predicted_days
    ).abs().mean() <= 0.9 * baseline_mae


def test_late_delivery_classifier_scores_orders_without_training_data(spark, tmp_path):
    raw_dir = write_raw(
        tmp_path,
        orders=[
            make_order(
                "o1", "2018-08-01", delivered="2018-08-09", estimated="2018-08-07"
            )
        ],
    )
    assert_rows(queries.late_delivery_classifier(spark, raw_dir), [("o1", True, 0.5)])


def test_category_imputation_beats_majority_class_baseline(spark, sample_dir):
    products = query_model(sample_dir, "dim_products").dropna(subset="product_id")
    is_scored = products.product_category_name.isna() | (products.product_key < "3")
    scored = (
        queries.product_category_imputation(spark, sample_dir).toArrow().to_pandas()
    )
    assert sorted(scored.product_id) == sorted(products.product_id[is_scored])

    train_labels = products.product_category_name[~is_scored]
    held_out = scored.dropna(subset="product_category_name")
    assert scored.predicted_category.isin(train_labels).all()
    accuracy = (held_out.product_category_name == held_out.predicted_category).mean()
    assert (
        accuracy
        >= (held_out.product_category_name == train_labels.mode()[0]).mean() + 0.2
    )


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    buyers = queries.buyer_segments(spark, sample_dir).toArrow().to_pandas()
    all_buyers = query_model(sample_dir, "buyer_lifetime_value")
    assert sorted(buyers.customer_unique_id) == sorted(all_buyers.customer_unique_id)
    features = pd.concat(
        [
            buyers.recency_days.clip(0, 730),
            np.log(buyers.orders_cnt),
            np.log1p(buyers.gmv_sum.clip(0)),
        ],
        axis=1,
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(buyers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        set(buyers.segment) == set(range(5))
        and inertia <= 0.45 * (scaled**2).to_numpy().sum()
    )


def test_forecast_error_is_comparable_to_seasonal_naive_baseline(spark, sample_dir):
    orders = query_model(sample_dir, "fact_orders").dropna(subset="order_id")
    orders = orders.merge(query_model(sample_dir, "dim_customers"), on="customer_key")
    order_counts = Counter(zip(orders.customer_state, orders.order_purchase_date_key))
    forecast_error = baseline_error = 0
    for state, day, actual, forecast in collect_tuples(
        queries.daily_orders_forecast(spark, sample_dir)
    ):
        assert actual == order_counts[state, int(f"{day:%Y%m%d}")] and forecast >= 0
        forecast_error += abs(actual - forecast)
        baseline_error += abs(
            actual - order_counts[state, 20180725 + (day.day - 1) % 7]
        )
    assert 0 < forecast_error <= 1.25 * baseline_error


def test_forecast_learns_weekly_seasonality_and_ignores_future_data(spark, tmp_path):
    monday_orders = [
        make_order(f"past {week}", str(date(2018, 7, 30) - timedelta(weeks=week)))
        for week in range(100)
    ]
    future_orders = [make_order(f"future {i}", "2018-08-02") for i in range(50)]
    raw_dir = write_raw(
        tmp_path, **make_valid_history() | {"orders": monday_orders + future_orders}
    )
    forecast = dict(
        collect_tuples(
            queries.daily_orders_forecast(spark, raw_dir).select(
                "date_day", "forecast_orders"
            )
        )
    )
    assert forecast == pytest.approx(
        {date(2018, 8, day): float(day % 7 == 6) for day in range(1, 29)}
    )


@pytest.mark.parametrize("count", [1, 2, 4])
def test_assigns_distinct_segments_when_fewer_buyers_than_segments(
    spark, tmp_path, count
):
    customers = [make_customer(f"c{i}", person=f"u{i}") for i in range(count)]
    orders = [
        make_order(f"o{i}", f"2018-0{i + 1}-01", by=f"c{i}") for i in range(count)
    ]
    buyers = queries.buyer_segments(
        spark, write_raw(tmp_path, customers=customers, orders=orders)
    ).collect()
    assert len({buyer.segment for buyer in buyers}) == count and all(
        0 <= buyer.segment <= 4 for buyer in buyers
    )


def test_every_buyer_gets_ten_recommendations_even_without_purchases_or_sales(
    spark, tmp_path
):
    raw_dir = write_raw(
        tmp_path,
        customers=[
            make_customer(name, person=name)
            for name in ("owner", "no items", "unlisted product")
        ],
        orders=[
            make_order(name, by=name)
            for name in ("owner", "no items", "unlisted product")
        ],
        order_items=[
            make_order_item("owner", product="p15"),
            make_order_item("unlisted product", product="unlisted"),
        ],
        products=[
            make_raw_row(PRODUCTS, f"p{i:02}", f"shelf {i % 2}", *[1] * 7)
            for i in range(20)
        ],
    )
    unsold = [f"p{i:02}" for i in range(10)]
    expected_by_buyer = {
        "owner": unsold,
        "no items": ["p15", *unsold[:9]],
        "unlisted product": ["p15", *unsold[:9]],
    }
    expected = [
        (buyer, *entry)
        for buyer, products in expected_by_buyer.items()
        for entry in enumerate(products, 1)
    ]
    assert_rows(queries.product_recommendations(spark, raw_dir).drop("score"), expected)


def test_recommendations_match_brute_force_scoring(spark):
    rng, prior = random.Random(5), 3
    category_of = {
        f"p{i:02}": rng.choice(["toys", "tools", "books", None]) for i in range(40)
    }
    purchase_counts = [38, *(rng.randint(1, 4) for _ in range(60))]
    purchases = {
        f"u{i}": rng.sample(list(category_of), count)
        for i, count in enumerate(purchase_counts)
    }
    rows = [
        (buyer, product, category_of[product])
        for buyer, products in purchases.items()
        for product in products
    ]
    sales = Counter(row[1] for row in rows)
    category_sales = Counter(row[2] for row in rows)

    def compute_score(buyer: str, product: str) -> float:
        category = category_of[product]
        affinity = sum(
            category_of[item] == category for item in purchases[buyer]
        ) + prior * category_sales[category] / len(rows)
        return (
            affinity
            / (len(purchases[buyer]) + prior)
            * sales[product]
            / category_sales[category]
        )

    scores_by_buyer = defaultdict(list)
    for buyer, _, product, score in sorted(
        collect_tuples(
            recommend(create_local_dataframe(spark, rows, PURCHASES_SCHEMA), 5, prior)
        )
    ):
        assert product not in purchases[buyer] and score == pytest.approx(
            compute_score(buyer, product)
        )
        scores_by_buyer[buyer].append(score)
    for buyer, products in purchases.items():
        expected = sorted(
            (
                compute_score(buyer, product)
                for product in sales
                if product not in products
            ),
            reverse=True,
        )
        assert scores_by_buyer[buyer] == pytest.approx(expected[:5])


def test_recommendation_hit_rate_beats_random_baseline(spark, sample_dir):
    purchases_by_buyer = defaultdict(list)
    rng = random.Random(6)
    for row in sorted(
        collect_tuples(get_purchased_products(Models.from_raw(spark, sample_dir))),
        key=lambda row: row[:2],
    ):
        purchases_by_buyer[row[0]].append(row)
    held_out = {
        rng.choice(rows)[:2] for rows in purchases_by_buyer.values() if len(rows) > 1
    }
    train_rows = [
        row
        for rows in purchases_by_buyer.values()
        for row in rows
        if row[:2] not in held_out
    ]

    recommended = collect_tuples(
        recommend(create_local_dataframe(spark, train_rows, PURCHASES_SCHEMA)).select(
            "customer_unique_id", "product_id"
        )
    )
    assert Counter(buyer for buyer, _ in recommended) == dict.fromkeys(
        purchases_by_buyer, 10
    )
    random_hit_rate = 10 / len({product for _, product, _ in train_rows})
    assert len(held_out & set(recommended)) / len(held_out) > 5 * random_hit_rate
