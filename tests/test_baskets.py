"""Tests for co-occurrence metrics against a brute-force reference that enumerates every item pair in each basket."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import lit

from martwright.operators import baskets
from martwright.operators.baskets import Baskets
from martwright.operators.joins import union_all
from martwright.session import create_local_dataframe
from tests.comparing import assert_rows, collect_tuples


@pytest.fixture(scope="module")
def contents() -> dict[str, set[str]]:
    rng = random.Random(3)
    names = [f"p{i:02}" for i in range(60)]
    sizes = [40, 25, 25, *(rng.randint(1, 5) for _ in range(80))]
    random_baskets = {
        f"b{i}": set(rng.sample(names, size)) for i, size in enumerate(sizes)
    }
    return random_baskets | {"copy": random_baskets["b1"], "one": {"alone"}}


@pytest.fixture(scope="module")
def indexed(spark, contents) -> Baskets:
    rows = [(basket, name) for basket, names in contents.items() for name in names]
    df = create_local_dataframe(
        spark,
        [*rows, *rows[:50], (None, "p01"), ("b1", None)],
        "basket string, name string",
    )
    return Baskets.of(df, "basket", "name")


@pytest.fixture(scope="module")
def weights(contents) -> dict[str, Counter]:
    edge_weights = defaultdict(Counter)
    for name, neighbour in (
        pair for names in contents.values() for pair in permutations(names, 2)
    ):
        edge_weights[name][neighbour] += 1
    return edge_weights


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(baskets, "_TILE_ITEMS", 4)


def test_repeated_pairs_match_brute_force(contents, indexed):
    name_by_id = dict(collect_tuples(indexed.items.select("item", "name")))
    actual = [
        (*sorted([name_by_id[a], name_by_id[b]]), count)
        for a, b, count in collect_tuples(indexed.repeated_pairs())
    ]
    pair_counts = Counter(
        pair for names in contents.values() for pair in combinations(sorted(names), 2)
    )
    assert sorted(actual) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )


def test_neighbour_counts_and_weights_match_brute_force(indexed, weights):
    counts_df = indexed.with_neighbour_counts().select(
        "name", "neighbours_cnt", "weight_sum"
    )
    assert_rows(
        counts_df,
        [
            (name, len(neighbours), neighbours.total())
            for name, neighbours in weights.items()
        ],
    )


def test_large_overlapping_baskets_avoid_pair_explosion(spark):
    ranges = {
        "largest": (0, 60_000),
        "copy": (0, 60_000),
        "half inside": (35_000, 85_000),
    }
    df = union_all(
        spark.range(*bounds).withColumn("basket", lit(name))
        for name, bounds in ranges.items()
    )
    counts_df = (
        Baskets.of(df, "basket", "id")
        .with_neighbour_counts()
        .groupBy("neighbours_cnt")
        .count()
    )
    assert_rows(counts_df, [(59_999, 35_000), (84_999, 25_000), (49_999, 25_000)])


def test_large_basket_overlapping_two_larger_baskets_avoids_pair_explosion(spark):
    ranges = {
        "first": (0, 300_000),
        "second": (300_000, 600_000),
        "across": (200_000, 400_000),
    }
    df = union_all(
        spark.range(*bounds).withColumn("basket", lit(name))
        for name, bounds in ranges.items()
    )
    counts_df = (
        Baskets.of(df, "basket", "id")
        .with_neighbour_counts()
        .groupBy("neighbours_cnt")
        .count()
    )
    assert_rows(counts_df, [(299_999, 400_000), (399_999, 200_000)])


def test_page_rank_matches_brute_force(indexed, weights):
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        contribs = {
            name: score / weights[name].total() for name, score in scores.items()
        }
        incoming = {
            name: sum(
                contribs[neighbour] * weight for neighbour, weight in neighbours.items()
            )
            for name, neighbours in weights.items()
        }
        scores = {
            name: 0.2 / len(weights) + 0.8 * total for name, total in incoming.items()
        }
    scores_df = (
        indexed.page_rank(7, 0.8).join(indexed.items, "item").select("name", "score")
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(scores, rel=1e-9)
