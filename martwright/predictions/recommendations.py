"""Recommend products that a buyer has not purchased yet.

Most buyers order once, so the data is too sparse for matrix factorisation. Instead, the model multiplies the buyer's
category preference, smoothed towards the global distribution, by the product's popularity within the category:

    score = (owned in category + prior * category's global share) / (owned + prior) * product's share of its category

The ranking within a category is the same for all buyers, so a buyer's top k products are guaranteed to be in the top
k + owned of a category they purchased from, or of the whole catalogue. Scoring only these candidates gives exact
results at a cost that scales with the number of purchases, avoiding a cross join of buyers and products.

Nearly all buyers own few products and need only the top of each ranking. Those rows are broadcast when small enough,
so each buyer's candidates are generated, scored and filtered in one task. Only large buyers' candidates are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from martwright.functions.keys import surrogate_key
from martwright.functions.numbers import zero_if_null, safe_divide, sum_columns
from martwright.models.dimensions import BUYER, CATEGORY
from martwright.models.graph import Models
from martwright.operators.joins import lookup, reduce_and_lookup, union_all
from martwright.operators.ranking import with_row_numbers
from martwright.reports.star import join_dimension
from martwright.sources.catalog import CUSTOMERS, ORDER_ITEMS, PRODUCTS
from martwright.sources.scratch import materialize

# Smoothing strength: the global prior has the same weight as this many of a buyer's own purchases.
PRIOR_PURCHASES = 10

# Generate candidates in chunks of this size to avoid building one huge array for a large buyer.
_CHUNK_SIZE = 4096

# Performance tuning only; results are unaffected. Buyers with more than _RETAIL_PRODUCTS products count as large.
_RETAIL_PRODUCTS = 256
_BROADCAST_ROWS = 200_000
_CANDIDATES_PER_TASK = 500_000


def recommend_products(models: Models, per_buyer: int = 10) -> DataFrame:
    """Recommend products from the full catalogue to every buyer with at least one order."""
    catalogue = models.dimension(PRODUCTS, "product_id", CATEGORY).filter(
        col("product_id").isNotNull()
    )
    orders = materialize(_get_buyer_orders(models))
    return recommend(
        get_purchased_products(models, orders),
        per_buyer,
        buyers=orders,
        catalogue=catalogue,
    )


def get_purchased_products(
    models: Models, orders: DataFrame | None = None
) -> DataFrame:
    """Return distinct (buyer, `product_id`, category) purchases, excluding unknown buyers and products.

    Pass `orders` to reuse a precomputed mapping from `order_id` to buyer.
    """
    orders = _get_buyer_orders(models) if orders is None else orders
    if "fact_order_items" in models.stored:
        order_lines = models.lookup(models.lines(), orders, "order_id", "inner")
    else:
        versions, deduplicate = models.versions(
            ORDER_ITEMS, *ORDER_ITEMS.keys, "product_id"
        )
        items = reduce_and_lookup(
            versions, deduplicate, orders, "order_id", models.hot("order_id"), "inner"
        )
        order_lines = items.withColumn("product_key", surrogate_key("product_id"))
    purchases = join_dimension(
        order_lines.select(BUYER, "product_key").distinct(),
        models,
        PRODUCTS,
        "product_id",
        CATEGORY,
    )
    return purchases.filter(col("product_id").isNotNull()).drop("product_key")


def _get_buyer_orders(models: Models) -> DataFrame:
    orders = join_dimension(models.purchases(), models, CUSTOMERS, BUYER)
    return orders.filter(col(BUYER).isNotNull()).select("order_id", BUYER)


def recommend(
    purchases: DataFrame,
    per_buyer: int = 10,
    prior: float = PRIOR_PURCHASES,
    buyers: DataFrame | None = None,
    catalogue: DataFrame | None = None,
) -> DataFrame:
    """Return each buyer's top unpurchased products, with a 1-based `rank_no` and the model's `score`.

    Any `buyers` without purchases get the most popular products overall. Unsold products in `catalogue` rank last.
    """
    purchased = materialize(purchases)
    buyers = materialize(_count_purchases(purchased, buyers, [BUYER], "owned"))
    global_ranks, category_ranks = _rank_products(
        _count_purchases(purchased, catalogue, ["product_id", CATEGORY], "buyers"),
        prior,
    )
    known_buyers = buyers.filter(col(BUYER).isNotNull())
    is_small_buyer = col("owned") <= _RETAIL_PRODUCTS
    small_buyers = known_buyers.filter(is_small_buyer)
    large_buyers = _broadcast_if_small(known_buyers.filter(~is_small_buyer))
    candidate_dfs = (
        _score_small_buyer_candidates(
            lookup(purchased, large_buyers, BUYER, "left_anti"),
            small_buyers,
            global_ranks,
            category_ranks,
            per_buyer,
        ),
        _score_large_buyer_candidates(
            lookup(purchased, large_buyers, BUYER, "left_semi"),
            large_buyers,
            global_ranks,
            category_ranks,
            per_buyer,
        ),
    )
    rank = row_number().over(
        Window.partitionBy(BUYER).orderBy(desc("weight"), "product_id")
    )
    top_products = union_all(
        df.withColumn("rank_no", rank).filter(col("rank_no") <= per_buyer)
        for df in candidate_dfs
    )
    score = col("weight") / (col("owned") + prior)
    return top_products.select(
        BUYER, col("rank_no").cast("long"), "product_id", score.alias("score")
    )


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    return broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def _count_purchases(
    purchases: DataFrame, extra_keys_df: DataFrame | None, keys: list[str], name: str
) -> DataFrame:
    """Count purchases per key. Keys found only in `extra_keys_df` get a count of 0."""
    weighted_dfs = [
        (df, weight)
        for df, weight in [(purchases, 1), (extra_keys_df, 0)]
        if df is not None
    ]
    combined = union_all(
        df.select(*keys, lit(weight).alias(name)) for df, weight in weighted_dfs
    )
    return combined.groupBy(*keys).agg(*sum_columns(name))


def _rank_products(popularity: DataFrame, prior: float) -> tuple[DataFrame, DataFrame]:
    """Return global and per-category popularity rankings. Both have the prior `weight`; the latter adds `share`."""
    by_popularity = [desc("buyers"), "product_id"]
    share = zero_if_null(safe_divide("buyers", "group_total"))
    global_ranks = materialize(
        with_row_numbers(popularity, [], by_popularity, "buyers").withColumn(
            "weight", share * prior
        )
    )
    category_ranks = with_row_numbers(
        global_ranks.select(*popularity.columns, "weight"),
        [CATEGORY],
        by_popularity,
        "buyers",
    )
    return global_ranks, materialize(category_ranks.withColumn("share", share))


def _score_small_buyer_candidates(
    purchases: DataFrame,
    buyers: DataFrame,
    global_ranks: DataFrame,
    category_ranks: DataFrame,
    top_k: int,
) -> DataFrame:
    """Score unpurchased candidates for small buyers, within the partition that holds each buyer's purchases."""
    global_candidates = global_ranks.withColumns(
        {CATEGORY: lit(None), "is_overall": lit(True), "share": lit(0.0)}
    )
    top_products = _broadcast_if_small(
        global_candidates.unionByName(
            category_ranks.withColumn("is_overall", lit(False))
        )
        .filter(col("row_no") <= _RETAIL_PRODUCTS + top_k)
        .select("is_overall", CATEGORY, "row_no", "product_id", "weight", "share")
    )

    # Size partitions by candidate count. Spark would size them by purchases, which explode into far more rows.
    max_candidates = (purchases.count() + buyers.count()) * (top_k + 1)
    num_partitions = max(
        max_candidates // _CANDIDATES_PER_TASK,
        purchases.sparkSession.sparkContext.defaultParallelism,
    )
    # Wrap values in structs so that nulls are collected and compared like any other value.
    product = struct("product_id")
    categories = col("categories")
    purchase_structs = purchases.select(
        BUYER, product.alias("product"), struct(CATEGORY).alias("category")
    )
    histories = (
        buyers.repartition(num_partitions, BUYER)
        .join(purchase_structs.repartition(num_partitions, BUYER), BUYER, "left")
        .groupBy(BUYER, "owned")
        .agg(
            collect_list("product").alias("products"),
            collect_list("category").alias("categories"),
        )
    )

    def build_scope(is_overall: bool, category: Column, count: Column) -> Column:
        return struct(
            lit(is_overall).alias("is_overall"),
            category.alias(CATEGORY),
            count.alias("in_scope"),
        )

    def build_category_scope(category: Column) -> Column:
        return build_scope(
            False,
            category[CATEGORY],
            size(categories) - size(array_remove(categories, category)),
        )

    global_scope = build_scope(True, lit(None), col("owned"))
    scopes = concat(
        transform(array_distinct(categories), build_category_scope), array(global_scope)
    )
    candidate_ranks = histories.select(BUYER, "owned", "products", inline(scopes))
    candidate_ranks = candidate_ranks.withColumn(
        "row_no", explode(sequence(lit(1), col("in_scope") + top_k))
    )
    return (
        lookup(
            candidate_ranks,
            top_products,
            ["is_overall", CATEGORY, "row_no"],
            "inner",
            match_nulls=True,
        )
        .filter(~array_contains("products", product))
        .groupBy(BUYER, "owned", "product_id")
        .agg(F.max(col("weight") + col("in_scope") * col("share")).alias("weight"))
    )


def _score_large_buyer_candidates(
    purchases: DataFrame,
    buyers: DataFrame,
    global_ranks: DataFrame,
    category_ranks: DataFrame,
    top_k: int,
) -> DataFrame:
    """Score unpurchased candidates across all partitions, supporting buyers with any number of products."""
    exclusions = purchases.select(BUYER, "product_id", lit(True).alias("is_owned"))
    candidates = (
        _generate_candidates(purchases, buyers, global_ranks, category_ranks, top_k)
        .unionByName(exclusions, allowMissingColumns=True)
        .groupBy(BUYER, "product_id")
        .agg(F.max("weight").alias("weight"), F.max("is_owned").alias("is_owned"))
        .filter(col("is_owned").isNull())
    )
    return lookup(candidates.drop("is_owned"), buyers, BUYER, "inner")


def _generate_candidates(
    purchases: DataFrame,
    buyers: DataFrame,
    global_ranks: DataFrame,
    category_ranks: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return a superset of each buyer's top products, with the score's numerator as `weight`.

    A product can appear twice for a buyer, in which case the caller should keep the higher weight. The global
    candidates alone can fill the top k, so their minimum weight is a lower bound for pruning category candidates.
    """
    min_weights = global_ranks.select(
        (col("row_no") - top_k).alias("owned"), col("weight").alias("floor")
    )
    category_counts = purchases.groupBy(BUYER, CATEGORY).agg(
        F.count("*").alias("owned")
    )
    category_counts = lookup(
        category_counts, lookup(buyers, min_weights, "owned").drop("owned"), BUYER
    )
    category_candidates = _select_top_products(
        category_counts, category_ranks, [CATEGORY], top_k
    ).withColumn("weight", col("weight") + col("owned") * col("share"))
    candidate_dfs = _select_top_products(
        buyers, global_ranks, [], top_k
    ), category_candidates.filter(col("weight") >= zero_if_null("floor"))
    return union_all(df.select(BUYER, "product_id", "weight") for df in candidate_dfs)


def _select_top_products(
    counts: DataFrame, ranking: DataFrame, scope: Sequence[str], top_k: int
) -> DataFrame:
    """Select the top `owned + top_k` products per buyer and scope, so `top_k` remain after excluding purchases."""
    max_rank = col("owned") + top_k
    chunks = counts.withColumn(
        "start", explode(sequence(lit(1), max_rank, lit(_CHUNK_SIZE)))
    )
    candidate_ranks = chunks.withColumn(
        "row_no",
        explode(sequence("start", least(col("start") + _CHUNK_SIZE - 1, max_rank))),
    )
    return lookup(
        candidate_ranks, ranking, [*scope, "row_no"], "inner", match_nulls=True
    )
