"""Product reports: sales rankings, price distributions and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    percentile_approx,
    row_number,
    struct,
    when,
)

from martwright.functions.numbers import safe_divide
from martwright.models.aggregates import aggregate_line_totals
from martwright.models.dimensions import CATEGORY
from martwright.models.graph import Models
from martwright.operators.baskets import Baskets
from martwright.operators.joins import lookup
from martwright.operators.ranking import with_row_numbers
from martwright.reports.star import join_dimension
from martwright.sources.catalog import ORDER_ITEMS, PRODUCTS

# Cumulative sales percentage thresholds for classes A and B; the remaining products are class C.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

PRICE_QUANTILES = {
    "p25_price": 0.25,
    "p50_price": 0.5,
    "p75_price": 0.75,
    "p99_price": 0.99,
}


def best_sellers(models: Models, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by GMV in each category. Spark applies the limit per task before the shuffle."""
    totals_df = (
        models.sold_lines()
        .groupBy("product_key")
        .agg(
            count_distinct("order_id").alias("orders_cnt"),
            count("*").alias("items_cnt"),
            F.sum("item_gmv").alias("gmv_sum"),
        )
        .filter(col("gmv_sum").isNotNull())
    )
    rank_window = Window.partitionBy(CATEGORY).orderBy(desc("gmv_sum"), "product_key")
    return (
        join_dimension(totals_df, models, PRODUCTS, "product_id", CATEGORY)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(
            CATEGORY,
            col("rank_no").cast("long"),
            "product_key",
            "product_id",
            *totals_df.columns[1:],
        )
    )


def abc_classes(models: Models) -> DataFrame:
    """Rank products with positive GMV and assign ABC classes by the cumulative GMV share of higher-ranked products."""
    totals_df = (
        aggregate_line_totals(models.sold_lines(), "product_key")
        .select("product_key", "gmv_sum")
        .filter("gmv_sum > 0")
    )
    ranked_df = with_row_numbers(
        totals_df, [], [desc("gmv_sum"), "product_key"], accumulate="gmv_sum"
    )
    preceding_gmv_x100 = (col("running_total") - col("gmv_sum")) * 100
    total_gmv = col("group_total")
    abc_class = (
        when(preceding_gmv_x100 < total_gmv * CLASS_A_PERCENT, "A")
        .when(preceding_gmv_x100 < total_gmv * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_key",
        "gmv_sum",
        col("row_no").alias("rank_no"),
        safe_divide("running_total", total_gmv).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_quantiles(models: Models, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate price quantiles per category. Each is an observed price within `rank_error` of its rank."""
    price = col("item_price")
    prices_df = (
        models.sold_lines()
        .filter(price.isNotNull())
        .select("product_key", price.cast("double"))
    )
    approx_quantiles = percentile_approx(
        "item_price", list(PRICE_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        join_dimension(prices_df, models, PRODUCTS, CATEGORY)
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("items_cnt"),
            F.min("item_price").alias("min_price"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
            F.max("item_price").alias("max_price"),
        )
    )


def frequently_bought_together(models: Models) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with their confidence and lift."""
    baskets = _build_order_baskets(models)
    pairs_df = baskets.repeated_pairs()
    for join_key in ("item", "mate"):
        products_df = baskets.items.select("item", struct("name", "baskets_cnt")).toDF(
            join_key, f"{join_key}_product"
        )
        pairs_df = lookup(pairs_df, products_df, join_key, "inner")
    product_a = least("item_product", "mate_product")
    product_b = greatest("item_product", "mate_product")
    confidence = col("together_cnt") / product_a["baskets_cnt"]
    return pairs_df.select(
        product_a["name"].alias("product_a"),
        product_b["name"].alias("product_b"),
        col("together_cnt").alias("pair_orders"),
        product_a["baskets_cnt"].alias("orders_a"),
        product_b["baskets_cnt"].alias("orders_b"),
        confidence.alias("confidence_a_to_b"),
        (confidence * baskets.total.scalar() / product_b["baskets_cnt"]).alias("lift"),
    )


def product_pagerank(
    models: Models, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on the product co-purchase graph to identify anchor products."""
    baskets = _build_order_baskets(models)
    scores_df = baskets.with_neighbour_counts().join(
        baskets.page_rank(iterations, damping), "item"
    )
    return scores_df.select(
        col("name").alias("product_id"), "neighbours_cnt", "weight_sum", "score"
    )


def _build_order_baskets(models: Models) -> Baskets:
    return Baskets.of(
        models.current(ORDER_ITEMS, "order_id", "product_id"), "order_id", "product_id"
    )
