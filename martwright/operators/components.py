"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, the edge count never grows, and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize


def find_connected_components(
    links_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (`node`, `root`) for each linked non-root node, where `root` is the smallest node in its component."""
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    edges_df = materialize(
        links_df.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup(
        edges_df, _get_min_neighbours(edges_df).withColumnRenamed("high", "low"), "low"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = lookup(edges_df, _get_min_neighbours(edges_df), "high", "inner")
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("has_lesser"), count("*").alias("degree")
    )
    return degrees_df.filter((col("has_lesser") == 1) & (col("degree") > 1)).isEmpty()
