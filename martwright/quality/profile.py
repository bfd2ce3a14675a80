"""Single-pass profiling of the raw layer, shuffling fixed-size sketches instead of column values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from martwright.functions.numbers import zero_if_null
from martwright.functions.sketches import distinct_estimate, distinct_sketch
from martwright.operators.joins import union_all
from martwright.sources.catalog import SOURCES, Source
from martwright.sources.raw import RawLayer

# Merge sketches in two stages so that no single task has to read every partition's sketch.
_MERGE_GROUPS = 256

# A frequent-items sketch with this many counters has a maximum error of 0.03% of the row count.
_TRACKED_KEYS = 10_000


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def profile_columns(raw: RawLayer) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for every source column."""

    def profile_source(source: Source) -> DataFrame:
        partial_aggs = (
            raw.read(source)
            .groupBy(_merge_group())
            .agg(
                count("*").alias("rows"),
                *(count(name).alias(f"{name}_filled") for name in source.columns),
                *(
                    distinct_sketch(name).alias(f"{name}_sketch")
                    for name in source.columns
                ),
            )
        )
        column_stats = [
            struct(
                lit(source.table_name).alias("table_name"),
                lit(name).alias("column_name"),
                zero_if_null(F.sum("rows")).alias("row_cnt"),
                zero_if_null(F.sum("rows") - F.sum(f"{name}_filled")).alias("null_cnt"),
                distinct_estimate(f"{name}_sketch").alias("distinct_estimate"),
            )
            for name in source.columns
        ]
        return partial_aggs.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )

    return union_all(map(profile_source, SOURCES))


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find hot keys that can skew joins: values estimated to make up at least `min_share` of a column's non-null rows."""
    top_k = math.ceil(2 / min_share)

    def estimate_top_keys(column: str) -> DataFrame:
        keys = df.select(col(column).alias("key")).dropna()
        partial_aggs = keys.groupBy(_merge_group()).agg(
            expr(f"approx_top_k_accumulate(key, {_TRACKED_KEYS})").alias("sketch"),
            count("*").alias("rows"),
        )
        merged = partial_aggs.groupBy(lit(column).alias("column_name")).agg(
            expr(f"approx_top_k_combine(sketch, {_TRACKED_KEYS})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        top_keys = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
            "key_id", "rows_estimate"
        )
        return merged.select("column_name", top_keys, "total_rows")

    return union_all(map(estimate_top_keys, columns)).filter(
        col("rows_estimate") >= min_share * col("total_rows")
    )
