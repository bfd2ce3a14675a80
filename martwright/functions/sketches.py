"""Mergeable approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch, True))
