"""Skew-tolerant joins and unions of multiple DataFrames."""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martwright.functions.keys import packed, unpacked

# Approximate row threshold for a hot key, and a cap on salted keys. A key beyond the cap has at most 0.4% of all rows.
HOT_ROWS, MOST_HOT_KEYS = 20_000, 256
_SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df`, which may be skewed on any key, to `lookup_df`, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs come directly
    from the join's own shuffles and no later step relies on the join's partitioning. Aggregating by the join key just
    before or after the join silently disables this optimisation. Joining on an expression equivalent to the key
    avoids both cases. A small lookup table is still broadcast once Spark knows its size.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_pairs = [
        (_same_value(left), _same_value(right)) for left, right in key_aliases.items()
    ]
    condition = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def hot_keys(df: DataFrame, key: str) -> list:
    """Estimate a column's hot keys, including null, from a sample. They affect join performance, never results."""
    counts_df = (
        df.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_rows"))
    )
    top = (
        counts_df.filter(col("_rows") >= HOT_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("_rows"))
        .take(MOST_HOT_KEYS)
    )
    return [row[key] for row in top]


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_values: Collection,
    how: str = "left",
) -> DataFrame:
    """Run `lookup`, salting the keys in `hot_values` to spread their rows across all tasks regardless of AQE settings.

    Lookup rows for those keys are replicated once per salt. The salt is a hash of the row's values, so a retried task
    sends each row to the same partition. Identical rows share a salt and should be aggregated to counts before joining.
    """
    if not hot_values:
        return lookup(df, lookup_df, key, how)
    n_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_hot = null_safe_isin(key, hot_values)
    salted_df = df.withColumn(
        "_salt",
        when(is_hot, pmod(xxhash64("*"), lit(n_salts)).cast("int")).otherwise(0),
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return lookup(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


def reduce_and_lookup(
    df: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    lookup_df: DataFrame,
    key: str,
    hot_values: Collection,
    how: str = "left",
) -> DataFrame:
    """Return the `salted_lookup` of `reduce_fn(df)`. `reduce_fn` must not combine rows with different join keys.

    Both steps share one shuffle on the key. Only rows with keys in `hot_values` are reduced first and then reshuffled.
    """
    is_hot = null_safe_isin(key, hot_values)
    unsalted_df = reduce_fn(repartition_by_key(df.filter(~is_hot), key)).join(
        lookup_df, key, how
    )
    if not hot_values:
        return unsalted_df
    return unsalted_df.unionByName(
        salted_lookup(
            reduce_fn(df.filter(is_hot)), lookup_df.filter(is_hot), key, hot_values, how
        )
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, packing other ID and key columns for the shuffle. Exclude hot keys first to avoid skew."""
    id_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name != key and name.endswith(("_id", "_key"))
    ]
    shuffled_df = df.withColumns({name: packed(name) for name in id_cols}).repartition(
        key
    )
    return shuffled_df.withColumns({name: unpacked(name) for name in id_cols})


def null_safe_isin(column: str, values: Collection) -> Column:
    """Test whether a column's value is in `values`, which may include null. The result is never null."""
    is_in_values = col(column).isin([value for value in values if value is not None])
    return when(col(column).isNull(), None in values).otherwise(is_in_values)


def _same_value(column: str) -> Column:
    return greatest(column, column)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
