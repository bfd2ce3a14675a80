"""A Bloom filter for selecting rows by key from a large table without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from martwright.operators.joins import lookup, union_all

# The filter has at most 2^21 words, which caps the broadcast at 2 million pairs of longs regardless of data size.
ADDRESS_BITS = 21


class BloomFilter:
    """A blocked Bloom filter over a set of keys, stored as a DataFrame (Putze, Sanders and Singler, 2007).

    There are no false negatives. The false positive rate is about 1% at ten million keys and 100% at a billion, so a
    job that uses the filter degrades gracefully from shuffling almost nothing to a full shuffle, with no hard size
    limit. Rows with the same key always get the same result. Null is a valid key value.
    """

    def __init__(self, keys: Sequence[str], *dfs: DataFrame):
        """Build the filter from the keys in all `dfs`. Filtered rows must have key columns of the same types."""
        self._keys = union_all(df.select(*keys) for df in dfs)
        word_index, bitmask = _word_and_bits(tuple(keys))
        self._words = broadcast(
            self._keys.groupBy(word_index.alias("_word")).agg(
                bit_or(bitmask).alias("_bits")
            )
        )
        self._passes = (word_index == col("_word")) & (
            bitwise_not("_bits").bitwiseAND(bitmask) == 0
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set, including false positives."""
        return rows.join(self._words, self._passes, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the complement of `passing`: rows whose key is definitely not in the set."""
        return rows.join(self._words, self._passes, "left_anti")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set. Only rows that pass the filter reach the exact semi join."""
        return lookup(
            self.passing(rows),
            self._keys.distinct(),
            self._keys.columns,
            "left_semi",
            match_nulls=True,
        )


def _word_and_bits(keys: tuple[str, ...]) -> tuple[Column, Column]:
    """Return a word index from the key hash's high bits, and a bitmask from its three lowest 6-bit groups."""
    key_hash = xxhash64(*keys)
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return shiftrightunsigned(key_hash, 64 - ADDRESS_BITS), first.bitwiseOR(
        second
    ).bitwiseOR(third)
