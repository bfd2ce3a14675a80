"""A log-structured keyed table whose append cost scales with the micro-batch size rather than the table size.

Lateness is unbounded, so keys can never be evicted, and one order may have more items than fit in a task. Streaming
state is therefore stored in Parquet. A micro-batch appends one entry without updating existing data. Entries are
periodically compacted into fewer, larger ones, which drops superseded versions and rewrites each row once per level.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from martwright.operators.sieve import BloomFilter
from martwright.sources.table import Table, partition_of

# The number of entries merged into one at each compaction level.
FAN_IN = 8
# Rows are clustered into this many buckets by key hash, so that key lookups benefit from Parquet data skipping.
BUCKETS = 1024

_LAST_ENTRY = "last_entry"


class Journal:
    """A log-structured table at `path`. `fold` merges rows with the same `keys` and must preserve the schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
    ):
        self.table = Table(spark, path, "entry")
        self._keys, self._fold = keys, fold
        self._bucket = pmod(F.hash(*keys), lit(BUCKETS))

    def append(
        self, rows: DataFrame, properties: dict, is_folded: bool = False
    ) -> None:
        """Append `rows` and commit them atomically with `properties`. Every `FAN_IN`th entry triggers a compaction.

        Set `is_folded` to skip a shuffle when `rows` are already merged, so that `fold` would be a no-op.
        """
        entry_id, compaction_span = self.table.properties().get(_LAST_ENTRY, 0) + 1, 1
        while entry_id % (compaction_span * FAN_IN) == 0:
            compaction_span *= FAN_IN
        entries_to_compact = [
            entry for entry in self._entries() if entry > entry_id - compaction_span
        ]
        if entries_to_compact:
            rows = rows.unionByName(self._rows(entries_to_compact))
            is_folded = False
        merged_df = rows if is_folded else self._fold(rows)
        entry_df = merged_df.withColumns(
            {"bucket": self._bucket, "entry": lit(entry_id)}
        ).hint("rebalance", "bucket")
        sorted_df = entry_df.sortWithinPartitions("entry", "bucket")
        properties = properties | {_LAST_ENTRY: entry_id}
        self.table.replace_partitions(
            sorted_df, entries_to_compact, properties, is_clustered=True
        )

    def read(self) -> DataFrame:
        """Read the table, merging its entries by key.

        A Bloom filter limits the shuffle of the oldest and largest entry to keys that may appear in later entries.
        """
        entries = self._entries()
        base_df = self._rows(entries[:1])
        updates_df = self._rows(entries[1:])
        if len(entries) < 2:
            return base_df
        key_filter = BloomFilter(self._keys, updates_df)
        return key_filter.failing(base_df).unionByName(
            self._fold(key_filter.passing(base_df).unionByName(updates_df))
        )

    def earlier(self, rows: DataFrame) -> DataFrame:
        """Look up all stored rows for the keys in `rows`, without merging them.

        Bloom filter false positives may add a few other keys, each with all of its rows.
        """
        buckets = [
            bucket for (bucket,) in rows.select(self._bucket).distinct().collect()
        ]
        candidates_df = self.table.read().filter(col("bucket").isin(buckets))
        return BloomFilter(self._keys, rows).passing(
            candidates_df.drop("bucket", "entry")
        )

    def _entries(self) -> list[int]:
        return sorted({int(partition_of(folder)) for folder in self.table.folders()})

    def _rows(self, entries: Sequence[int]) -> DataFrame:
        return self.table.read(entries).drop("bucket", "entry")
