"""Key-based upserts into a stored table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from martwright.operators.joins import lookup, union_all
from martwright.operators.sieve import BloomFilter
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.table import Partition, Table

Combine = Callable[[DataFrame], DataFrame]


def merge_into(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    combine_fn: Combine | None = None,
    properties: dict | None = None,
    withdrawn: DataFrame | None = None,
    within: Sequence[Partition] | None = None,
) -> None:
    """Upsert `updates_df`, which has one row per key, into a table, creating the table if it does not exist.

    An update replaces the existing row for its key, unless `combine_fn` is given to reduce rows to one per key. Without
    `combine_fn`, keys in `withdrawn` that have no update are deleted.

    Only partitions holding the old or new row of an affected key are rewritten, and their unaffected rows are copied
    without a shuffle. These partitions are found by scanning the table's key columns, unless given in `within`.
    """
    if not table.exists():
        table.replace(updates_df, properties)
        return
    with scratch_scope(table.spark):
        updates_df = materialize(updates_df)
        keys_df = union_all(
            df.select(*keys) for df in (updates_df, withdrawn) if df is not None
        )
        if table.partition_by is None:
            table.replace_partitions(
                _merged(table.read(), updates_df, keys_df, combine_fn), None, properties
            )
            return
        bloom = BloomFilter(keys, keys_df)
        if within is None:
            within = collect_partition_values(
                table.partition_by, bloom.matching(table.read()), updates_df
            )
        target_df = table.read(within)
        merged_df = table.clustered(
            _merged(bloom.passing(target_df), updates_df, keys_df, combine_fn)
        )
        table.replace_partitions(
            merged_df.unionByName(bloom.failing(target_df)),
            within,
            properties,
            is_clustered=True,
        )


def collect_partition_values(column: str, *dfs: DataFrame) -> list[Partition]:
    """Collect a partition column's distinct values across `dfs`. These are days or months, so the list is small."""
    return [
        row[0]
        for row in union_all(df.select(column) for df in dfs).distinct().collect()
    ]


def _merged(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys_df: DataFrame,
    combine_fn: Combine | None,
) -> DataFrame:
    if combine_fn is not None:
        return combine_fn(updates_df.unionByName(target_df)).select(*updates_df.columns)
    return updates_df.unionByName(
        lookup(target_df, keys_df, keys_df.columns, "left_anti", match_nulls=True)
    )
