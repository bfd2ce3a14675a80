"""Partition documents into byte-balanced shards using a k-d tree over their metadata. No Python runs on the executors.

Each node is split at the byte-weighted median of its widest dimension, so a shard covers a narrow range of every
dimension and readers filtering by language or source can skip most shards. All nodes at a level are split together,
without the text column. Medians are exact and use running totals over range partitions, never a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from martwright.operators.joins import lookup
from martwright.operators.ranking import with_row_numbers
from martwright.sources.scratch import materialize

# Duplicate texts are co-located if their total size is at most this fraction of a shard or the largest document's size.
_MAX_UNSPLIT_GROUP_FRACTION = 0.01
_POINT_KEY_COLUMNS = ["text_hash", "piece"]


def assign_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = ("lang", "source"),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, `size`, `shard` and `slot` for each row of `docs` (doc_id, text and the `dimensions`).

    `size` is the text's UTF-8 byte length plus 1, or 1 for null text. The shard count is derived from `target_bytes`
    unless `n_shards` is given. Shard ids are zero-based, as are the consecutive slots within each shard. A node
    covering an odd number of shards is split proportionally rather than in half.

    A dimension's width is the fraction of the corpus range that a node spans, or the fraction of distinct values if it
    is non-numeric. The first of equally wide dimensions is split. Nulls sort first. Ties are broken by text hash and
    then id, so one source may span many shards. Duplicate texts share a shard unless their total size would cause skew.

    Documents are never split, so very long ones make shards uneven, and too few rows leave some empty. Duplicate rows
    each get a slot. Other columns are ignored, and `keep` columns named `size`, `shard` or `slot` are replaced. Empty
    input returns an empty result.
    """
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    metadata = materialize(
        docs.select(
            struct(*keep).alias("kept"),
            "doc_id",
            xxhash64("text").alias("text_hash"),
            (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
            struct(
                *(col(name).alias(axis) for name, axis in zip(dimensions, axes))
            ).alias("place"),
            monotonically_increasing_id().alias("row"),
        )
    )
    total_size, max_size = (
        value or 1 for value in metadata.agg(F.sum("size"), F.max("size")).first()
    )
    n_shards = math.ceil(total_size / target_bytes) if n_shards is None else n_shards
    if n_shards < 1:
        raise ValueError("There must be at least one shard")

    members = materialize(
        _group_into_points(
            metadata, max(max_size, _MAX_UNSPLIT_GROUP_FRACTION * total_size / n_shards)
        )
    )
    points = members.groupBy(*_POINT_KEY_COLUMNS, "place").agg(
        F.sum("size").alias("weight"), F.min("doc_id").alias("doc_id")
    )
    root_columns = lit(0).alias("shard"), lit(n_shards).alias("leaves")
    points = materialize(
        points.select(*_POINT_KEY_COLUMNS, "doc_id", "weight", "place.*", *root_columns)
    )
    extents = [_extent(points, axis) for axis in axes]
    widths = [
        extent / (global_extent or 1)
        for extent, global_extent in zip(extents, points.agg(*extents).first())
    ]
    for _ in range((n_shards - 1).bit_length()):
        points = materialize(_split_nodes(points, axes, widths))

    sharded = lookup(
        members.drop("place"),
        points.select(*_POINT_KEY_COLUMNS, "shard"),
        _POINT_KEY_COLUMNS,
        "inner",
    )
    ranked = with_row_numbers(sharded, ["shard"], ["doc_id", "text_hash", "row"])
    passthrough = (
        col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in ("size", "shard", "slot")
    )
    return ranked.select(
        *passthrough, "size", "shard", (col("row_no") - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _group_into_points(metadata: DataFrame, max_group_bytes: float) -> DataFrame:
    """Map each small group of duplicate texts to one point at its minimum position. Other rows get their own point."""
    groups = metadata.groupBy("text_hash").agg(
        F.sum("size").alias("weight"), F.min("place").alias("group_place")
    )
    is_small_group = col("weight") <= max_group_bytes
    salt = when(is_small_group, -1).otherwise(col("row"))
    position = when(is_small_group, col("group_place"))
    joined = lookup(metadata, groups, "text_hash").withColumns(
        {"piece": salt, "place": coalesce(position, "place")}
    )
    return joined.drop("weight", "group_place")


def _extent(points: DataFrame, axis: str) -> Column:
    """Return an aggregate expression for the spread along `axis`, which is 0 when all points have the same value."""
    if isinstance(points.schema[axis].dataType, NumericType):
        value = col(axis).cast("double")
        finite = when(F.abs(value) < math.inf, value)
        return coalesce(F.max(finite) - F.min(finite), lit(0))
    return approx_count_distinct(xxhash64(axis)) - 1


def _split_nodes(
    points: DataFrame, axes: Sequence[str], widths: Sequence[Column]
) -> DataFrame:
    """Split every node in two. A node is identified by its first `shard`, and `leaves` is its shard count."""
    split_axis = array_position(array(*widths), array_max(array(*widths))) - 1
    joined = lookup(
        points,
        materialize(points.groupBy("shard").agg(split_axis.alias("widest"))),
        "shard",
        "inner",
    )
    sort_keys = [
        when(col("widest") == index, col(axis)) for index, axis in enumerate(axes)
    ]
    ranked = with_row_numbers(
        joined,
        ["shard"],
        [*sort_keys, "text_hash", "doc_id", "piece"],
        accumulate="weight",
    )

    left_leaves = shiftright("leaves", 1)
    midpoint_fraction = (col("running_total") - col("weight") / 2) / col("group_total")
    in_left_child = midpoint_fraction < left_leaves / col("leaves")
    child_columns = {
        "shard": col("shard") + when(in_left_child, 0).otherwise(left_leaves),
        "leaves": when(in_left_child, left_leaves).otherwise(
            col("leaves") - left_leaves
        ),
    }
    return ranked.withColumns(child_columns).select(*points.columns)
