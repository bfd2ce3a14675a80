"""Row numbers, running totals and exact percentiles for groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows into
similarly sized partitions (`_slice`). A group can span partitions, using offsets computed from per-partition summaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    accumulate: str | None = None,
) -> DataFrame:
    """Add a 1-based `row_no` and the count `group_rows` per group. If `group_by` is empty, all rows form one group.

    With `accumulate`, also add that column's `running_total`, including the current row, and its `group_total`.
    `order_by` should end with a tiebreaker, because rows with equal sort keys cannot be split across partitions.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    # Range boundaries are sampled and could change on recomputation, so materialize the partitions once.
    sliced_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    amount = col(accumulate) if accumulate else lit(0)
    joined_df = lookup(
        sliced_df,
        _compute_slice_offsets(sliced_df, group_by, amount),
        [*group_by, "_slice"],
        "inner",
        match_nulls=True,
    )

    new_cols = [(col("_position") + col("_row_offset")).alias("row_no"), "group_rows"]
    if accumulate:
        window = (
            Window.partitionBy(*group_by, "_slice")
            .orderBy("_position")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_cols += [
            (col("_amount_before") + F.sum(amount).over(window)).alias("running_total"),
            "group_total",
        ]
    return joined_df.select(*df.columns, *new_cols)


def _compute_slice_offsets(
    sliced_df: DataFrame, group_by: Sequence[str], amount: Column
) -> DataFrame:
    summary_df = sliced_df.groupBy(*group_by, "_slice").agg(
        count("*").alias("_rows"),
        F.sum(amount).alias("_amount"),
        F.min("_position").alias("_first"),
    )
    running_window = Window.partitionBy(*group_by).orderBy("_slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = summary_df.select(
        *group_by,
        "_slice",
        (F.sum("_rows").over(running_window) - col("_rows") - col("_first") + 1).alias(
            "_row_offset"
        ),
        (F.sum("_amount").over(running_window) - col("_amount")).alias(
            "_amount_before"
        ),
        F.sum("_rows").over(group_window).alias("group_rows"),
        F.sum("_amount").over(group_window).alias("group_total"),
    )
    return materialize(offsets_df)


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    tiebreaker: Column,
) -> DataFrame:
    """Compute linearly interpolated percentiles of each group's non-null values, with one column per named fraction.

    `tiebreaker` distinguishes rows with equal values, so that a very common value is also spread across partitions.
    """
    values_df = df.filter(col(value_col).isNotNull()).select(
        *group_by, value_col, tiebreaker.alias("_tiebreak")
    )
    index = col("row_no") - 1
    positions = {
        name: (col("group_rows") - 1) * fraction for name, fraction in fractions.items()
    }

    def interpolate(position: Column) -> Column:
        lower = F.max(when(index == floor(position), col(value_col)))
        upper = F.max(when(index == ceil(position), col(value_col)))
        return lower + (upper - lower) * (position - floor(position))

    is_interpolation_bound = (
        array_min(array(*(F.abs(index - position) for position in positions.values())))
        < 1
    )
    return (
        with_row_numbers(values_df, group_by, [value_col, "_tiebreak"])
        .filter(is_interpolation_bound)
        .groupBy(*group_by, "group_rows")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
        .drop("group_rows")
    )
