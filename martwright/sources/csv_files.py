"""Parallel CSV record reader that supports line breaks in quoted fields.

Spark's `multiLine` mode reads each file in a single task, and a batch has only one file per source. This module reads
files as splittable text instead. A line with an odd number of quotes toggles the quote state (inside or outside a
quoted field), so counting these toggles per split determines each split's initial state. Splits that start outside
quotes and contain no toggles have one record per line and are not shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    every,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from martwright.functions.csv_text import has_odd_quotes, is_well_formed, split_fields
from martwright.operators.joins import lookup, union_all
from martwright.sources.scratch import materialize

HEADER = "header"
RECORD = "record"
UNCLOSED = "unclosed_quote"
STRAY = "stray_quote"


@contextmanager
def csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    labels: Mapping[str, Column],
    field_count: Column,
) -> Iterator[DataFrame]:
    """Read CSV files into a DataFrame of `record_text` and `role`, which must be consumed inside the `with` block.

    Each path is a file or a directory of part files that each have a header. `role` is HEADER for a file's first line,
    RECORD for a data record, UNCLOSED for lines following an unclosed quote, or STRAY for lines between two quotes that
    cannot enclose a field in a record with `field_count` fields. Records use the header's line ending (LF or CRLF) and
    have no length limit. `labels` defines extra columns derived from `path`; `field_count` is derived from those.
    """
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("text"),
        has_odd_quotes(col("value")).alias("is_toggle"),
    )
    # Persist to keep splits and line numbers stable across passes. Lost blocks are recomputed deterministically.
    lines = lines.withColumns(labels).persist()
    try:
        split_stats = materialize(_summarise_splits(lines))
        lines_with_stats = lines.join(split_stats, ["path", "offset"])
        is_header = col("line_no") == col("header_line")
        is_fast_path = is_header | (
            (col("split_toggles") == 0) & (col("toggles_before") % 2 == 0)
        )
        columns = [*labels, _strip_line_ending().alias("record_text"), "role"]
        records = (
            lines_with_stats.filter(is_fast_path)
            .withColumn("role", when(is_header, HEADER).otherwise(RECORD))
            .select(columns)
        )
        if not split_stats.filter(col("split_toggles") > 0).isEmpty():
            assembled_dfs = _assemble_records(
                lines_with_stats.filter(~is_fast_path), list(labels), field_count
            )
            records = records.unionByName(
                materialize(union_all(df.select(columns) for df in assembled_dfs))
            )
        yield records
    finally:
        lines.unpersist()


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Return each split's first line number and its toggle counts (within, before and file-wide), excluding headers."""
    is_header_toggle = (col("offset") == 0) & min_by("is_toggle", "line_no")
    split_stats = lines.groupBy("path", "offset").agg(
        F.min("line_no").alias("first_line"),
        (count_if("is_toggle") - is_header_toggle.cast("int")).alias("split_toggles"),
        min_by(col("text").endswith("\r"), "line_no").alias("is_crlf"),
    )
    file_window = Window.partitionBy("path")
    toggles_before = F.sum("split_toggles").over(file_window.orderBy("offset")) - col(
        "split_toggles"
    )
    return split_stats.withColumn("toggles_before", toggles_before).withColumns(
        {
            "file_toggles": F.sum("split_toggles").over(file_window),
            "header_line": min_by("first_line", "offset").over(file_window),
            "is_crlf": min_by("is_crlf", "offset").over(file_window),
        }
    )


def _assemble_records(
    lines: DataFrame, labels: list[str], field_count: Column
) -> list[DataFrame]:
    """Return standalone lines, reassembled multi-line records and stray-quote lines as separate DataFrames."""
    running_window = (
        Window.partitionBy("first_line")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_toggle_count = lines.withColumn(
        "toggles", col("toggles_before") + count_if("is_toggle").over(running_window)
    )
    ends_in_quotes = col("toggles") % 2 == 1
    is_unclosed = ends_in_quotes & (col("toggles") == col("file_toggles"))
    is_fragment = (ends_in_quotes | col("is_toggle")) & ~is_unclosed
    single_lines = with_toggle_count.filter(~is_fragment).withColumn(
        "role", when(is_unclosed, UNCLOSED).otherwise(RECORD)
    )

    # Toggles 1 and 2 delimit a file's first multi-line record, 3 and 4 its second, and so on.
    fragments = with_toggle_count.filter(is_fragment).withColumn(
        "stretch", struct("header_line", ceil(col("toggles") / 2))
    )
    classified_fragments = lookup(
        fragments,
        _find_stray_quote_spans(fragments, ends_in_quotes, field_count),
        "stretch",
    )
    multiline_records = (
        classified_fragments.filter(col("role").isNull())
        .groupBy(*labels, "is_crlf", "stretch")
        .agg(
            sort_array(collect_list(struct("offset", "line_no", "text"))).alias(
                "fragments"
            )
        )
        .withColumns({"text": array_join("fragments.text", "\n"), "role": lit(RECORD)})
    )
    return [
        single_lines,
        multiline_records,
        classified_fragments.filter(col("role") == STRAY),
    ]


def _find_stray_quote_spans(
    fragments: DataFrame, ends_in_quotes: Column, field_count: Column
) -> DataFrame:
    """Return the multi-line spans that cannot form a valid record.

    Only lines containing quotes are needed for this check, which avoids collecting each span into a single row.
    """
    starts_in_quotes = ends_in_quotes != col("is_toggle")
    opening_quote = when(starts_in_quotes, '"').otherwise("")
    closing_quote = when(ends_in_quotes, '\n"').otherwise("")
    balanced_line = concat(opening_quote, _strip_line_ending(), closing_quote)
    actual_field_count = F.sum(size(split_fields(balanced_line)) - 1) + 1
    is_record = every(is_well_formed(balanced_line)) & (
        actual_field_count == F.max(field_count)
    )
    spans = (
        fragments.filter(col("text").contains('"'))
        .groupBy("stretch")
        .agg(is_record.alias("is_record"))
    )
    return spans.filter(~col("is_record")).select("stretch", lit(STRAY).alias("role"))


def _strip_line_ending() -> Column:
    return when(col("is_crlf"), regexp_replace("text", r"\r\z", "")).otherwise(
        col("text")
    )
