"""Validation and parsing of CSV records (`batch_date`, `file_name`, `record_text`) from files or a stream."""

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    size,
    when,
)

from martwright.functions.csv_text import (
    parse_field,
    is_type_mismatch,
    plain_record_pattern,
    split_fields,
)
from martwright.functions.planning import evaluate_once
from martwright.functions.times import as_utc
from martwright.sources.catalog import SOURCES, TEXT, Source


def declared_columns() -> Column:
    """Return the `name` and `type` of each column declared for a row's `file_name`, or null for an unknown file."""
    schemas = {
        source.file_name: [
            {"name": name, "type": dtype.simpleString()}
            for name, dtype in source.columns.items()
        ]
        for source in SOURCES
    }
    schema_map = from_json(
        lit(json.dumps(schemas)),
        "map<string, array<struct<name: string, type: string>>>",
    )
    return schema_map[col("file_name")]


def with_fields(records_df: DataFrame) -> DataFrame:
    """Split `record_text` into a `fields` array column."""
    return records_df.withColumn(
        "fields", evaluate_once(split_fields(col("record_text")))
    )


def is_valid_by_regex() -> Column:
    """Return whether a regex match proves a record valid. Only non-matching records need parsing and validation."""
    is_valid = lit(False)
    for source in SOURCES:
        matches = col("record_text").rlike(
            plain_record_pattern(source.columns.values())
        )
        is_valid = when(col("file_name") == source.file_name, matches).otherwise(
            is_valid
        )
    return coalesce(is_valid, lit(False))


def validate_records(records_df: DataFrame) -> DataFrame:
    """Filter to records from the nine source files and validate each against its source's schema, by position.

    Adds `fields`, `field_cnt`, `reason` (null if valid) and `bad_column` (the first column with a type mismatch).
    """
    columns = declared_columns()
    field_cnt = col("field_cnt")
    expected_cnt = size(columns)
    # A higher-order function keeps the generated code small. Unrolled per source, it is too big for the JVM to compile.
    mismatches = F.filter(
        columns,
        lambda column, index: _is_type_mismatch(get("fields", index), column["type"]),
    )
    reason = (
        when(field_cnt < expected_cnt, "too_few_fields")
        .when(field_cnt > expected_cnt, "too_many_fields")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    return (
        with_fields(
            records_df.filter(
                col("file_name").isin([source.file_name for source in SOURCES])
            )
        )
        .withColumn("field_cnt", size("fields").cast("long"))
        .withColumn(
            "bad_column", when(field_cnt == expected_cnt, get(mismatches, 0)["name"])
        )
        .withColumn("reason", reason)
    )


def _is_type_mismatch(field: Column, type_name: Column) -> Column:
    is_mismatch = when(type_name == TEXT.simpleString(), False)
    for data_type in dict.fromkeys(
        dtype
        for source in SOURCES
        for dtype in source.columns.values()
        if dtype != TEXT
    ):
        is_mismatch = is_mismatch.when(
            type_name == data_type.simpleString(), is_type_mismatch(field, data_type)
        )
    return is_mismatch


def to_raw_rows(
    valid_df: DataFrame,
    source: Source,
    landing_dir: str,
    loaded_at: datetime,
    delivered_name: str | None = None,
) -> DataFrame:
    """Filter valid records to one source and convert their `fields` to typed raw table rows with lineage columns.

    `delivered_name` is the actual name of the source's files, if it differs from the default.
    """
    file_name = lit(delivered_name or source.file_name)
    typed_columns = [
        parse_field(get("fields", index), data_type).alias(name)
        for index, (name, data_type) in enumerate(source.columns.items())
    ]
    batch_folder = concat(
        lit(f"{landing_dir.rstrip('/')}/dt="), col("batch_date").cast(TEXT)
    )
    return valid_df.filter(col("file_name") == source.file_name).select(
        *typed_columns,
        col("batch_date").alias("load_date"),
        lit(as_utc(loaded_at)).alias("ingestion_ts"),
        file_name.alias("source_file"),
        concat_ws("/", batch_folder, file_name).alias("source_uri"),
    )
