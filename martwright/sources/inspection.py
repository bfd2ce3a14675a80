"""Header drift detection and column type inference for landed files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    lower,
    posexplode,
    size,
    split,
    when,
)

from martwright.functions.csv_text import unquote_field, split_fields
from martwright.functions.numbers import zero_if_null
from martwright.functions.times import parse_plain_timestamp
from martwright.sources.records import declared_columns


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Return one row per source file and column position where `header_line` differs from the declared schema.

    Columns are loaded by position, so a moved or dropped column would silently populate the wrong field.
    """
    column_pairs = headers.withColumns(
        {
            "declared": declared_columns()["name"],
            "written": coalesce(split("header_line", ","), array()),
        }
    ).select(
        "*", posexplode(arrays_zip("declared", "written")).alias("position", "names")
    )
    expected = col("names.declared")
    actual = col("names.written")
    drift_type = (
        when(expected.isNull(), "added")
        .when(actual.isNull(), "dropped")
        .when(lower(expected) == lower(actual), "case")
        .when(array_contains("declared", actual), "moved")
        .otherwise("renamed")
    )
    return column_pairs.filter(~expected.eqNullSafe(actual)).select(
        "batch_date",
        "file_name",
        (col("position") + 1).cast("long").alias("column_no"),
        expected.alias("expected_name"),
        actual.alias("found_name"),
        drift_type.alias("drift"),
    )


def infer_column_types(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Infer each file's column types from the `fields` of all its records, without sampling.

    Records whose field count differs from the header's are ignored. `loses_zeros` flags numeric-looking columns
    with leading zeros, such as zip prefixes, which must be declared as strings.
    """
    join_keys = ["batch_date", "file_name", "field_cnt", "position"]
    header_fields = _explode_fields(
        headers.withColumn("fields", split_fields(col("header_line")))
    )
    values = (
        _explode_fields(records)
        .filter(col("field") != "")
        .withColumn("kind", _narrowest_type(col("field")))
    )
    column_stats = values.groupBy(*join_keys).agg(
        count("*").alias("value_cnt"),
        bit_or("kind").alias("kinds"),
        bool_or(col("field").startswith("0") & col("field").rlike(r"\A0\d")).alias(
            "has_leading_zero"
        ),
    )
    type_mask = col("kinds")
    inferred_type = (
        when(type_mask == _BOOLEAN, "boolean")
        .when(type_mask == _BIGINT, "bigint")
        .when(type_mask.isin(_DOUBLE, _DOUBLE | _BIGINT), "double")
        .when(type_mask == _TIMESTAMP, "timestamp")
        .otherwise("string")
    )
    return header_fields.join(column_stats, join_keys, "left").select(
        "batch_date",
        "file_name",
        (col("position") + 1).cast("long").alias("column_no"),
        unquote_field(col("field")).alias("column_name"),
        inferred_type.alias("inferred_type"),
        zero_if_null("value_cnt").alias("value_cnt"),
        (inferred_type.isin("bigint", "double") & col("has_leading_zero")).alias(
            "loses_zeros"
        ),
    )


# One bit flag per type, so the types observed in a column can be aggregated with a bitwise OR.
_BOOLEAN = 1
_BIGINT = 2
_DOUBLE = 4
_TIMESTAMP = 8
_STRING = 16


def _narrowest_type(field: Column) -> Column:
    return (
        when(field.isin("true", "false"), _BOOLEAN)
        .when(
            field.rlike(r"\A-?\d{1,18}(?:\.\d+)?\z"),
            when(field.contains("."), _DOUBLE).otherwise(_BIGINT),
        )
        .when(parse_plain_timestamp(field).isNotNull(), _TIMESTAMP)
        .otherwise(_STRING)
    )


def _explode_fields(df: DataFrame) -> DataFrame:
    with_field_count = df.select(
        "batch_date", "file_name", "fields", size("fields").alias("field_cnt")
    )
    return with_field_count.select(
        "batch_date",
        "file_name",
        "field_cnt",
        posexplode("fields").alias("position", "field"),
    )
