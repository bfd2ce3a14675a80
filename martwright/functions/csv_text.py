"""Parsing and validation for the CSV dialect of the landing files.

Fields are comma-separated. A double-quoted field may contain commas, line breaks and quotes escaped by doubling.
Backslash is not an escape character, whitespace is not trimmed, and an empty field is null whether quoted or not.

`from_csv` is too permissive for a load that must reject malformed files: it parses "129,90" as 12990 and does not
report a record's field count.
"""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from martwright.functions.times import parse_plain_timestamp

# Group 1 is the opening quote, if any, and group 2 the content. Possessive quantifiers prevent a JVM stack overflow
# on long fields.
_FIELD = r'\G("?)((?<=")(?:[^"]++|"")*+|[^,]*+)\1,'
_WELL_FORMED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'

# Dates and times excluding leap days and leap seconds.
_COMMON_DAY = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_COMMON_TIME = rf"[12]\d{{3}}-{_COMMON_DAY} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes. Inner quotes stay escaped until `unquote_field`."""
    extracted_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 2)
    return when(record.contains('"'), extracted_fields).otherwise(split(record, ","))


def is_well_formed(record: Column) -> Column:
    """Check that line breaks occur only in quoted fields and that every field starting with a quote ends with one."""
    return record.rlike(rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z")


def has_odd_quotes(line: Column) -> Column:
    """Check whether a line has an odd number of quotes, meaning it opens or closes a multiline quoted field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def unquote_field(field: Column) -> Column:
    """Unescape the doubled quotes in a field."""
    return replace(field, lit('""'), lit('"'))


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is empty or invalid."""
    match data_type:
        case StringType():
            return when(field != "", unquote_field(field))
        case TimestampType():
            return parse_plain_timestamp(field)
        case LongType():
            is_valid = field.rlike(r"\A-?\d+\z")
        case DecimalType(scale=scale):
            is_valid = field.rlike(rf"\A-?\d+(?:\.\d{{1,{scale}}})?\z")
        case DoubleType():
            is_valid = field.rlike(r"\A-?\d+(?:\.\d+)?\z") & (
                F.abs(field.try_cast(data_type)) <= sys.float_info.max
            )
        case _:
            raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")
    return when(is_valid, field.try_cast(data_type))


def is_type_mismatch(field: Column, data_type: DataType) -> Column:
    """Check whether a field is non-empty and cannot be parsed as `data_type`."""
    return (field != "") & parse_field(field, data_type).isNull()


def plain_record_pattern(data_types: Iterable[DataType]) -> str:
    """Build a fast-path regex that validates a record of these types without splitting it into fields.

    It matches nearly all valid records and no invalid ones.
    """
    return rf"\A{','.join(map(_plain_field_pattern, data_types))}\z"


def _plain_field_pattern(data_type: DataType) -> str:
    match data_type:
        case StringType():
            return r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
        case TimestampType():
            value_pattern = _COMMON_TIME
        case LongType():
            value_pattern = r"-?\d{1,18}"
        case DecimalType(precision=precision, scale=scale):
            value_pattern = rf"-?\d{{1,{precision - scale}}}(?:\.\d{{1,{scale}}})?"
        case DoubleType():
            value_pattern = r"-?\d{1,18}(?:\.\d++)?"
        case _:
            raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")
    return f'(?:{value_pattern}|"(?:{value_pattern})?")?'
