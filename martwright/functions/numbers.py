"""Monetary amounts and ratios. Amounts are summed, compared and stored as decimals, and cast to double for display."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DecimalType

ONE_CENT = Decimal("0.01")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    operands = [
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    ]
    return try_divide(*(operand.cast("double") for operand in operands))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling totals up to a coarser grain."""
    return [F.sum(column).alias(column) for column in columns]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
