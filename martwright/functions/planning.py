"""Helpers for controlling Spark's query optimizer."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column | str) -> Column:
    """Wrap an expensive expression in a generator so that Spark does not inline it into each downstream filter."""
    return explode(array(value))
