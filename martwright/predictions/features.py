"""Feature preprocessing for MLlib."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, lit, stddev_pop

# A standard deviation below this is treated as floating-point noise from a constant column.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def standardised_vector(train_df: DataFrame, columns: Sequence[Column]) -> Column:
    """Build a feature vector scaled to mean 0 and variance 1 over `train_df`. Nulls and constant columns become 0."""
    stats = train_df.agg(
        *(array(avg(column), stddev_pop(column)) for column in columns)
    ).first()
    scaled = [
        (
            coalesce((column - mean) / stddev, lit(0.0))
            if stddev and stddev > _ZERO_VARIANCE_TOLERANCE
            else lit(0.0)
        )
        for column, (mean, stddev) in zip(columns, stats, strict=True)
    ]
    return array_to_vector(array(*scaled))
