"""Star schema helpers for joining fact tables to dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from martwright.models.dimensions import SURROGATE_KEYS
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import Models
from martwright.sources.catalog import Source


def join_dimension(
    fact_df: DataFrame, models: Models, source: Source, *attributes: str
) -> DataFrame:
    """Left join `attributes` from the customer, product or seller dimension. Unmatched rows get nulls.

    These dimensions grow over time, so Spark decides whether to broadcast them based on their runtime size.
    """
    return models.lookup(
        fact_df, models.dimension(source, *attributes), SURROGATE_KEYS[source]
    )


def join_date_dimension(
    fact_df: DataFrame, models: Models, *attributes: str
) -> DataFrame:
    """Inner join `attributes` from the date dimension on the purchase date key, dropping unmatched rows.

    The dimension has at most a few thousand rows, so it is always broadcast.
    """
    dim_date = models["dim_date"].select(
        col("date_key").alias(PURCHASE_KEY), *attributes
    )
    return fact_df.join(broadcast(dim_date), PURCHASE_KEY)
