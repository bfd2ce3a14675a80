"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, log, log1p

from martwright.predictions.features import standardised_vector
from martwright.sources.scratch import materialize

# Cap recency so that all buyers inactive for longer than this are treated as equally lapsed.
MAX_RECENCY_DAYS = 730


def segment_buyers(
    lifetime_values: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each buyer a 0-based `segment` using k-means on standardised recency, log orders and log GMV."""
    buyers = materialize(
        lifetime_values.select(
            "customer_unique_id", "recency_days", "orders_cnt", "gmv_sum"
        )
    )
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(None).cast("long"))
    features = [
        least(greatest("recency_days", lit(0)), lit(MAX_RECENCY_DAYS)),
        log("orders_cnt"),
        log1p(greatest("gmv_sum", lit(0))),
    ]
    features_df = buyers.withColumn("features", standardised_vector(buyers, features))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=20, tol=0.01, solver="row").fit(
        features_df
    )
    return model.transform(features_df).select(
        *buyers.columns, col("prediction").cast("long").alias("segment")
    )
