"""Predict product categories from size, weight and listing attributes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log, when

from martwright.models.dimensions import CATEGORY
from martwright.models.graph import Models
from martwright.predictions.features import standardised_vector
from martwright.sources.catalog import PRODUCTS
from martwright.sources.scratch import materialize

MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def predict_categories(models: Models, is_held_out: Column) -> DataFrame:
    """Return a `predicted_category` for uncategorised products and for the holdout set used to measure accuracy.

    Within a category the features are roughly log-normal and independent, so the model is Gaussian naive Bayes on
    their logarithms, fitted in one pass. Null, zero and negative values are imputed with the mean.
    """
    products = materialize(
        models.dimension(PRODUCTS, "product_id", CATEGORY, *MEASURES).filter(
            col("product_id").isNotNull()
        )
    )
    is_scored = col(CATEGORY).isNull() | is_held_out
    log_features = [log(when(col(name) > 0, col(name))) for name in MEASURES]
    products = products.withColumn(
        "features", standardised_vector(products.filter(~is_scored), log_features)
    )
    train_df = products.filter(~is_scored)
    scoring_df = products.filter(is_scored)

    if train_df.isEmpty():
        predictions = scoring_df.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    else:
        stages = [
            StringIndexer(inputCol=CATEGORY, outputCol="label"),
            NaiveBayes(modelType="gaussian"),
        ]
        indexer, classifier = Pipeline(stages=stages).fit(train_df).stages
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        )
        predictions = label_decoder.transform(classifier.transform(scoring_df))
    return predictions.select("product_id", CATEGORY, "predicted_category")
