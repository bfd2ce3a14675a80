"""Predict, at purchase time, how long an order will take to arrive and whether it will be late.

Both models use the same features: promised delivery time, handling time, and target encodings of the destination,
shipping lane and seller over the training period. Test set outcomes never leak into the features.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    unix_date,
    when,
)

from martwright.functions.numbers import zero_if_null
from martwright.functions.times import date_key, date_of_key, days_between
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import Models
from martwright.operators.joins import lookup
from martwright.operators.latest import latest_per_key
from martwright.predictions.features import standardised_vector
from martwright.reports.star import join_dimension
from martwright.sources.catalog import CUSTOMERS, SELLERS
from martwright.sources.scratch import materialize

# Longer or negative durations are treated as date errors.
MAX_PLAUSIBLE_DAYS = 90

# Target encoding smoothing: a state, lane or seller needs this many training orders for its mean to get 50% weight.
_PRIOR_ORDERS = 8

# Keeps the fit stable when features are collinear or the classes are perfectly separable.
_RIDGE_PENALTY = 1e-3

# Predictions are rounded to this many decimals to hide floating-point noise from the order Spark sums partitions in.
_DECIMALS = 6


def delivery_days(models: Models, train_before: date) -> DataFrame:
    """Train on orders purchased before `train_before`, and return `predicted_days` for each later delivered order.

    The target is log-transformed, so the regression estimates the median, which minimises absolute error.
    """
    train_df, test_df = _build_train_test_split(
        models, col("delivery_days").between(0, MAX_PLAUSIBLE_DAYS), train_before
    )
    if train_df.select("log_days").distinct().count() > 1:
        test_df = (
            LinearRegression(
                labelCol="log_days", regParam=_RIDGE_PENALTY, solver="normal"
            )
            .fit(train_df)
            .transform(test_df)
        )
    else:
        test_df = test_df.withColumn(
            "prediction",
            _mean_label(
                train_df, col("log_days"), otherwise=zero_if_null("log_promise")
            ),
        )
    clipped_days = least(
        greatest(expm1("prediction"), lit(0.0)), lit(float(MAX_PLAUSIBLE_DAYS))
    )
    return test_df.select(
        "order_id",
        "delivery_days",
        F.round(clipped_days, _DECIMALS).alias("predicted_days"),
    )


def predict_late_delivery(models: Models, train_before: date) -> DataFrame:
    """Train on orders purchased before `train_before`, and return `late_probability` for each later labelled order."""
    train_df, test_df = _build_train_test_split(
        models, col("is_delivered_on_time").isNotNull(), train_before
    )
    is_late = ~col("is_delivered_on_time")
    if train_df.select(is_late).distinct().count() > 1:
        model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(
            train_df.withColumn("label", is_late.cast("double"))
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = _mean_label(train_df, is_late.cast("double"), otherwise=lit(0.5))
    late_probability = F.round(probability, _DECIMALS).alias("late_probability")
    return test_df.select("order_id", is_late.alias("is_late"), late_probability)


def _mean_label(train_df: DataFrame, label: Column, otherwise: Column) -> Column:
    """Return the mean label as a fallback prediction for constant labels, or `otherwise` without training rows."""
    return coalesce(train_df.agg(avg(label)).scalar(), otherwise)


def _build_train_test_split(
    models: Models, is_eligible: Column, train_before: date
) -> tuple[DataFrame, DataFrame]:
    """Build `features` for the eligible orders, and split them into training and test sets by purchase date."""
    is_training = col(PURCHASE_KEY) < date_key(lit(train_before))
    orders = materialize(_build_purchase_features(models, is_eligible, is_training))

    global_mean = orders.agg(avg("log_days")).first()[0]
    orders = orders.withColumn("residual", col("log_days") - lit(global_mean))
    orders = _with_target_encoding(orders, orders, "state_record", ["customer_state"])
    state_adjusted = orders.withColumn(
        "residual", col("residual") - col("state_record")
    )
    orders = _with_target_encoding(
        state_adjusted,
        state_adjusted,
        "lane_record",
        ["customer_state", "seller_state"],
    )
    orders = _with_target_encoding(
        orders, state_adjusted, "seller_record", ["seller_key"]
    )

    feature_columns = [
        "log_promise",
        "log_handling",
        "is_local",
        "state_record",
        "lane_record",
        "seller_record",
    ]
    label_columns = ["delivery_days", "is_delivered_on_time", "log_days"]
    examples = materialize(
        orders.select("order_id", PURCHASE_KEY, *label_columns, *feature_columns)
    )
    vector = standardised_vector(
        examples.filter(is_training), [col(name) for name in feature_columns]
    )
    examples = examples.withColumn("features", vector)
    return examples.filter(is_training), examples.filter(~is_training)


def _build_purchase_features(
    models: Models, is_eligible: Column, is_training: Column
) -> DataFrame:
    """Return one row per order, with the seller of its first item. `log_days` is set for training orders only."""
    lines = models.lines().withColumn("earliness", bitwise_not("order_item_id"))
    deadline = avg(unix_date(date_of_key("shipping_limit_date_key"))).alias("deadline")
    shipments = latest_per_key(
        lines, ["order_id"], ["earliness", "seller_key"], deadline
    )

    orders = models["fact_orders"].filter(
        col("order_id").isNotNull() & col(PURCHASE_KEY).isNotNull() & is_eligible
    )
    orders = join_dimension(
        orders.join(shipments, "order_id", "left"), models, SELLERS, "seller_state"
    )
    purchase_date = date_of_key(PURCHASE_KEY)
    return join_dimension(orders, models, CUSTOMERS, "customer_state").select(
        "order_id",
        PURCHASE_KEY,
        "delivery_days",
        "is_delivered_on_time",
        "customer_state",
        "seller_state",
        "seller_key",
        (col("customer_state") == col("seller_state")).cast("double").alias("is_local"),
        _log_days(
            days_between(
                purchase_date, date_of_key("order_estimated_delivery_date_key")
            )
        ).alias("log_promise"),
        _log_days(col("deadline") - unix_date(purchase_date)).alias("log_handling"),
        when(is_training, _log_days(col("delivery_days"))).alias("log_days"),
    )


def _log_days(days: Column) -> Column:
    return when(days.between(0, MAX_PLAUSIBLE_DAYS), log1p(days))


def _with_target_encoding(
    orders: DataFrame, history: DataFrame, output_column: str, keys: Sequence[str]
) -> DataFrame:
    """Add the smoothed leave-one-out mean `residual` of training orders with the same keys, or 0 if there are none.

    Each training order is excluded from its own mean to prevent target leakage.
    """
    totals = history.groupBy(*keys).agg(
        F.sum("residual").alias("total"), count("residual").alias("orders")
    )
    loo_sum = col("total") - zero_if_null("residual")
    loo_count = col("orders") - col("residual").isNotNull().cast("int")
    with_totals = lookup(orders, totals, keys)
    return with_totals.withColumn(
        output_column, zero_if_null(loo_sum / (loo_count + _PRIOR_ORDERS))
    ).drop("total", "orders")
