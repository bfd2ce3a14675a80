"""Delivery reports: status transitions, backlog, delivery times, freight and review scores."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    stack,
    when,
)

from martwright.functions.geo import great_circle_km, is_valid_point
from martwright.functions.numbers import safe_divide, sum_columns
from martwright.functions.times import (
    date_of_key,
    days_between,
    explode_date_range,
    hours_between,
    month_key,
    utc_date,
)
from martwright.models.aggregates import delivery_counts, on_time_rate
from martwright.models.current import get_latest_records_per_batch
from martwright.models.dimensions import SURROGATE_KEYS
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import Models
from martwright.operators.joins import hot_keys, lookup, salted_lookup
from martwright.operators.ranking import exact_percentiles
from martwright.reports.star import join_dimension
from martwright.sources.catalog import (
    CUSTOMERS,
    GEOLOCATION,
    ORDERS,
    REVIEWS,
    SELLERS,
    Source,
)
from martwright.sources.scratch import materialize

# Start and end timestamp columns of each fulfilment stage.
STAGES = {
    "approval": ("order_purchase_ts", "order_approved_ts"),
    "handling": ("order_approved_ts", "order_delivered_carrier_ts"),
    "transit": ("order_delivered_carrier_ts", "order_delivered_customer_ts"),
    "total": ("order_purchase_ts", "order_delivered_customer_ts"),
}
STAGE_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Statuses of orders that will never be delivered.
ABANDONED = ("canceled", "unavailable")


def status_transitions(models: Models) -> DataFrame:
    """Count status transitions between each order's consecutive batches, with the mean and maximum days elapsed."""
    versions_df = get_latest_records_per_batch(
        ORDERS,
        models.staged(ORDERS).filter(col("order_id").isNotNull()),
        ["order_status"],
    )
    history_window = Window.partitionBy("order_id").orderBy("load_date")
    transitions_df = versions_df.select(
        "order_id",
        lag("order_status").over(history_window).alias("from_status"),
        col("order_status").alias("to_status"),
        days_between(lag("load_date").over(history_window), "load_date").alias("days"),
    )
    return (
        transitions_df.filter(
            col("days").isNotNull() & ~col("from_status").eqNullSafe(col("to_status"))
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions_cnt"),
            count_distinct("order_id").alias("orders_cnt"),
            avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )


def backlog(models: Models, start_date: date, end_date: date) -> DataFrame:
    """Count open orders and those past their estimated delivery date, per day and customer state.

    To avoid exploding orders into one row per open day, each emits +1 when it opens or becomes overdue and -1 when it
    closes. The counts are running sums of these deltas over at most one row per state and day.
    """
    eligible_orders_df = models["fact_orders"].filter(
        col("order_id").isNotNull()
        & col(PURCHASE_KEY).isNotNull()
        & ~col("order_status").isin(*ABANDONED).eqNullSafe(True)
    )
    end_exclusive = date_add(lit(end_date), 1)
    open_date = col("opens")
    close_date = col("closes")
    overdue_date = coalesce(
        date_add(date_of_key("order_estimated_delivery_date_key"), 1), end_exclusive
    )
    intervals_df = (
        join_dimension(eligible_orders_df, models, CUSTOMERS, "customer_state")
        .withColumn("opens", greatest(date_of_key(PURCHASE_KEY), lit(start_date)))
        .withColumn(
            "closes",
            least(date_of_key("order_delivered_customer_date_key"), end_exclusive),
        )
        .filter(open_date < close_date)
    )
    deltas = [
        (open_date, 1, 0),
        (least(greatest(overdue_date, open_date), close_date), 0, 1),
        (close_date, -1, -1),
    ]
    events = stack(
        lit(len(deltas)), *(lit(value) for delta in deltas for value in delta)
    )
    daily_deltas_df = (
        intervals_df.select("customer_state", events.alias("day", "opened", "fell_due"))
        .groupBy("customer_state", "day")
        .agg(*sum_columns("opened", "fell_due"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals_df = daily_deltas_df.withColumns(
        {
            "open_cnt": F.sum("opened").over(state_window),
            "overdue_cnt": F.sum("fell_due").over(state_window),
            "until": date_sub(lead("day").over(state_window), 1),
        }
    )
    date_day = explode_date_range(col("day"), col("until")).alias("date_day")
    return running_totals_df.filter(col("open_cnt") > 0).select(
        date_day, "customer_state", "open_cnt", "overdue_cnt"
    )


def stage_times(models: Models) -> DataFrame:
    """Compute exact duration percentiles, in hours, per fulfilment stage and purchase month.

    Negative durations are counted separately and excluded from the percentiles.
    """
    timestamp_cols = sorted({column for bounds in STAGES.values() for column in bounds})
    orders_df = materialize(
        models.current(ORDERS, "order_id", *timestamp_cols)
        .dropna(subset=["order_id", "order_purchase_ts"])
        .select(
            F.hash("order_id").alias("order_hash"),
            month_key(utc_date("order_purchase_ts")).alias("year_month"),
            *(hours_between(*bounds).alias(stage) for stage, bounds in STAGES.items()),
        )
    )
    group_cols = ["year_month", "stage"]
    hours = col("hours")
    durations_df = orders_df.unpivot(
        ["order_hash", "year_month"], list(STAGES), "stage", "hours"
    ).filter(hours.isNotNull())
    counts_df = durations_df.groupBy(*group_cols).agg(
        count_if(hours >= 0).alias("orders_cnt"),
        count_if(hours < 0).alias("negative_cnt"),
    )
    percentiles_df = exact_percentiles(
        durations_df.filter(hours >= 0),
        group_cols,
        "hours",
        STAGE_PERCENTILES,
        col("order_hash"),
    )
    return counts_df.join(percentiles_df, group_cols, "left")


def performance_by_lane(models: Models) -> DataFrame:
    """Compute delivery times and on-time rate per lane (seller state to customer state). Orders count once per lane."""
    origins_df = join_dimension(models.lines(), models, SELLERS, "seller_state").select(
        "order_id", "seller_state"
    )
    orders_df = join_dimension(
        models["fact_orders"], models, CUSTOMERS, "customer_state"
    )
    delay = col("delivery_delay_days")
    return (
        lookup(origins_df.distinct(), orders_df, "order_id", "inner")
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("orders_cnt"),
            *delivery_counts(),
            on_time_rate().alias("on_time_rate"),
            avg("delivery_days").alias("avg_delivery_days"),
            avg(when(delay < 0, -delay)).alias("avg_days_late"),
        )
    )


def zip_centroids(models: Models) -> DataFrame:
    """Compute the median `lat` and `lng` of the distinct valid points per `zip_prefix`, for robustness to outliers."""
    points_df = (
        models.staged(GEOLOCATION)
        .select(
            col("geolocation_zip_code_prefix").alias("zip_prefix"),
            col("geolocation_lat").alias("lat"),
            col("geolocation_lng").alias("lng"),
        )
        .filter(col("zip_prefix").isNotNull() & is_valid_point(col("lat"), col("lng")))
        .distinct()
        .withColumn("point_hash", F.hash("lat", "lng"))
    )
    axes = ["lat", "lng"]
    coordinates_df = points_df.unpivot(
        ["zip_prefix", "point_hash"], axes, "axis", "degrees"
    )
    medians_df = exact_percentiles(
        coordinates_df,
        ["zip_prefix", "axis"],
        "degrees",
        {"median": 0.5},
        col("point_hash"),
    )
    return medians_df.groupBy("zip_prefix").agg(
        *(F.max(when(col("axis") == axis, col("median"))).alias(axis) for axis in axes)
    )


def freight_by_distance(models: Models, band_km: int = 250) -> DataFrame:
    """Aggregate items, orders and mean freight by seller-to-customer distance band (null if the distance is unknown)."""
    centroids_df = materialize(zip_centroids(models))

    def geocode_dimension(source: Source, role: str) -> DataFrame:
        zip_col = f"{role}_zip_code_prefix"
        coordinates_df = centroids_df.toDF(zip_col, f"{role}_lat", f"{role}_lng")
        skewed_keys = hot_keys(models.staged(source), zip_col)
        return salted_lookup(
            models.dimension(source, zip_col),
            coordinates_df,
            zip_col,
            skewed_keys,
            "inner",
        ).drop(zip_col)

    destinations_df = models.lookup(
        models.purchases(),
        geocode_dimension(CUSTOMERS, "customer"),
        SURROGATE_KEYS[CUSTOMERS],
    )
    origins_df = models.lookup(
        models.lines(), geocode_dimension(SELLERS, "seller"), SURROGATE_KEYS[SELLERS]
    )
    coordinate_cols = map(
        col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )
    return (
        models.lookup(origins_df, destinations_df, "order_id", "inner")
        .withColumn("km", great_circle_km(*coordinate_cols))
        .groupBy((floor(col("km") / band_km) * band_km).alias("band_km"))
        .agg(
            count("*").alias("items_cnt"),
            count_distinct("order_id").alias("orders_cnt"),
            avg("km").alias("avg_km"),
            safe_divide(F.sum("item_freight"), count("item_freight")).alias(
                "avg_freight"
            ),
        )
    )


def review_scores(models: Models) -> DataFrame:
    """Aggregate the scores of current, valid reviews by their order's delivery delay bucket."""
    score = col("review_score")
    days_late = -col("delivery_delay_days")
    review_totals_df = (
        models.current(REVIEWS, "review_id", "order_id", "review_score")
        .filter(col("review_id").isNotNull() & score.between(1, 5))
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            F.sum(score).alias("points"),
            count_if(score <= 2).alias("low_scores"),
        )
    )
    outcome = (
        when(~col("is_delivered"), "undelivered")
        .when(days_late.isNull(), "no_estimate")
        .when(days_late <= 0, "on_time")
        .when(days_late <= 3, "late_1_3")
        .when(days_late <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    return (
        review_totals_df.join(models["fact_orders"], "order_id")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("reviews").alias("reviews_cnt"),
            count("*").alias("orders_cnt"),
            safe_divide(F.sum("points"), F.sum("reviews")).alias("avg_score"),
            safe_divide(F.sum("low_scores"), F.sum("reviews")).alias("low_score_share"),
        )
    )
