"""The data quality suite: 178 checks across 19 models."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from martwright.functions.numbers import ONE_CENT
from martwright.gate import ERROR, WARN, Gate
from martwright.models.facts import PURCHASE_KEY
from martwright.models.graph import (
    CURRENT,
    FACTS,
    MODELS,
    Models,
    current_name,
    staging_name,
)
from martwright.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Reconciles,
    References,
    Unique,
    UniqueCombination,
    get_required_columns,
    run_checks,
)
from martwright.sources.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Source,
)

# Accepted order statuses, in lifecycle order.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)

# The codes of Brazil's 26 states and its federal district.
STATES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()
)

_PRODUCT_SIZES = (
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
_KPI_TOTALS = ("orders_cnt", "items_cnt", "items_price_sum", "freight_sum", "gmv_sum")


@dataclass
class Expect:
    """Fluent builder for a model's checks: `Expect("dim_date").not_null("date_key").between("month", 1, 12)`."""

    model: str
    checks: list[Check] = field(default_factory=list)

    def not_null(self, *columns: str) -> "Expect":
        return self._add(*(NotNull(self.model, column) for column in columns))

    def identified_by(self, *columns: str) -> "Expect":
        """Require each column to be non-null and individually unique."""
        return self.not_null(*columns)._add(
            *(Unique(self.model, column) for column in columns)
        )

    def grain(self, *columns: str) -> "Expect":
        """Require the columns to be non-null and unique as a composite key."""
        return self.not_null(*columns)._add(
            UniqueCombination(self.model, ",".join(columns))
        )

    def not_negative(self, *columns: str) -> "Expect":
        return self._add(
            *(AcceptedRange(self.model, column, low=0) for column in columns)
        )

    def between(self, column: str, low: float, high: float) -> "Expect":
        return self._add(AcceptedRange(self.model, column, low, high))

    def one_of(
        self, column: str, values: tuple[str, ...], severity: str = ERROR
    ) -> "Expect":
        return self._add(AcceptedValues(self.model, column, values, severity=severity))

    def found_in(
        self, column: str, parent_model: str, severity: str = ERROR
    ) -> "Expect":
        return self._add(
            References(self.model, column, parent_model, column, severity=severity)
        )

    def in_calendar(self, *columns: str) -> "Expect":
        return self._add(
            *(
                References(self.model, column, "dim_date", "date_key")
                for column in columns
            )
        )

    def _add(self, *checks: Check) -> "Expect":
        self.checks.extend(checks)
        return self


def _staging_expectations(source: Source) -> Expect:
    return (
        Expect(staging_name(source))
        .grain(*source.keys, "load_date")
        .not_null("ingestion_ts")
    )


def _current_expectations(source: Source) -> Expect:
    return (
        Expect(current_name(source))
        .grain(*source.keys)
        .not_null("load_date", "ingestion_ts")
    )


def _order_expectations(model: str) -> Expect:
    return (
        Expect(model)
        .not_null("customer_key", PURCHASE_KEY, "is_delivered")
        .found_in("customer_key", "dim_customers")
        .in_calendar(PURCHASE_KEY)
        .one_of("order_status", ORDER_STATUSES)
        .not_negative("delivery_days")
    )


def _kpi_expectations(model: str) -> Expect:
    return (
        Expect(model)
        .not_null(*_KPI_TOTALS)
        .not_negative(
            *_KPI_TOTALS,
            "avg_order_value",
            "avg_item_value",
            "delivered_orders_cnt",
            "on_time_orders_cnt"
        )
        .between("on_time_rate", 0, 1)
    )


_EXPECTATIONS = (
    _staging_expectations(CUSTOMERS).not_null("customer_unique_id"),
    _staging_expectations(ORDER_ITEMS).not_null("product_id", "seller_id"),
    _staging_expectations(ORDERS)
    .not_null("customer_id", "order_purchase_ts", "order_purchase_dt")
    .one_of("order_status", ORDER_STATUSES),
    _staging_expectations(PRODUCTS).not_negative(*_PRODUCT_SIZES),
    _staging_expectations(SELLERS).one_of("seller_state", STATES, WARN),
    _current_expectations(CUSTOMERS).not_null("customer_unique_id"),
    # Parent rows often arrive one batch after their child rows, so orphan keys are only warnings in this layer.
    _current_expectations(ORDER_ITEMS)
    .not_null("product_id", "seller_id")
    .found_in("order_id", "int_orders_latest", WARN)
    .found_in("product_id", "int_products_latest", WARN)
    .found_in("seller_id", "int_sellers_latest", WARN),
    _current_expectations(ORDERS).found_in("customer_id", "int_customers_latest", WARN),
    _current_expectations(PRODUCTS).not_negative(*_PRODUCT_SIZES),
    _current_expectations(SELLERS),
    Expect("dim_customers")
    .identified_by("customer_key", "customer_id")
    .not_null("customer_unique_id")
    .one_of("customer_state", STATES, WARN),
    Expect("dim_products")
    .identified_by("product_key", "product_id")
    .not_negative(*_PRODUCT_SIZES),
    Expect("dim_sellers")
    .identified_by("seller_key", "seller_id")
    .one_of("seller_state", STATES, WARN),
    Expect("dim_date")
    .grain("date_key")
    .not_null("date_day", "is_weekend")
    .between("quarter", 1, 4)
    .between("month", 1, 12)
    .between("day_of_week", 1, 7),
    _order_expectations("fact_orders")
    .grain("order_id")
    .in_calendar(
        "order_approved_date_key",
        "order_delivered_customer_date_key",
        "order_estimated_delivery_date_key",
    ),
    Expect("fact_order_items")
    .grain("order_id", "order_item_id")
    .not_null("product_key", "seller_key", "customer_key", PURCHASE_KEY, "item_qty")
    .found_in("product_key", "dim_products")
    .found_in("seller_key", "dim_sellers")
    .found_in("customer_key", "dim_customers")
    .in_calendar(PURCHASE_KEY, "shipping_limit_date_key")
    .between("item_qty", 1, 1)
    .not_negative("item_price", "item_freight"),
    _order_expectations("agg_orders")
    .identified_by("order_id")
    .not_negative("order_items_qty", "order_freight", "order_gmv"),
    _kpi_expectations("agg_sales_daily")
    .identified_by(PURCHASE_KEY)
    .in_calendar(PURCHASE_KEY)
    .not_negative("orders_in_fact_cnt"),
    _kpi_expectations("agg_seller_monthly")
    .grain("seller_key", "year_month")
    .not_null("year", "month")
    .between("month", 1, 12)
    .found_in("seller_key", "dim_sellers"),
)

# Checks that reconcile the order summary with the order item fact table, keyed by measure name.
ORDER_RECONCILIATIONS = {
    "gmv": Reconciles(
        "agg_orders", "order_gmv", "fact_order_items", "item_gmv", "order_id", ONE_CENT
    ),
    "freight": Reconciles(
        "agg_orders",
        "order_freight",
        "fact_order_items",
        "item_freight",
        "order_id",
        ONE_CENT,
    ),
    "items_qty": Reconciles(
        "agg_orders", "order_items_qty", "fact_order_items", "item_qty", "order_id"
    ),
}

DECLARED_CHECKS = tuple(
    check for expectation in _EXPECTATIONS for check in expectation.checks
)
SUITE = (*DECLARED_CHECKS, *ORDER_RECONCILIATIONS.values())


def declared_checks(model_names: Collection[str]) -> list[Check]:
    """Return the checks declared for the given models, excluding reconciliations."""
    return [check for check in DECLARED_CHECKS if check.model in model_names]


def check_models(checks: Sequence[Check], models: Models) -> Gate:
    """Run checks on the models, computing only the columns that the checks require."""
    return run_checks(checks, models.narrowed(get_required_columns(checks)))


def run_suite(models: Models, model_names: Collection[str] = MODELS) -> Gate:
    """Run all checks and reconciliations for the given models. The gate passes unless a check reports an error."""
    # Current-state models feed their own checks, child model checks and all marts, so materialize to deduplicate once.
    models = models.materialized(name for name in CURRENT if name in model_names)
    if "agg_orders" in model_names:
        # The fact tables are reused by their own checks, the KPI tables and both sides of the reconciliations.
        models = models.materialized(FACTS)
    return check_models(
        [check for check in SUITE if check.model in model_names], models
    )
