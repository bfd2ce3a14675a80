"""The dependency graph of the 19 models, and the `Models` class that resolves them to DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from martwright.functions.keys import while_packed
from martwright.models import aggregates, dimensions, facts
from martwright.models.current import CURRENT_ORDER_COLUMNS, get_latest_records
from martwright.models.staging import stage_source
from martwright.operators.joins import hot_keys, salted_lookup
from martwright.session import run_concurrently
from martwright.sources.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Source,
)
from martwright.sources.raw import RawLayer
from martwright.sources.scratch import materialize

MODELLED_SOURCES = (CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SELLERS)
# (fact name, source, function that derives the fact's keys from the source rows)
_ORDER_ROWS = ("fact_orders", ORDERS, facts.purchases)
_ITEM_ROWS = ("fact_order_items", ORDER_ITEMS, facts.order_lines)
_ORDER_KEYS = ("order_id", "customer_key")


def staging_name(source: Source) -> str:
    """Return the name of a source's staging model."""
    return f"stg_{source.name}"


def current_name(source: Source) -> str:
    """Return the name of a source's current-state model."""
    return f"int_{source.name}_latest"


def dimension_name(source: Source) -> str:
    """Return the name of a source's dimension."""
    return f"dim_{source.name}"


class Models:
    """Provides the models by name as lazy DataFrames, e.g. `models["fact_orders"]`.

    A model is read from `stored` if present and derived from the raw layer otherwise, so the same check or report
    can run on a built warehouse or directly on raw history. The methods return projections of the models that are
    cheaper to compute than the full models.
    """

    def __init__(
        self, raw: RawLayer | None, stored: Mapping[str, DataFrame] | None = None
    ):
        """If `raw` is None, only the stored models and those derivable from them are available."""
        self.raw = raw
        self.stored = dict(stored or {})
        self.spark = raw.spark if raw else next(iter(self.stored.values())).sparkSession
        self._derived: dict[str | Source, DataFrame] = {}
        self._hot: dict[str, list] = {}

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str) -> "Models":
        """Create the models from all batches in a raw directory."""
        return cls(RawLayer(spark, raw_dir))

    def with_stored(self, stored: Mapping[str, DataFrame]) -> "Models":
        """Return a copy in which the given DataFrames override the models of the same name."""
        return Models(self.raw, {**self.stored, **stored})

    def materialized(self, names: Iterable[str]) -> "Models":
        """Return a copy with the named models materialized to scratch space, to avoid recomputing them on reuse."""
        missing = [name for name in names if name not in self.stored]
        return self.with_stored(
            run_concurrently(self.spark, lambda name: materialize(self[name]), missing)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        if name not in self._derived:
            self._derived[name] = MODELS[name].build(self)
        return self._derived[name]

    def narrowed(self, columns: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
        """Prune each named model to the given columns, as Spark cannot push pruning through the deduplication."""

        def prune_columns(name: str) -> DataFrame:
            build = None if name in self.stored else MODELS[name].build_columns
            return (build(self, columns[name]) if build else self[name]).select(
                *columns[name]
            )

        return {name: prune_columns(name) for name in columns}

    def staged(self, source: Source) -> DataFrame:
        """Return all rows of a source, cleaned by its staging transform."""
        if staging_name(source) in self.stored:
            return self.stored[staging_name(source)]
        if source not in self._derived:
            self._derived[source] = stage_source(source, self.raw.read(source))
        return self._derived[source]

    def current(self, source: Source, *columns: str) -> DataFrame:
        """Return the latest record for each key of a source, with the given columns (all by default)."""
        versions, deduplicate = self.versions(source, *columns)
        return deduplicate(versions)

    def versions(
        self, source: Source, *columns: str
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """Return the shuffle-free input of `current` and the function that selects the latest records from it."""
        if current_name(source) in self.stored:
            return self.stored[current_name(source)], lambda df: df.select(
                *columns or ["*"]
            )
        return self.staged(source), lambda df: get_latest_records(source, df, columns)

    def dimension(self, source: Source, *attributes: str) -> DataFrame:
        """Return the surrogate key and the given attributes of the customer, product or seller dimension."""
        df = self.stored.get(dimension_name(source))
        if df is None:
            df = dimensions.dimension(
                source,
                self.current(source, *dict.fromkeys([*source.keys, *attributes])),
            )
        return df.select(dimensions.SURROGATE_KEYS[source], *attributes)

    def purchases(self) -> DataFrame:
        """Return the `order_id`, `customer_key` and purchase date key of the order fact."""
        if "fact_orders" in self.stored:
            return self["fact_orders"].select(
                "order_id", "customer_key", facts.PURCHASE_KEY
            )
        return facts.purchases(self.current(ORDERS, *facts.PURCHASE_INPUTS))

    def lines(self) -> DataFrame:
        """Return the item-level fact columns for joining to orders. May include lines with no matching order."""
        if "fact_order_items" in self.stored:
            return self["fact_order_items"].drop("customer_key", facts.PURCHASE_KEY)
        return facts.order_lines(self.current(ORDER_ITEMS, *facts.LINE_INPUTS))

    def items(self) -> DataFrame:
        """Return the item fact if it is stored, otherwise `lines`, which saves a join."""
        return (
            self["fact_order_items"]
            if "fact_order_items" in self.stored
            else self.lines()
        )

    def sold_lines(self) -> DataFrame:
        """Return exactly the rows of the item fact, without the columns inherited from orders."""
        if "fact_order_items" in self.stored:
            return self.lines()
        return self.lookup(
            self.lines(), self.current(ORDERS, "order_id"), "order_id", "left_semi"
        )

    def hot(self, key: str) -> list:
        """Return the hot values of a join key, from orders for `customer_key` and from items for any other key.

        Results are cached. Detection avoids a shuffle on read by using stored rows if available, else all versions.
        """
        if key not in self._hot:
            fact_name, source, derive_keys = (
                _ORDER_ROWS if key == "customer_key" else _ITEM_ROWS
            )
            df = self.stored.get(fact_name)
            if df is None:
                df = derive_keys(
                    self.current(source)
                    if current_name(source) in self.stored
                    else self.staged(source)
                )
            self._hot[key] = hot_keys(df, key)
        return self._hot[key]

    def lookup(
        self, fact_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
    ) -> DataFrame:
        """Join fact rows to a lookup table with few rows per key, salting the hot keys."""
        return salted_lookup(fact_df, lookup_df, join_key, self.hot(join_key), how)

    def purchased_when(self, predicate: Column) -> tuple[DataFrame, DataFrame]:
        """Return the order fact filtered on its purchase date key, and the lines of at least those orders."""
        lines = (
            self["fact_order_items"].filter(predicate)
            if "fact_order_items" in self.stored
            else self.lines()
        )
        return self["fact_orders"].filter(predicate), lines


@dataclass(frozen=True)
class Model:
    """A model's build functions and upstream dependencies.

    Attributes:
        inputs: The upstream models whose checks must pass before this one can be built.
        build_columns: An optional, cheaper alternative to `build` for a subset of columns.
    """

    build: Callable[[Models], DataFrame]
    inputs: tuple[str, ...] = ()
    build_columns: Callable[[Models, Sequence[str]], DataFrame] | None = None


def _staging_model(source: Source) -> Model:
    return Model(lambda m: m.staged(source))


def _current_model(source: Source, *output_columns: str) -> Model:
    return Model(
        lambda m: m.current(source, *output_columns),
        (staging_name(source),),
        lambda m, cols: m.current(source, *cols),
    )


def _dimension_model(source: Source) -> Model:
    return Model(
        lambda m: dimensions.dimension(source, m.current(source)),
        (current_name(source),),
        lambda m, cols: m.dimension(
            source,
            *(name for name in cols if name != dimensions.SURROGATE_KEYS[source]),
        ),
    )


def _build_item_fact(models: Models) -> DataFrame:
    versions, deduplicate = models.versions(ORDER_ITEMS, *facts.LINE_INPUTS)

    def to_lines(df: DataFrame) -> DataFrame:
        return facts.order_lines(deduplicate(df))

    def join_items_to_orders(purchases: DataFrame, items: DataFrame) -> DataFrame:
        return facts.build_item_fact(
            purchases, items, hot_orders=hot_keys(items, "order_id"), to_lines=to_lines
        )

    if models.stored.keys().isdisjoint(["fact_orders", current_name(ORDERS)]):
        # Deduplication leaves orders partitioned by the unpacked id; packing the keys would lose that partitioning.
        return join_items_to_orders(models.purchases(), versions)
    return while_packed(_ORDER_KEYS, join_items_to_orders, models.purchases(), versions)


def _kpi_model(aggregate: Callable[[Models], DataFrame]) -> Model:
    def build_from_facts(*fact_dfs: DataFrame) -> DataFrame:
        return aggregate(Models(None, dict(zip(_FACTS, fact_dfs, strict=True))))

    def build(models: Models) -> DataFrame:
        if all(fact in models.stored for fact in _FACTS):
            return while_packed(
                _ORDER_KEYS, build_from_facts, *(models[fact] for fact in _FACTS)
            )
        return aggregate(models)

    return Model(build, _FACTS)


_FACTS = ("fact_orders", "fact_order_items")

STAGING = {
    "stg_customers": _staging_model(CUSTOMERS),
    "stg_order_items": _staging_model(ORDER_ITEMS),
    "stg_orders": _staging_model(ORDERS),
    "stg_products": _staging_model(PRODUCTS),
    "stg_sellers": _staging_model(SELLERS),
}
CURRENT = {
    "int_customers_latest": _current_model(CUSTOMERS),
    "int_order_items_latest": _current_model(ORDER_ITEMS),
    "int_orders_latest": _current_model(ORDERS, *CURRENT_ORDER_COLUMNS),
    "int_products_latest": _current_model(PRODUCTS),
    "int_sellers_latest": _current_model(SELLERS),
}
DIMENSIONS = {
    "dim_customers": _dimension_model(CUSTOMERS),
    "dim_products": _dimension_model(PRODUCTS),
    "dim_sellers": _dimension_model(SELLERS),
    "dim_date": Model(lambda m: dimensions.build_date_dimension(m.spark)),
}
FACTS = {
    "fact_orders": Model(
        lambda m: facts.build_order_fact(m.current(ORDERS, *facts.ORDER_FACT_INPUTS)),
        ("int_orders_latest",),
    ),
    "fact_order_items": Model(
        _build_item_fact, ("int_orders_latest", "int_order_items_latest")
    ),
}
AGGREGATES = {
    "agg_orders": _kpi_model(
        lambda m: aggregates.order_summary(m["fact_orders"], m.lines())
    ),
    "agg_sales_daily": _kpi_model(
        lambda m: aggregates.sales_daily(m["fact_orders"], m.items())
    ),
    "agg_seller_monthly": _kpi_model(
        lambda m: aggregates.seller_monthly(
            m["fact_orders"], m.items(), m.hot("order_id")
        )
    ),
}

# In build order; models within a layer do not depend on each other.
LAYERS = (STAGING, CURRENT, DIMENSIONS | FACTS, AGGREGATES)
VIEWS = STAGING | CURRENT
MARTS = DIMENSIONS | FACTS | AGGREGATES
MODELS = VIEWS | MARTS
NAMED_LAYERS = {"staging": STAGING, "intermediate": CURRENT, "marts": MARTS}

# Primary key columns of each mart.
MART_KEYS = {
    "dim_customers": ("customer_key",),
    "dim_products": ("product_key",),
    "dim_sellers": ("seller_key",),
    "dim_date": ("date_key",),
    "fact_orders": ("order_id",),
    "fact_order_items": ("order_id", "order_item_id"),
    "agg_orders": ("order_id",),
    "agg_sales_daily": (facts.PURCHASE_KEY,),
    "agg_seller_monthly": (facts.MONTH, "seller_key"),
}


def select_models(*names: str, downstream: bool = False) -> list[str]:
    """Resolve model and layer names to model names in build order. `downstream` adds all their dependents."""
    unknown = [
        name for name in names if name not in NAMED_LAYERS and name not in MODELS
    ]
    if unknown:
        raise ValueError(f"Neither a layer nor a model: {', '.join(unknown)}")
    selected = {model for name in names for model in NAMED_LAYERS.get(name, [name])}
    for name, model in MODELS.items():
        if downstream and selected.intersection(model.inputs):
            selected.add(name)
    return [name for name in MODELS if name in selected]
