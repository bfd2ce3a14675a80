"""Find the keys, values and rows that cause checks to fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    size,
    split,
    when,
    xxhash64,
)

from martwright.models.current import get_attribute_columns
from martwright.models.graph import MODELLED_SOURCES, Models, current_name, staging_name
from martwright.operators.joins import hot_keys, salted_lookup, union_all
from martwright.operators.sieve import BloomFilter
from martwright.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    References,
    get_required_columns,
)
from martwright.sources.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Source,
)

# Maps each child source to its parents. Each foreign key has the same name as the parent's key column.
_PARENTS = {ORDER_ITEMS: (ORDERS, PRODUCTS, SELLERS), ORDERS: (CUSTOMERS,)}


def find_duplicate_keys(models: Models) -> DataFrame:
    """Find business keys duplicated within a batch. `variant_cnt` is 1 for exact duplicates, higher for conflicts.

    The first pass shuffles only key hashes. Full rows are compared only if they pass a Bloom filter of duplicate hashes.
    """

    def find_duplicates(source: Source) -> DataFrame:
        staged = models.staged(source)
        key_columns = [*source.keys, "load_date"]
        hashed = staged.withColumn("key_hash", xxhash64(*key_columns))
        duplicate_filter = BloomFilter(
            ["key_hash"], hashed.groupBy("key_hash").count().filter(col("count") > 1)
        )
        item_id = (
            col("order_item_id") if source is ORDER_ITEMS else lit(None).cast("long")
        )
        return (
            duplicate_filter.passing(hashed)
            .groupBy(*key_columns, *get_attribute_columns(source, staged))
            .count()
            .groupBy(*key_columns)
            .agg(F.sum("count").alias("row_cnt"), count("*").alias("variant_cnt"))
            .filter(col("row_cnt") > 1)
            .select(
                lit(staging_name(source)).alias("model"),
                col(source.keys[0]).alias("key_id"),
                item_id.alias("order_item_id"),
                "load_date",
                "row_cnt",
                "variant_cnt",
            )
        )

    return union_all(map(find_duplicates, MODELLED_SOURCES))


def find_orphan_keys(models: Models) -> DataFrame:
    """Find foreign keys in current items and orders that have no parent in any batch, with affected row counts."""

    def get_foreign_keys(child: Source) -> DataFrame:
        columns = [parent.keys[0] for parent in _PARENTS[child]]
        ids = models.current(child, *columns, "load_date").unpivot(
            "load_date", columns, "column_name", "missing_id"
        )
        return ids.withColumn("model", lit(current_name(child)))

    def get_parent_keys(parent: Source) -> DataFrame:
        key = parent.keys[0]
        return models.staged(parent).select(
            lit(key).alias("column_name"), col(key).alias("missing_id")
        )

    foreign_keys = (
        union_all(map(get_foreign_keys, _PARENTS))
        .filter(col("missing_id").isNotNull())
        .groupBy("model", "column_name", "missing_id")
        .agg(
            count("*").alias("row_cnt"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    parent_keys = union_all(
        get_parent_keys(parent) for parents in _PARENTS.values() for parent in parents
    ).distinct()
    return foreign_keys.join(
        parent_keys, ["missing_id", "column_name"], "left_anti"
    ).select(*foreign_keys.columns)


def find_rejected_values(checks: Sequence[Check], models: Models) -> DataFrame:
    """Return each value rejected by an accepted-values check, with its row count."""
    checks = [check for check in checks if isinstance(check, AcceptedValues)]
    frames = models.narrowed(get_required_columns(checks))
    rejected = union_all(
        frames[check.model]
        .filter(check.is_suspect())
        .select(
            lit(check.model).alias("model"),
            lit(check.column).alias("column_name"),
            col(check.column).alias("rejected_value"),
            lit(check.severity).alias("severity"),
        )
        for check in checks
    )
    return rejected.groupBy(*rejected.columns).agg(count("*").alias("row_cnt"))


def find_failing_rows(model: str, checks: Sequence[Check], models: Models) -> DataFrame:
    """Return the rows of a model that fail any row-level check, with their `failed_checks` and `failed_cnt`."""
    checks = [check for check in checks if check.model == model]
    models = models.materialized([model])
    df = models[model]
    frames = models.narrowed(get_required_columns(checks))
    labelled_conditions = []
    for check_no, check in enumerate(checks):
        is_failure = check.is_suspect()
        if isinstance(check, References):
            parent_keys = (
                frames[check.parent]
                .select(col(check.parent_column).alias(check.column))
                .distinct()
            )
            parent_lookup = parent_keys.withColumn(f"_found_{check_no}", lit(True))
            df = salted_lookup(
                df, parent_lookup, check.column, hot_keys(models[model], check.column)
            )
            is_failure &= col(f"_found_{check_no}").isNull()
        elif not isinstance(check, (NotNull, AcceptedRange, AcceptedValues)):
            continue
        labelled_conditions.append((f"{check.kind}:{check.column}", is_failure))

    failure_labels = [
        when(is_failure, label)
        for label, is_failure in sorted(labelled_conditions, key=lambda pair: pair[0])
    ]
    return (
        df.select(
            *models[model].columns,
            concat_ws(",", *failure_labels).alias("failed_checks"),
        )
        .filter(col("failed_checks") != "")
        .withColumn("failed_cnt", size(split("failed_checks", ",")).cast("long"))
    )
