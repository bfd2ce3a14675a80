"""Current-state models: deduplicate staged records to the latest version of each business key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.operators.latest import latest_per_key
from martwright.sources.catalog import LINEAGE_COLUMNS, Source

# Order by batch date first, so that reloading an old batch never overrides a newer one.
RECENCY_COLUMNS = ("load_date", "ingestion_ts", "source_file")

CURRENT_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_ts",
    "order_purchase_dt",
    "order_approved_ts",
    "order_delivered_carrier_ts",
    "order_delivered_customer_ts",
    "order_estimated_delivery_ts",
    *RECENCY_COLUMNS,
    "source_uri",
)


def get_attribute_columns(source: Source, staged: DataFrame) -> list[str]:
    """Return the staged columns, excluding the business key and lineage columns."""
    return [
        name for name in staged.columns if name not in (*source.keys, *LINEAGE_COLUMNS)
    ]


def get_version_order_columns(
    source: Source,
    staged_columns: Sequence[str],
    output_columns: Sequence[str] | None = None,
) -> list[str]:
    """Return the columns that rank a key's versions: recency first, then the values as deterministic tie-breakers.

    Columns after the last of `output_columns` only break ties between rows with identical output. They are pruned to
    avoid reading, parsing and shuffling them.
    """
    order_columns = [
        *RECENCY_COLUMNS,
        *(
            name
            for name in staged_columns
            if name not in (*source.keys, *RECENCY_COLUMNS)
        ),
    ]
    while (
        output_columns is not None
        and order_columns
        and order_columns[-1] not in output_columns
    ):
        order_columns.pop()
    return order_columns


def get_latest_records(
    source: Source, staged: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest record per business key, with `columns` (default: all). All values come from one version."""
    columns = columns or staged.columns
    order_columns = get_version_order_columns(source, staged.columns, columns)
    latest = (
        latest_per_key(staged, source.keys, order_columns)
        if order_columns
        else staged.select(*source.keys).distinct()
    )
    return latest.select(*columns)


def get_latest_records_per_batch(
    source: Source, staged: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the latest attribute values for each business key and `load_date`."""
    keys = [*source.keys, "load_date"]
    order_columns = [
        name
        for name in get_version_order_columns(source, staged.columns, attributes)
        if name not in keys
    ]
    return latest_per_key(staged, keys, order_columns).select(*keys, *attributes)
