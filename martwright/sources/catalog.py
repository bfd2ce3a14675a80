"""Definitions of the nine source files in each marketplace export batch and their target raw tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
MONEY = DecimalType(18, 2)
DEGREES = DoubleType()
TIME = TimestampType()

LINEAGE_COLUMNS = {
    "load_date": DateType(),
    "ingestion_ts": TIME,
    "source_file": TEXT,
    "source_uri": TEXT,
}


@dataclass(frozen=True, eq=False)
class Source:
    """Schema and metadata for one source file.

    Attributes:
        columns: Names and types in file order. Declared explicitly because schema inference turns zip 01310 into 1310.
        keys: Business key columns. A record is re-sent under the same key whenever it changes.
        is_static: Whether this is rarely delivered reference data, which is exempt from the freshness check.
    """

    name: str
    columns: dict[str, DataType]
    keys: tuple[str, ...] = ()
    is_static: bool = False

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def table_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [
                StructField(name, data_type)
                for name, data_type in (self.columns | LINEAGE_COLUMNS).items()
            ]
        )


CUSTOMERS = Source(
    "customers",
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    keys=("customer_id",),
)
GEOLOCATION = Source(
    "geolocation",
    {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": DEGREES,
        "geolocation_lng": DEGREES,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
    is_static=True,
)
ORDER_ITEMS = Source(
    "order_items",
    {
        "order_id": TEXT,
        "order_item_id": WHOLE,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    keys=("order_id", "order_item_id"),
)
PAYMENTS = Source(
    "order_payments",
    {
        "order_id": TEXT,
        "payment_sequential": WHOLE,
        "payment_type": TEXT,
        "payment_installments": WHOLE,
        "payment_value": MONEY,
    },
    keys=("order_id", "payment_sequential"),
)
REVIEWS = Source(
    "order_reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": WHOLE,
        "review_title": TEXT,
        "review_message": TEXT,
        "review_created_ts": TIME,
    },
    keys=("review_id",),
)
ORDERS = Source(
    "orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TEXT,
        "order_approved_at": TEXT,
        "order_delivered_carrier_date": TEXT,
        "order_delivered_customer_date": TEXT,
        "order_estimated_delivery_date": TEXT,
    },
    keys=("order_id",),
)
PRODUCTS = Source(
    "products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": WHOLE,
        "product_description_lenght": WHOLE,
        "product_photos_qty": WHOLE,
        "product_weight_g": WHOLE,
        "product_length_cm": WHOLE,
        "product_height_cm": WHOLE,
        "product_width_cm": WHOLE,
    },
    keys=("product_id",),
)
SELLERS = Source(
    "sellers",
    {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    keys=("seller_id",),
)
CATEGORY_NAMES = Source(
    "product_category_name_translation",
    {"product_category_name": TEXT, "product_category_name_english": TEXT},
    keys=("product_category_name",),
    is_static=True,
)

# In load order.
SOURCES = (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    CATEGORY_NAMES,
)


def sources_by_file(file_tables: Mapping[str, str] | None = None) -> dict[str, Source]:
    """Map each of a batch's nine file names to its source, in load order.

    `file_tables` maps file names to their target raw tables. An unlisted table `raw_X` is loaded from `X.csv`.
    """
    file_by_table = {
        table: file_name for file_name, table in (file_tables or {}).items()
    }
    unknown_tables = file_by_table.keys() - {source.table_name for source in SOURCES}
    if unknown_tables:
        raise ValueError(
            f"There is no raw table named {', '.join(sorted(unknown_tables))}"
        )
    sources = {
        file_by_table.get(source.table_name, source.file_name): source
        for source in SOURCES
    }
    if len(file_by_table) < len(file_tables or {}) or len(sources) < len(SOURCES):
        raise ValueError("Each raw table needs exactly one file of its own")
    return sources
