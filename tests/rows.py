"""Test data builders for small raw tables and landing directories. All IDs and values are synthetic."""

import random
from datetime import UTC, date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.sources.catalog import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SOURCES,
    Source,
)


def september(day: int) -> date:
    return date(2018, 9, day)


def at(day: date, hour: int = 3) -> datetime:
    return datetime.combine(day, time(hour), UTC)


def make_raw_row(
    source: Source,
    *values,
    day: date = september(1),
    loaded: datetime | None = None,
    file: str = "",
) -> dict:
    """Build a raw table row from values in source column order, adding lineage columns."""
    return dict(zip(source.columns, values, strict=True)) | {
        "load_date": day,
        "ingestion_ts": loaded or at(day),
        "source_file": file or source.file_name,
        "source_uri": f"landing/dt={day}/{file or source.file_name}",
    }


def make_order(
    order_id,
    purchased="2018-08-30",
    delivered=None,
    estimated=None,
    status="shipped",
    by="c1",
    **lineage,
):
    return make_raw_row(
        ORDERS,
        order_id,
        by,
        status,
        purchased,
        None,
        None,
        delivered,
        estimated,
        **lineage,
    )


def make_order_item(
    order_id,
    order_item_id=1,
    price="10.00",
    freight="1.00",
    product="p1",
    seller="s1",
    **lineage,
):
    amounts = [amount and Decimal(amount) for amount in (price, freight)]
    return make_raw_row(
        ORDER_ITEMS,
        order_id,
        order_item_id,
        product,
        seller,
        at(september(5)),
        *amounts,
        **lineage,
    )


def make_customer(customer_id, city="santos", state="SP", person="u1", **lineage):
    return make_raw_row(CUSTOMERS, customer_id, person, "01310", city, state, **lineage)


def make_valid_history(day: date = september(1)) -> dict[str, list[dict]]:
    """Build one order and its related records, which pass all data quality checks."""
    return {
        "customers": [make_customer("c1", day=day)],
        "orders": [make_order("o1", day=day)],
        "order_items": [make_order_item("o1", day=day)],
        "products": [
            make_raw_row(PRODUCTS, "p1", "toys", 1, 1, 1, 1, 1, 1, 1, day=day)
        ],
        "sellers": [make_raw_row(SELLERS, "s1", "01310", "santos", "SP", day=day)],
        "order_payments": [
            make_raw_row(PAYMENTS, "o1", 1, "voucher", 1, Decimal(11), day=day)
        ],
        "order_reviews": [
            make_raw_row(REVIEWS, "r1", "o1", 5, None, None, at(day), day=day)
        ],
    }


def create_raw_df(spark: SparkSession, source: Source, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_create_raw_table(source, rows))


def write_raw(output_dir: Path, **rows: list[dict]) -> str:
    """Write all nine raw tables to Parquet from rows keyed by source name. Omitted sources are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            _create_raw_table(source, rows.get(source.name, [])),
            output_dir / f"{source.table_name}.parquet",
        )
    return str(output_dir)


def write_batch(landing_dir: Path, day: date, **records: list[str] | None) -> str:
    """Write a batch's nine CSV files from records keyed by source name. Pass None for a source to skip its file."""
    batch_dir = landing_dir / f"dt={day}"
    batch_dir.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        if (lines := records.get(source.name, [])) is not None:
            text = "".join(f"{line}\n" for line in [",".join(source.columns), *lines])
            (batch_dir / source.file_name).write_bytes(text.encode())
    return str(landing_dir)


def write_dirty_copy(input_dir: str, output_dir: Path) -> str:
    """Copy a data directory, adding duplicates, nulls, boundary values and conflicting rows with identical lineage."""
    rng = random.Random(7)
    for source in SOURCES:
        table = pq.read_table(f"{input_dir}/{source.table_name}.parquet")
        rows = table.to_pylist()
        columns = list(source.columns)
        for row in rng.sample(rows, len(rows) // 5):
            null_column = rng.choice(columns)
            changed_column = rng.choice(columns)
            rows += [
                dict(row),
                row | {changed_column: rng.choice(rows)[changed_column]},
                row | {null_column: None},
            ]
        for row in rng.sample(rows, len(rows) // 10):
            row[rng.choice(columns)] = None
        rows += [
            rows[0] | dict.fromkeys(columns),
            *_make_boundary_rows().get(source, []),
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{source.table_name}.parquet",
        )
    for file_name in ("landing_files.parquet", "landing_records.parquet"):
        pq.write_table(
            pq.read_table(f"{input_dir}/{file_name}"), output_dir / file_name
        )
    return str(output_dir)


def _make_boundary_rows() -> dict[Source, list[dict]]:
    """Build rows with pre-epoch dates, numeric type limits and strings that sort differently in UTF-8 and UTF-16."""
    return {
        CUSTOMERS: [make_customer("", city="\uffff"), make_customer("", city="🙂")],
        GEOLOCATION: [
            make_raw_row(GEOLOCATION, "01310", float("nan"), float("inf"), None, None)
        ],
        ORDERS: [
            make_order("", "0001-01-02", by=""),
            make_order("🙂", "1969-12-31 23:59:59.5", delivered="9999-12-30"),
        ],
        ORDER_ITEMS: [
            make_order_item("", -(2**63)),
            make_order_item("🙂", 2**63 - 1, price="-0.01", freight="0.01"),
        ],
    }


def _create_raw_table(source: Source, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(source.raw_schema))
