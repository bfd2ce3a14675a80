"""Tests for report and audit queries against hand-calculated results for three synthetic orders.

The orders cover boundary cases: exactly 80% and 95% of sales, week and month rollover at year end, tied ranks,
same-day delivery, delays of three versus four days, and differences of one versus two cents.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.registry import discover_queries
from martwright.sources.catalog import (
    CATEGORY_NAMES,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from tests.comparing import collect_tuples
from tests.rows import (
    at,
    make_customer,
    make_order_item,
    make_order,
    make_raw_row,
    september,
    write_raw,
)

LATER = september(3)
NEW_YEARS_EVE = date(2017, 12, 31)
MARCH = date(2018, 3, 1)
P1, P2, P3, S1, S2 = (
    md5(natural_key.encode()).hexdigest()
    for natural_key in ("p1", "p2", "p3", "s1", "s2")
)


def january(day: int) -> date:
    return date(2018, 1, day)


def make_history() -> dict[str, list[dict]]:
    carrier_date_column = "order_delivered_carrier_date"
    first_order = make_order(
        "o1", "2017-12-31", "2017-12-31", "2018-01-05", "delivered"
    ) | {carrier_date_column: "2018-09-05 03:00:00"}
    categories = [
        ("p1", "toys", LATER),
        ("p2", "tools", NEW_YEARS_EVE),
        ("p2", "toys", MARCH),
        ("p3", "books", LATER),
    ]
    payments = [
        ("o1", 1, "voucher", 1, "25.01"),
        ("o2", 1, " Voucher", 0, "45.00"),
        ("o2", 2, "credit_card", 3, "15.02"),
        ("o3", 1, "voucher", 1, "14.98"),
        ("unknown", 1, "voucher", 1, "1.00"),
    ]
    reviews = [
        ("r1", "o1", 5, 1),
        ("r2", "o2", 2, 1),
        ("r3", "o2", 3, 1),
        ("r4", "o3", 5, 1),
        ("r4", "o3", 1, 3),
    ]
    return {
        "customers": [
            make_customer("c1"),
            make_customer("c2", state="RJ"),
            make_customer("c3", person="u2"),
        ],
        "sellers": [
            make_raw_row(SELLERS, "s1", "01310", "santos", "SP"),
            make_raw_row(SELLERS, "s2", "20000", "rio", "RJ"),
        ],
        "products": [
            make_raw_row(PRODUCTS, product_id, category, *[1] * 7, day=day)
            for product_id, category, day in categories
        ],
        CATEGORY_NAMES.name: [make_raw_row(CATEGORY_NAMES, "TOYS ", "playthings")] * 2,
        "orders": [
            first_order,
            first_order,
            make_order("o2", "2018-01-02", "2018-01-07", "2018-01-04", by="c2")
            | {carrier_date_column: "2018-09-05 04:30:00"},
            make_order("o3", "2018-03-01", by="c3"),
            make_order(
                "o3",
                str(MARCH),
                "2018-03-05",
                str(MARCH),
                "delivered",
                "c3",
                day=LATER,
                loaded=at(september(4)),
            ),
        ],
        "order_items": [
            make_order_item("o1", 1, "19.00"),
            make_order_item("o1", 1, "19.00", day=LATER),
            make_order_item("o1", 2, "3.99", product="p2", seller="s2"),
            make_order_item("o1", 2, "4.00", product="p2", seller="s2", day=LATER),
            make_order_item("o2", 1, "29.00"),
            make_order_item("o2", 2, "29.00", seller="s2"),
            make_order_item("o3", 1, "9.00", product="p2"),
            make_order_item("o3", 2, "3.98", product="p3"),
            make_order_item("o3", 2, "4.00", product="p3", day=LATER),
        ],
        "order_payments": [
            make_raw_row(PAYMENTS, *values, Decimal(amount))
            for *values, amount in payments
        ],
        "order_reviews": [
            make_raw_row(REVIEWS, *values, None, None, None, day=september(day))
            for *values, day in reviews
        ],
    }


# Maps each query name to (filter condition, expected rows).
EXPECTED = {
    "star_sales_by_category": (
        "true",
        [
            ("toys", "playthings", 3, 2, 2, 5, 95, 0.95),
            ("books", None, 1, 1, 1, 1, 5, 0.05),
        ],
    ),
    "star_sales_by_state_quarter": (
        "true",
        [
            (2017, 4, "SP", 1, 1, 2, 25, 2, 25),
            (2018, 1, "RJ", 1, 1, 2, 60, 2, 60),
            (2018, 1, "SP", 1, 1, 2, 15, 2, 15),
        ],
    ),
    "star_sales_by_week_seller_state": (
        "seller_state = 'SP'",
        [
            (NEW_YEARS_EVE, "SP", 1, 2, 2, 50, 0.5),
            (date(2018, 2, 25), "SP", 1, 1, 2, 15, 0),
        ],
    ),
    "star_sales_cube": (
        "total_level >= 6",
        [
            (6, None, None, "toys", 3, 5, 95),
            (6, None, None, "books", 1, 1, 5),
            (7, None, None, None, 3, 6, 100),
        ],
    ),
    "sales_daily_trend": (
        "date_day IN ('2018-01-01', '2018-01-06', '2018-01-07')",
        [
            (january(1), 0, 0, 25 / 2, 25 / 2, 0, None),
            (january(6), 0, 0, 85 / 7, 85 / 7, 60, None),
            (january(7), 0, 0, 60 / 7, 85 / 8, 60, None),
        ],
    ),
    "sales_by_category_as_sold": (
        "year_month != 201801 AND product_category_name != 'books'",
        [
            (201712, "toys", 1, 20, 0),
            (201712, "tools", 1, 5, 1),
            (201803, "toys", 1, 10, 0),
        ],
    ),
    "payment_mix_monthly": (
        "year_month = 201801",
        [
            (201801, "voucher", 1, 1, 45, 45 / 60.02, None),
            (201801, "credit_card", 1, 1, 15.02, 15.02 / 60.02, 3),
        ],
    ),
    "product_abc_classes": (
        "true",
        [(P1, 80, 1, 0.8, "A"), (P2, 15, 2, 0.95, "B"), (P3, 5, 3, 1, "C")],
    ),
    "top_products_by_category": (
        "true",
        [
            ("toys", 1, P1, "p1", 2, 3, 80),
            ("toys", 2, P2, "p2", 2, 2, 15),
            ("books", 1, P3, "p3", 1, 1, 5),
        ],
    ),
    "seller_monthly_ranking": (
        "true",
        [
            (201712, S1, 20, 1, 0.8, None, None),
            (201712, S2, 5, 2, 0.2, None, None),
            (201801, S1, 30, 1, 0.5, 20, 0.5),
            (201801, S2, 30, 1, 0.5, 5, 5),
            (201803, S1, 15, 1, 1, None, None),
        ],
    ),
    "seller_shipping_deadlines": (
        "true",
        [("s1", 3, 2, 1, 0.5, 1.5), ("s2", 2, 2, 1, 0.5, 1.5)],
    ),
    "open_order_backlog": (
        "date_day < '2018-03-01'",
        [(january(day), "RJ", 1, int(day > 4)) for day in range(2, 7)],
    ),
    "order_status_transitions": ("true", [("shipped", "delivered", 1, 1, 2, 2)]),
    "delivery_by_lane": (
        "customer_state = 'SP'",
        [("SP", "SP", 2, 2, 1, 0.5, 2, 4), ("RJ", "SP", 1, 1, 1, 1, 0, None)],
    ),
    "review_score_by_delay": (
        "true",
        [
            ("on_time", 1, 1, 5, 0),
            ("late_1_3", 2, 1, 2.5, 0.5),
            ("late_4_7", 1, 1, 1, 1),
        ],
    ),
    "buyer_lifetime_value": (
        "true",
        [
            ("u1", 2, 4, 85, NEW_YEARS_EVE, january(2), 272, 2),
            ("u2", 1, 2, 15, MARCH, MARCH, 214, None),
        ],
    ),
    "buyer_cohort_retention": (
        "true",
        [(201712, 0, 1, 1, 1), (201712, 1, 1, 1, 1), (201803, 0, 1, 1, 1)],
    ),
    "reconcile_order_payments": (
        "true",
        [
            ("o2", "overpaid", 2, 60.02, 60, 0.02),
            ("o3", "underpaid", 1, 14.98, 15, -0.02),
            ("unknown", "no_order", 1, 1, None, None),
        ],
    ),
    "reconcile_seller_monthly": ("true", [(201803, S1, "restated", 0, 0, 0, 0.02)]),
    "raw_batch_audit": (
        "table_name = 'raw_orders'",
        [
            (
                "raw_orders",
                september(1),
                "orders.csv",
                4,
                1,
                at(september(1)),
                False,
                None,
            ),
            ("raw_orders", LATER, "orders.csv", 1, 0, at(september(4)), True, 2),
        ],
    ),
    "raw_batch_changes": (
        "model = 'stg_order_items'",
        [
            ("stg_order_items", september(1), 6, 0, 0, 6),
            ("stg_order_items", LATER, 0, 2, 1, 6),
        ],
    ),
    "late_arrival_profile": (
        "lag_days < 200",
        [
            ("order_first", 184, 1, 1 / 3),
            ("order_last", 186, 1, 1 / 3),
            ("item_first", 184, 2, 2 / 6),
            ("item_last", 184, 1, 1 / 6),
            ("item_last", 186, 1, 2 / 6),
        ],
    ),
    "csv_schema_inference": (
        "true",
        [
            (LATER, "any.csv", 1, "zip", "bigint", 2, True),
            (LATER, "any.csv", 2, "price", "double", 2, False),
            (LATER, "any.csv", 3, "time", "string", 2, False),
            (LATER, "any.csv", 4, "flag", "boolean", 1, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    data_dir = write_raw(tmp_path_factory.mktemp("by_hand"), **make_history())
    file_key = {"batch_date": LATER, "file_name": "any.csv"}
    file_metadata = file_key | {
        "file_uri": "landing/any.csv",
        "header_line": "zip,price,time,flag",
        "arrived_ts": at(LATER),
    }
    csv_lines = [
        "01310,0.5,2018-02-28 00:00:00,true",
        '"20000",7,2018-02-29 00:00:00,',
        "too,short",
    ]
    records = [
        file_key | {"record_id": record_id, "record_text": line}
        for record_id, line in enumerate(csv_lines)
    ]
    pq.write_table(
        pa.Table.from_pylist([file_metadata]), f"{data_dir}/landing_files.parquet"
    )
    pq.write_table(pa.Table.from_pylist(records), f"{data_dir}/landing_records.parquet")

    def run_query(name: str) -> list[tuple]:
        return collect_tuples(
            discover_queries()[name](spark, data_dir).filter(EXPECTED[name][0])
        )

    with ThreadPoolExecutor(6) as pool:
        return dict(zip(EXPECTED, pool.map(run_query, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_rows(results, name):
    def round_floats(rows: list[tuple]) -> set[tuple]:
        return {
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    assert len(results[name]) == len(EXPECTED[name][1]) and round_floats(
        results[name]
    ) == round_floats(EXPECTED[name][1])
