"""Tests for CSV ingestion into the raw layer. All records, including the corrupt ones, are synthetic."""

import random
from decimal import Decimal

import pytest

from martwright.plans.ingest import (
    load_batch,
    load_batches,
    build_load_report,
    reload_batch,
    scan_source,
)
from martwright.session import create_local_dataframe
from martwright.sources.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    REVIEWS,
    SELLERS,
    SOURCES,
)
from martwright.sources.landing import LandingZone
from martwright.sources.raw import RawLayer
from martwright.sources.records import is_valid_by_regex, validate_records
from tests.comparing import assert_rows
from tests.faults import evict_cached_blocks, stopped_at_commit
from tests.rows import (
    at,
    make_customer,
    make_order_item,
    make_order,
    september,
    make_valid_history,
    write_batch,
    write_raw,
)

DAY = september(1)
CUSTOMER_RECORD = 'c1,u1,01310,"santos, centro",SP'
ITEM_RECORD = "o1,1,p1,s1,2018-09-05 03:00:00,129.90,"


@pytest.fixture
def raw(spark, tmp_path) -> RawLayer:
    return RawLayer(spark, f"{tmp_path}/raw")


def test_rerun_after_failure_loads_typed_rows_once_with_lineage(spark, tmp_path, raw):
    landing_dir = write_batch(
        tmp_path / "landing",
        DAY,
        customers=[CUSTOMER_RECORD],
        order_items=[ITEM_RECORD, ITEM_RECORD],
    )
    with stopped_at_commit(raw.table(ORDER_ITEMS).path):
        load_batch(spark, landing_dir, raw.root, DAY)
    assert load_batch(spark, landing_dir, raw.root, DAY).is_complete

    lineage = DAY, "customers.csv", f"{landing_dir}/dt={DAY}/customers.csv"
    assert_rows(
        raw.read(CUSTOMERS).drop("ingestion_ts"),
        [("c1", "u1", "01310", "santos, centro", "SP", *lineage)],
    )
    expected_item = "o1", 1, "p1", "s1", at(september(5)), Decimal("129.90"), None
    assert_rows(
        raw.read(ORDER_ITEMS).select(*ORDER_ITEMS.columns),
        [expected_item, expected_item],
    )
    assert all(raw.table(source).exists() for source in SOURCES)
    assert all(
        f"/load_date={DAY}/" in file for file in raw.read(CUSTOMERS).inputFiles()
    )


def test_each_batch_loads_until_first_error(spark, tmp_path, raw):
    landing_dir = tmp_path / "landing"
    write_batch(
        landing_dir,
        september(1),
        customers=[CUSTOMER_RECORD],
        orders=None,
        sellers=None,
    )
    write_batch(
        landing_dir,
        september(3),
        customers=[CUSTOMER_RECORD],
        order_items=[ITEM_RECORD, ITEM_RECORD.replace("129.90", '"129,90"')],
    )
    write_batch(landing_dir, september(4), order_items=[ITEM_RECORD])
    load_results = load_batches(
        spark, str(landing_dir), raw.root, [september(day) for day in range(1, 5)]
    )

    incomplete, empty, failed, successful = load_results
    assert incomplete.problem.endswith("lacks orders.csv, sellers.csv")
    assert set(incomplete.statuses.values()) == {"incomplete_batch"} and set(
        empty.statuses.values()
    ) == {"empty_batch"}
    assert list(failed.statuses.values()) == [
        "loaded",
        "loaded",
        "failed",
        *["skipped"] * 6,
    ]
    assert (
        "order_items.csv has 1 bad record(s), such as: bad_value in price"
        in failed.problem
    )
    assert successful.is_complete
    loaded_df = build_load_report(raw, load_results).filter("rows_loaded > 0")
    assert_rows(
        loaded_df,
        [
            (september(3), "customers", "loaded", 1),
            (september(4), "order_items", "loaded", 1),
        ],
    )


def test_reload_replaces_one_batch_and_skips_missing_or_invalid_files(
    spark, tmp_path, raw
):
    history = make_valid_history(DAY) | {
        "customers": [make_customer("c1")],
        "orders": [make_order("dropped"), make_order("later", day=september(2))],
        "order_items": [
            make_order_item("dropped"),
            make_order_item("later", day=september(2)),
        ],
    }
    write_raw(tmp_path / "raw", **history)
    landing_dir = write_batch(
        tmp_path / "landing",
        DAY,
        orders=["sent,c1,,,,,,"],
        sellers=["too,short"],
        customers=None,
    )

    replaced_sources = reload_batch(
        spark, landing_dir, raw.root, DAY, [CUSTOMERS, ORDER_ITEMS, ORDERS, SELLERS]
    )
    assert replaced_sources == [ORDER_ITEMS, ORDERS]
    assert_rows(
        raw.read(ORDERS).select("order_id", "load_date"),
        [("sent", DAY), ("later", september(2))],
    )
    assert_rows(raw.read(ORDER_ITEMS).select("order_id"), [("later",)])
    assert raw.read(SELLERS).count() == raw.read(CUSTOMERS).count() == 1


@pytest.mark.parametrize(
    "split_bytes", ["128m", "300"], ids=["one split", "many splits"]
)
def test_multiline_fields_are_preserved_across_splits_and_cache_eviction(
    spark, configure, tmp_path, split_bytes
):
    rng = random.Random(4)
    fragments = ["\n", "\r\n", '"', ",", "\\", "ótimo ", "🙂", '"\n"']
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(60)]
    texts += ["plain"] * 40 + ["a line without quotes\n" * 50]
    records = [
        'r{},o1,5,,"{}",'.format(index, text.replace('"', '""'))
        for index, text in enumerate(texts)
    ]
    landing_dir = write_batch(tmp_path / "landing", DAY, order_reviews=records)

    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    expected = [(f"r{index}", text) for index, text in enumerate(texts)]
    with LandingZone(spark, landing_dir).open([DAY], [REVIEWS]) as delivery:
        configure({"spark.sql.files.maxPartitionBytes": "128m"})
        evict_cached_blocks(spark)
        assert_rows(
            delivery.rows(REVIEWS).select("review_id", "review_message"), expected
        )


def test_scan_rejects_and_logs_file_with_unclosed_quote(spark, tmp_path, caplog):
    write_batch(
        tmp_path / "landing",
        september(1),
        sellers=["s1,01310,santos,SP", 's2,01310,"santos,SP', "s3,,,"],
    )
    landing_dir = write_batch(
        tmp_path / "landing", september(2), sellers=["s4,01310,santos,SP"]
    )
    assert_rows(
        scan_source(spark, landing_dir, SELLERS, f"{tmp_path}/scan").select(
            "seller_id"
        ),
        [("s4",)],
    )
    assert (
        "dt=2018-09-01/sellers.csv has 2 bad record(s), such as: unclosed_quote"
        in caplog.text
    )


@pytest.mark.parametrize(
    "split_bytes", ["128m", "2000"], ids=["one split", "many splits"]
)
def test_quotes_are_validated_by_position_regardless_of_distance(
    spark, configure, tmp_path, split_bytes
):
    middle_lines = ["s2,01310,santos,SP"] * 300
    valid = ('s1,01310,"santos', 'centro",SP')
    opens_mid_field = ('s1,01310,san"tos', 'centro",SP')
    closes_mid_field = ('s1,01310,"santos', 'cen"tro,SP')
    too_many_fields = ('s1,01310,"santos', 's3",1,santos,SP')
    for day, (first_line, last_line) in enumerate(
        [valid, opens_mid_field, closes_mid_field, too_many_fields], 1
    ):
        write_batch(
            tmp_path, september(day), sellers=[first_line, *middle_lines, last_line]
        )

    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    with LandingZone(spark, str(tmp_path)).open(
        map(september, range(1, 5)), [SELLERS]
    ) as delivery:
        assert sorted(day for day, _ in delivery.refused) == [
            september(2),
            september(3),
            september(4),
        ]
        assert all(
            message.endswith("302 bad record(s), such as: stray_quote")
            for message in delivery.refused.values()
        )
        assert_rows(
            delivery.rows(SELLERS).select("seller_city"),
            [("\n".join(["santos", *middle_lines, "centro"]),)],
        )


def test_regex_fast_path_accepts_only_valid_records(spark):
    numbers = [
        "0",
        "-7",
        "1.5",
        "1.505",
        "1.",
        "1e3",
        "٣",
        *("9" * digits for digits in (16, 17, 18, 19, 400)),
    ]
    days = [
        f"2018-{month:02}-{day:02} 00:00:00"
        for month in range(14)
        for day in (0, 28, 29, 30, 31, 32)
    ]
    timestamps = [
        "2016-02-29 23:59:59",
        "2018-01-01 24:00:00",
        "2018-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    values = [
        *numbers,
        *days,
        *timestamps,
        "1582-10-10 00:00:00",
        "",
        " 1",
        "1\n",
        "a,b",
        'a"b',
        'a""b',
        '"',
    ]
    records = [
        (
            source.file_name,
            ",".join(
                field if index == field_index else ""
                for index in range(len(source.columns))
            ),
        )
        for source in SOURCES
        for field_index in range(len(source.columns))
        for field in (*values, *(f'"{value}"' for value in values))
    ]
    df = create_local_dataframe(
        spark,
        [*records, (ORDER_ITEMS.file_name, ITEM_RECORD)],
        "file_name string, record_text string",
    )
    fast_path_rows = (
        validate_records(df.filter(is_valid_by_regex()))
        .select("record_text", "reason")
        .collect()
    )
    assert (ITEM_RECORD, None) in fast_path_rows and not [
        row for row in fast_path_rows if row.reason
    ]


def test_scan_reads_directory_of_part_files(spark, tmp_path):
    landing_dir = write_batch(tmp_path / "landing", DAY, sellers=None)
    (parts_dir := tmp_path / f"landing/dt={DAY}/sellers.csv").mkdir()
    for seller in ("s1", "s2"):
        (parts_dir / f"part-{seller}").write_text(f'a,b,c,d\n{seller},,"two\nlines",\n')
    cities_df = scan_source(spark, landing_dir, SELLERS, f"{tmp_path}/scan").select(
        "seller_id", "seller_city"
    )
    assert_rows(cities_df, [("s1", "two\nlines"), ("s2", "two\nlines")])


def test_trailing_carriage_return_is_stripped_only_when_header_uses_crlf(
    spark, tmp_path
):
    landing_dir = write_batch(
        tmp_path / "landing", september(1), sellers=["s1,,,kept\r"]
    )
    write_batch(tmp_path / "landing", september(2))
    (tmp_path / "landing/dt=2018-09-02/sellers.csv").write_bytes(
        b'a,b,c,d\r\ns2,,,SP\r\ns3,,,"two\r\nlines"\r\n'
    )
    states_df = scan_source(spark, landing_dir, SELLERS, f"{tmp_path}/scan").select(
        "seller_id", "seller_state"
    )
    assert_rows(states_df, [("s1", "kept\r"), ("s2", "SP"), ("s3", "two\r\nlines")])


def test_linked_history_is_extended_without_copying(spark, tmp_path, raw):
    raw.link_history(
        write_raw(
            tmp_path / "export",
            orders=[make_order("old"), make_order("redelivered", day=september(2))],
        )
    )
    first_batch = raw.as_of(DAY).deliveries(ORDERS)
    for day in (2, 3):
        landing_dir = write_batch(
            tmp_path / "landing", september(day), orders=[f"new on {day},c1,,,,,,"]
        )
        reload_batch(spark, landing_dir, raw.root, september(day), [ORDERS])
    assert_rows(
        raw.read(ORDERS).select("order_id"), [("old",), ("new on 2",), ("new on 3",)]
    )
    assert raw.table(ORDERS).read().count() == 2
    assert raw.as_of(DAY).deliveries(ORDERS) == first_batch != raw.deliveries(ORDERS)
