"""Test redelivery of a published batch, from landing files to marts. The CSV records are synthetic."""

import pytest

from martwright.models.graph import MARTS
from martwright.plans.build import write_marts
from martwright.plans.daily import mark_published, reprocess_batch
from martwright.quality.changes import mart_changes
from martwright.session import create_local_dataframe
from martwright.sources.catalog import ORDERS, sources_by_file
from martwright.sources.raw import RawLayer
from tests.comparing import assert_rows
from tests.rows import (
    make_order_item,
    make_order,
    september,
    make_valid_history,
    write_batch,
    write_raw,
)


def test_reprocessing_reverts_or_deletes_removed_keys_once_all_mapped_files_exist(
    spark, tmp_path
):
    day = september(2)
    history = make_valid_history()
    file_name = "all orders+v2.csv"
    history["orders"] += [
        make_order("o1", status="canceled", day=day),
        make_order("o2", day=day),
    ]
    history["order_items"].append(make_order_item("o2", day=day))
    raw = RawLayer(spark, write_raw(tmp_path / "raw", **history))
    marts_dir = f"{tmp_path}/marts"
    write_marts(spark, raw.root, marts_dir)
    mark_published(spark, marts_dir, day)
    landing_dir = write_batch(
        tmp_path / "landing",
        day,
        orders=["not,mapped"],
        order_items=["o3,1,p1,s1,,5.00,1.00"],
    )
    reprocess_args = (
        spark,
        landing_dir,
        raw.root,
        marts_dir,
        day,
        {file_name: "raw_orders"},
    )
    count_cols = ["model", "added_cnt", "removed_cnt", "changed_cnt"]
    no_change = [(mart, 0, 0, 0) for mart in MARTS]

    assert_rows(reprocess_batch(*reprocess_args).select(count_cols), no_change)
    assert not raw.table(ORDERS).exists()

    (tmp_path / f"landing/dt={day}" / file_name).write_text(
        "header\no3,c1,shipped,2018-08-30,,,,\n"
    )
    assert_rows(
        reprocess_batch(*reprocess_args),
        [
            *(
                (mart, 1, 0, 0, 0, None)
                for mart in ("dim_customers", "dim_products", "dim_sellers")
            ),
            ("dim_date", 1827, 0, 0, 0, None),
            ("fact_orders", 2, 1, 1, 1, None),
            ("fact_order_items", 2, 1, 1, 0, 17),
            ("agg_orders", 2, 1, 1, 1, 17),
            ("agg_sales_daily", 1, 0, 0, 1, 17),
            ("agg_seller_monthly", 1, 0, 0, 1, 17),
        ],
    )
    lineage_df = (
        raw.newer_than(september(1)).read(ORDERS).select("source_file", "source_uri")
    )
    assert_rows(lineage_df, [(file_name, f"{landing_dir}/dt={day}/{file_name}")])
    assert_rows(reprocess_batch(*reprocess_args).select(count_cols), no_change)


def test_mart_changes_is_null_safe_and_ignores_lineage_columns(spark):
    schema = (
        "seller_key string, seller_city string, seller_state string, source_file string"
    )
    before_df = create_local_dataframe(
        spark, [(None, None, "SP", "a"), ("moved", "x", None, "a")], schema
    )
    after_df = create_local_dataframe(
        spark, [(None, None, "SP", "b"), ("moved", None, "x", "a")], schema
    )
    changes_df = mart_changes(
        spark, {"dim_sellers": before_df}, {"dim_sellers": after_df}
    )
    assert_rows(changes_df, [("dim_sellers", 2, 0, 0, 1, None)])
    assert_rows(
        mart_changes(spark, {}, {"dim_sellers": after_df}),
        [("dim_sellers", 2, 2, 0, 0, None)],
    )


@pytest.mark.parametrize(
    "file_tables",
    [
        {"a.csv": "raw_no"},
        {"a.csv": "raw_orders", "b.csv": "raw_orders"},
        {"sellers.csv": "raw_orders"},
    ],
)
def test_rejects_invalid_file_to_table_mappings(file_tables):
    with pytest.raises(ValueError):
        sources_by_file(file_tables)
