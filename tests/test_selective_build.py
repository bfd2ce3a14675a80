"""Test building a selected layer or model while reusing the stored versions of the other marts."""

import pytest

from martwright.cli import main
from martwright.models.graph import AGGREGATES, CURRENT, MARTS, MODELS, select_models
from martwright.plans.build import build_selection, write_marts
from martwright.plans.queries import SELECTIVE_RUNS, warehouse_selective_build
from martwright.plans.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.rows import (
    make_order_item,
    make_order,
    september,
    make_valid_history,
    write_raw,
)


def test_layers_and_models_are_selected_in_build_order():
    assert select_models("dim_date", "intermediate") == [*CURRENT, "dim_date"]
    assert select_models("fact_orders", downstream=True) == ["fact_orders", *AGGREGATES]
    assert select_models("stg_sellers", downstream=True) == [
        "stg_sellers",
        "int_sellers_latest",
        "dim_sellers",
    ]
    with pytest.raises(ValueError, match="facts"):
        select_models("facts")


def test_successive_builds_validate_against_stored_marts(spark, tmp_path):
    # Order o2 references a customer missing from the dimension written by the first build.
    history = make_valid_history(SELECTIVE_RUNS[0][2])
    history["orders"].append(make_order("o2", by="c2", day=september(1)))
    history["order_items"].append(make_order_item("o1", 2, day=september(2)))

    run_outcomes = [
        dict.fromkeys(MARTS, ("pass", 0)),
        {"fact_orders": ("failed", 1)} | dict.fromkeys(AGGREGATES, ("skipped", None)),
        dict.fromkeys(CURRENT, ("pass", 0)) | {"int_orders_latest": ("warn", 1)},
        {"fact_order_items": ("pass", 0)},
        {"agg_orders": ("failed", 1)},
    ]
    initial_stats = dict.fromkeys(MARTS, (1, None)) | dict.fromkeys(
        ["fact_order_items", *AGGREGATES], (1, 11)
    )
    written_stats = [
        {"dim_date": (1827, None)},
        {"fact_orders": (2, None)},
        {},
        {"fact_order_items": (2, 22)},
    ]
    stored_stats, expected = dict.fromkeys(MODELS, (None, None)) | initial_stats, []
    for run_no, (outcomes, stats) in enumerate(
        zip(run_outcomes, [*written_stats, {"agg_orders": (2, 22)}]), start=1
    ):
        stored_stats |= stats
        expected += [
            (
                run_no,
                model,
                *outcomes.get(model, ("unselected", None)),
                *stored_stats[model],
            )
            for model in MODELS
        ]
    assert_rows(
        warehouse_selective_build(spark, write_raw(tmp_path, **history)), expected
    )


def test_facts_from_different_builds_keep_their_own_purchase_dates(spark, tmp_path):
    history = make_valid_history()
    warehouse = Warehouse(spark, f"{tmp_path}/marts")
    write_marts(
        spark,
        write_raw(tmp_path / "old", **history),
        warehouse.root,
        marts=MARTS.keys() - AGGREGATES.keys(),
    )
    history["orders"].append(make_order("o1", purchased="2018-07-15", day=september(2)))
    raw_dir = write_raw(tmp_path / "new", **history)

    assert build_selection(
        spark, raw_dir, warehouse.root, "fact_order_items", downstream=True
    ).succeeded
    marts = warehouse.written()
    date_col = "order_purchase_date_key"
    assert warehouse.table("fact_orders").version() == 1
    assert_rows(marts["fact_order_items"].select(date_col), [(20180715,)])
    assert_rows(marts["agg_orders"].select(date_col, "order_gmv"), [(20180830, 11)])
    assert_rows(
        marts["agg_sales_daily"].select(date_col, "gmv_sum", "orders_in_fact_cnt"),
        [(20180715, 11, None)],
    )
    assert_rows(
        marts["agg_seller_monthly"].select("year_month", "orders_cnt"), [(201807, 1)]
    )


@pytest.mark.parametrize(
    "command, flag", [("build", "--select"), ("refresh", "--mart")]
)
def test_cli_writes_only_the_selected_mart(spark, tmp_path, command, flag):
    raw_dir = write_raw(tmp_path / "raw", **make_valid_history())
    warehouse = Warehouse(spark, f"{tmp_path}/marts")
    assert (
        main(
            [
                command,
                "--raw",
                raw_dir,
                "--warehouse",
                warehouse.root,
                flag,
                "dim_sellers",
            ],
            spark,
        )
        == 0
    )
    assert list(warehouse.written()) == ["dim_sellers"]
