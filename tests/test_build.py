"""Tests for warehouse builds: data quality gates, persisted tables and the daily pipeline from landing to marts."""

from datetime import date

import pytest

from martwright.cli import main
from martwright.models import descriptions
from martwright.models.graph import AGGREGATES, LAYERS, MARTS, MODELS
from martwright.plain_sql import SqlStatementLibrary
from martwright.plans.build import refresh_warehouse
from martwright.plans.daily import run_daily
from martwright.plans.queries import BUILD_RUNS, warehouse_build
from martwright.plans.warehouse import Warehouse
from martwright.quality.queries import warehouse_catalog
from martwright.registry import discover_queries
from martwright.sources.catalog import ORDER_ITEMS
from martwright.sources.raw import RawLayer
from tests.comparing import assert_rows, assert_same_rows, run_sql, collect_tuples
from tests.faults import stopped_at_commit
from tests.rows import (
    make_customer,
    make_order_item,
    make_order,
    september,
    make_valid_history,
    write_batch,
    write_raw,
)


def test_errors_skip_downstream_models_and_preserve_their_rows(spark, tmp_path):
    passing_date = september(1)
    stale_date = september(4)
    failing_date = september(5)
    second_batch = make_valid_history(failing_date) | {
        "customers": [make_customer("c1", state="XX", day=failing_date)],
        "orders": [make_order("o2", day=failing_date)],
        "order_items": [make_order_item("o2", price="-1.00", day=failing_date)],
    }
    raw_dir = write_raw(
        tmp_path,
        **{
            name: rows + second_batch[name]
            for name, rows in make_valid_history(passing_date).items()
        },
    )

    initial_counts = dict.fromkeys(MARTS, 1) | {"dim_date": 1827}
    final_counts = initial_counts | {"fact_orders": 2, "fact_order_items": 2}
    final_statuses = {
        "dim_customers": "warn",
        "fact_order_items": "failed",
    } | dict.fromkeys(AGGREGATES, "skipped")
    assert_rows(
        warehouse_build(
            spark, raw_dir, run_dates=[passing_date, stale_date, failing_date]
        ),
        [
            *(
                (passing_date, model, "pass", initial_counts.get(model))
                for model in MODELS
            ),
            *(
                (stale_date, model, "stale", initial_counts.get(model))
                for model in MODELS
            ),
            *(
                (
                    failing_date,
                    model,
                    final_statuses.get(model, "pass"),
                    final_counts.get(model),
                )
                for model in MODELS
            ),
        ],
    )


def test_sample_history_builds_match_reference_sql(spark, sample_dir):
    passing_date, stale_date, failing_date = BUILD_RUNS
    row_counts = {
        mart: run_sql(
            sample_dir, SqlStatementLibrary().statement(mart, str(passing_date))
        ).num_rows
        for mart in MARTS
    }
    expected = [(stale_date, model, "stale", row_counts.get(model)) for model in MODELS]
    for run_date in (passing_date, failing_date):
        for model, status in get_reference_statuses(sample_dir, run_date).items():
            if model in MARTS and status != "skipped":
                row_counts[model] = run_sql(
                    sample_dir, SqlStatementLibrary().statement(model, str(run_date))
                ).num_rows
            expected.append((run_date, model, status, row_counts.get(model)))
    assert_rows(warehouse_build(spark, sample_dir), expected)


def get_reference_statuses(data_dir: str, run_date: date) -> dict[str, str]:
    report_sql = SqlStatementLibrary().statement("dq_suite_report", str(run_date))
    checks_sql = SqlStatementLibrary().statement("declared_checks")
    check_results = collect_tuples(
        run_sql(
            data_dir,
            f"SELECT model, rule, status FROM ({report_sql}) NATURAL JOIN ({checks_sql})",
        )
    )
    statuses = {}
    for layer in LAYERS:
        blocked_models = [
            name
            for name in layer
            if {statuses[upstream] for upstream in layer[name].inputs}
            & {"failed", "skipped"}
        ]
        statuses |= dict.fromkeys(blocked_models, "skipped")
        for name in layer.keys() - blocked_models:
            check_statuses = {
                status
                for model, parent, status in check_results
                if model == name and statuses.get(parent) != "skipped"
            }
            statuses[name] = (
                "failed"
                if "error" in check_statuses
                else "warn" if "warn" in check_statuses else "pass"
            )
    return statuses


def test_daily_run_resumes_and_never_publishes_partial_batch(spark, tmp_path):
    # The records are synthetic. The second batch fails after its order items have been loaded.
    first_date = september(1)
    second_date = september(2)
    item_template = "o1,{},p1,s1,,10.00,1.00"
    write_batch(
        tmp_path / "landing",
        first_date,
        orders=["o1,c1,shipped,2018-08-30,,,,"],
        order_items=[item_template.format(1)],
    )
    landing_dir = write_batch(
        tmp_path / "landing",
        second_date,
        orders=["too,short"],
        order_items=[item_template.format(2)],
    )
    raw = RawLayer(spark, f"{tmp_path}/raw")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    with stopped_at_commit(warehouse.table("fact_orders").path):
        run_daily(spark, landing_dir, raw.root, warehouse.root)
    assert run_daily(spark, landing_dir, raw.root, warehouse.root) == {
        first_date: "published",
        second_date: "not_loaded",
    }
    assert run_daily(spark, landing_dir, raw.root, warehouse.root, [first_date]) == {
        first_date: "already_published"
    }
    assert_rows(
        raw.read(ORDER_ITEMS).select("order_item_id", "load_date"),
        [(1, first_date), (2, second_date)],
    )
    assert_rows(
        warehouse.table("agg_sales_daily").read().select("items_cnt", "gmv_sum"),
        [(1, 11)],
    )

    write_batch(tmp_path / "landing", first_date)
    assert run_daily(spark, landing_dir, raw.root, warehouse.root, [first_date]) == {
        first_date: "published"
    }
    assert_rows(
        raw.read(ORDER_ITEMS).select("order_item_id", "load_date"), [(2, second_date)]
    )
    assert (
        warehouse.table("fact_order_items").read().filter("order_item_id = 1").isEmpty()
    )


@pytest.fixture(scope="module")
def warehouse_dir(spark, untidy_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    refresh_warehouse(spark, untidy_dir, output_dir)
    return output_dir


def test_all_models_are_registered_as_views(spark, warehouse_dir):
    assert all(spark.catalog.tableExists(model) for model in MODELS)
    assert all(
        warehouse_dir in file for file in spark.table("fact_orders").inputFiles()
    )


@pytest.mark.parametrize(
    "name", ["star_sales_cube", "top_products_by_category", "dq_aggregate_checks"]
)
def test_mart_queries_do_not_require_raw_history(
    spark, untidy_dir, warehouse_dir, tmp_path, name
):
    result_df = discover_queries()[name](spark, str(tmp_path), warehouse_dir)
    assert_same_rows(
        result_df, run_sql(untidy_dir, SqlStatementLibrary().statement(name))
    )


@pytest.mark.parametrize("name", ["reconcile_agg_orders", "reconcile_sales_daily"])
def test_fresh_warehouse_reconciles_with_raw_history(
    spark, untidy_dir, warehouse_dir, name
):
    assert_rows(discover_queries()[name](spark, untidy_dir, warehouse_dir), [])


def test_catalog_lists_descriptions_and_counts_for_every_column(
    spark, untidy_dir, warehouse_dir
):
    expected = []
    for mart in MARTS:
        table = run_sql(untidy_dir, SqlStatementLibrary().statement(mart))
        table_metadata = mart, descriptions.TABLE_DESCRIPTIONS[mart], table.num_rows
        expected += [
            (
                *table_metadata,
                name,
                descriptions.COLUMN_DESCRIPTIONS[name],
                table[name].null_count,
            )
            for name in table.schema.names
        ]
    catalog = warehouse_catalog(spark, untidy_dir, warehouse_dir).toArrow()
    actual = catalog.select(
        [
            "model",
            "model_description",
            "row_cnt",
            "column_name",
            "description",
            "null_cnt",
        ]
    )
    assert sorted(collect_tuples(actual)) == sorted(expected)
    column_checks = collect_tuples(
        catalog.select(["model", "built_from", "column_name", "checks"])
    )
    assert (
        "dim_sellers",
        "int_sellers_latest",
        "seller_id",
        "not_null,unique",
    ) in column_checks


def test_check_command_fails_only_for_models_with_errors(
    spark, untidy_dir, warehouse_dir, capsys
):
    command = ["check", "--raw", untidy_dir, "--warehouse", warehouse_dir, "--model"]
    assert main([*command, "dim_date"], spark) == 0
    assert main([*command, "dim_sellers"], spark) == 1
    assert "seller_id" in capsys.readouterr().out


def test_registered_marts_are_queryable_with_sql_and_have_descriptions(
    spark, warehouse_dir, tmp_path
):
    spark.sql(f"CREATE DATABASE analytics LOCATION '{tmp_path}'")
    assert (
        main(
            ["register", "--warehouse", warehouse_dir, "--database", "analytics"], spark
        )
        == 0
    )
    stored_df = Warehouse(spark, warehouse_dir).table("dim_sellers").read()
    assert_same_rows(spark.sql("SELECT * FROM analytics.dim_sellers"), stored_df)
    assert (
        spark.catalog.getTable("analytics.dim_sellers").description
        == descriptions.TABLE_DESCRIPTIONS["dim_sellers"]
    )
    comments = {
        column.name: column.description
        for column in spark.catalog.listColumns("analytics.dim_sellers")
    }
    assert comments == {
        name: descriptions.COLUMN_DESCRIPTIONS[name] for name in stored_df.columns
    }
