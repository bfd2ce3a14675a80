"""Test that each check type detects failures and that quality gates report the resulting status."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

from martwright.functions.numbers import ONE_CENT
from martwright.gate import WARN
from martwright.quality import checks
from martwright.quality.checks import run_checks
from martwright.quality.freshness import check_freshness
from martwright.quality.suite import SUITE
from martwright.session import create_local_dataframe
from martwright.sources.raw import RawLayer
from tests.comparing import assert_rows
from tests.rows import (
    at,
    make_customer,
    make_order_item,
    make_order,
    september,
    write_raw,
)


def test_suite_declares_every_check_once():
    assert (
        len({(check.model, check.kind, check.column) for check in SUITE})
        == len(SUITE)
        == 178
    )
    assert sum(check.severity == WARN for check in SUITE) == 7
    assert Counter(check.kind for check in SUITE) == {
        "not_null": 81,
        "accepted_range": 48,
        "relationships": 18,
        "unique_combination": 14,
        "unique": 8,
        "accepted_values": 6,
        "reconcile": 3,
    }


def test_each_check_type_reports_expected_failure_count(spark):
    rows = [
        ("a", 0),
        ("a", 1),
        ("a", 1),
        ("b", 5),
        ("B", 6),
        ("B", -1),
        (None, None),
        (None, None),
    ]
    model_dfs = {
        "child": create_local_dataframe(spark, rows, "id string, n int"),
        "parent": create_local_dataframe(
            spark, [("a", 1), ("a", 1), (None, None)], "id string, n long"
        ),
    }
    expected_failures = {
        checks.NotNull("child", "id"): 2,
        checks.Unique("child", "id"): 2,
        checks.UniqueCombination("child", "id,n"): 2,
        checks.AcceptedValues("child", "id", ("a", "b")): 1,
        checks.AcceptedRange("child", "n", 0, 5): 2,
        checks.AcceptedRange("parent", "n", high=1): 0,
        checks.References("child", "id", "parent", "id"): 3,
        checks.References("child", "n", "parent", "n"): 4,
    }
    report_df = run_checks(list(expected_failures), model_dfs).report.select(
        "model", "check_type", "column_name", "failures"
    )
    assert_rows(
        report_df,
        [
            (check.model, check.kind, check.column, count)
            for check, count in expected_failures.items()
        ],
    )


def test_reconciliation_tolerates_one_cent_but_not_two(spark):
    totals = [
        ("one", Decimal("2.01")),
        ("two", Decimal("2.02")),
        ("unpriced", Decimal(5)),
        ("bare", Decimal(5)),
    ]
    details = [*[("one", Decimal(1)), ("two", Decimal(1))] * 2, ("unpriced", None)]
    model_dfs = {
        "totals": create_local_dataframe(
            spark, totals, "id string, total decimal(18,2)"
        ),
        "details": create_local_dataframe(
            spark, details, "id string, amount decimal(18,2)"
        ),
    }
    gate = run_checks(
        [checks.Reconciles("totals", "total", "details", "amount", "id", ONE_CENT)],
        model_dfs,
    )
    assert_rows(gate.report.select("failures", "status"), [(1, "error")])


def test_quality_gate_fails_on_errors_but_not_warnings(spark):
    model_dfs = {"rows": create_local_dataframe(spark, [(None,)], "id string")}
    assert run_checks([checks.NotNull("rows", "id", severity=WARN)], model_dfs).passed()
    assert not run_checks([checks.NotNull("rows", "id")], model_dfs).passed()


def test_freshness_flags_exceeded_thresholds_and_empty_tables(spark, tmp_path):
    now = at(september(9))
    epsilon = timedelta(microseconds=1)
    raw_dir = write_raw(
        tmp_path,
        customers=[
            make_customer("c1", loaded=now - timedelta(hours=25)),
            make_customer("c2", day=september(2)),
        ],
        orders=[make_order("o1", loaded=now - timedelta(hours=25) - epsilon)],
        order_items=[make_order_item("o1", loaded=now - timedelta(hours=49) - epsilon)],
    )
    gate = check_freshness(RawLayer(spark, raw_dir), now)
    stale_tables = [
        "raw_order_items",
        "raw_order_payments",
        "raw_order_reviews",
        "raw_products",
        "raw_sellers",
    ]
    expected = [
        ("raw_customers", "pass"),
        ("raw_orders", "warn"),
        *((name, "error") for name in stale_tables),
    ]
    assert_rows(gate.report.select("table_name", "status"), expected)
    assert not gate.passed()
