"""Tests for CLI commands and exit codes. All CSV records are synthetic."""

import pytest

from martwright.cli import main
from tests.comparing import assert_rows
from tests.rows import september, make_valid_history, write_batch, write_raw


def test_loaded_batch_can_be_queried(spark, tmp_path, capsys):
    landing_dir = write_batch(
        tmp_path / "landing", september(1), sellers=["s1,01310, Santos ,sp"]
    )
    raw_dir = f"{tmp_path}/raw"
    output_dir = f"{tmp_path}/output"
    assert (
        main(["load", "--landing", landing_dir, "--raw", raw_dir, "2018-09-01"], spark)
        == 0
    )
    assert (
        main(["load", "--landing", landing_dir, "--raw", raw_dir, "2018-09-02"], spark)
        == 1
    )
    assert "lacks customers.csv" in capsys.readouterr().out

    assert (
        main(
            ["query", "int_sellers_latest", "--raw", raw_dir, "--output", output_dir],
            spark,
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(output_dir).select("seller_city", "seller_state"),
        [("santos", "SP")],
    )


def test_inspect_reports_errors_that_would_fail_load(spark, tmp_path, capsys):
    landing_dir = write_batch(
        tmp_path, september(1), orders=None, order_payments=["o1,1,voucher,n/a,1.00"]
    )
    (tmp_path / "dt=2018-09-01/sellers.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_state,seller_city\n"
    )
    assert main(["inspect", "--landing", landing_dir, "2018-09-01"], spark) == 1
    stdout = capsys.readouterr().out
    assert all(error in stdout for error in ("missing_file", "moved", "bad_value"))


def test_stale_sources_abort_build_before_writing(spark, tmp_path):
    raw_dir = write_raw(tmp_path / "raw", **make_valid_history())
    warehouse_dir = tmp_path / "warehouse"
    assert main(["freshness", "--raw", raw_dir, "--at", "2018-09-02T12:00"], spark) == 0
    assert (
        main(
            [
                "build",
                "--raw",
                raw_dir,
                "--warehouse",
                str(warehouse_dir),
                "--at",
                "2018-09-04T00:00",
            ],
            spark,
        )
        == 1
    )
    assert not warehouse_dir.exists()


def test_query_rejects_unsupported_directory_option(spark):
    with pytest.raises(SystemExit, match="does not take"):
        main(["query", "stg_orders", "--raw", "raw", "--state", "state"], spark)


def test_help_lists_queries_with_parameters_and_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "source_freshness(at)\n      How long before" in capsys.readouterr().out


def test_query_accepts_date_parameters_from_cli(spark, tmp_path):
    raw_dir = write_raw(tmp_path / "raw", **make_valid_history())
    output_dir = f"{tmp_path}/output"
    main(
        [
            "query",
            "source_freshness",
            "--raw",
            raw_dir,
            "--set",
            "at",
            "2018-09-01T05:00",
            "--output",
            output_dir,
        ],
        spark,
    )
    assert_rows(spark.read.parquet(output_dir).select("age_hours").distinct(), [(2,)])
