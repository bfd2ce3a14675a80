"""Test querying the raw tables and all models through catalog views. The CSV records are synthetic."""

import pytest

from martwright.models import descriptions
from martwright.models.graph import MARTS, MODELS, VIEWS, Models
from martwright.plans.build import write_marts
from martwright.plans.incremental import update_warehouse
from martwright.plans.ingest import load_batch
from martwright.plans.queries import warehouse_sql_access
from martwright.plans.sql_access import RAW_TABLES, publish_database
from martwright.sources.catalog import ORDERS, SOURCES
from martwright.sources.raw import RawLayer
from tests.comparing import assert_rows, assert_same_rows, collect_tuples
from tests.faults import stopped_at_commit
from tests.rows import (
    make_order_item,
    make_order,
    september,
    make_valid_history,
    write_batch,
    write_raw,
)


def test_views_match_models_across_sessions_and_time_zones(
    spark, configure, untidy_dir, tmp_path
):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    raw = RawLayer(spark, f"{tmp_path}/raw")
    reader_session = spark.newSession()
    raw.link_history(untidy_dir)
    assert publish_database(spark, raw.root, f"{tmp_path}/marts", "history") == [
        *RAW_TABLES,
        *VIEWS,
    ]
    for source in SOURCES:
        assert_same_rows(
            reader_session.table(f"history.{source.table_name}"), raw.read(source)
        )
    for name in VIEWS:
        assert_same_rows(reader_session.table(f"history.{name}"), Models(raw)[name])
        assert (
            reader_session.catalog.getTable(f"history.{name}").description
            == descriptions.TABLE_DESCRIPTIONS[name]
        )
        comments = [
            (field.name, field.metadata["comment"])
            for field in reader_session.table(f"history.{name}").schema
        ]
        assert comments == [
            (column, descriptions.COLUMN_DESCRIPTIONS[column])
            for column in Models(raw)[name].columns
        ]


def test_loads_are_visible_immediately_but_marts_require_a_rebuild(spark, tmp_path):
    history = make_valid_history()
    history["order_items"] += [
        make_order_item("o1", price="20.00", day=september(2)),
        make_order_item("o1", 2, day=september(2)),
    ]
    report_df = warehouse_sql_access(
        spark, write_raw(tmp_path, **history), database="stages"
    )
    stats = {
        (stage, name): tuple(totals)
        for stage, name, *totals in collect_tuples(report_df)
    }

    assert {
        row.viewName for row in spark.newSession().sql("SHOW VIEWS IN stages").collect()
    } == {*RAW_TABLES, *MODELS}
    assert len(stats) == 3 * 28 and all(
        stats["loaded", mart] == stats["built", mart] for mart in MARTS
    )
    assert stats["built", "raw_order_items"] == (1, 11, september(1), None)
    assert stats["built", "raw_geolocation"] == (0, 9, None, None)
    assert stats["loaded", "stg_order_items"] == (3, 12, september(2), None)
    assert stats["loaded", "int_order_items_latest"] == (2, 12, september(2), None)
    assert stats["loaded", "fact_order_items"] == (1, 11, None, 11)
    assert stats["rebuilt", "fact_order_items"] == (2, 11, None, 32)
    assert stats["rebuilt", "agg_sales_daily"] == (1, 12, None, 32)


def test_jobs_refresh_views_and_interrupted_job_leaves_them_readable(spark, tmp_path):
    raw_dir = write_raw(tmp_path / "raw", **make_valid_history())
    marts_dir = f"{tmp_path}/marts"
    reader_session = spark.newSession()
    publish_database(spark, raw_dir, marts_dir, "jobs")
    write_marts(spark, raw_dir, marts_dir, marts=["fact_orders"])

    landing_dir = write_batch(
        tmp_path / "landing", september(1), orders=["o2,c1,shipped,2018-08-31,,,,"]
    )
    load_batch(spark, landing_dir, raw_dir, september(1))
    assert_rows(
        reader_session.sql("SELECT order_id FROM jobs.int_orders_latest"), [("o2",)]
    )
    with stopped_at_commit(f"{marts_dir}/fact_orders"):
        write_marts(spark, raw_dir, marts_dir, marts=["fact_orders"])
    assert_rows(reader_session.sql("SELECT order_id FROM jobs.fact_orders"), [("o1",)])
    update_warehouse(spark, raw_dir, marts_dir, september(1), {"fact_orders"})
    assert_rows(reader_session.sql("SELECT order_id FROM jobs.fact_orders"), [("o2",)])


def test_load_date_filter_prunes_other_partitions(spark, tmp_path):
    raw = RawLayer(
        spark,
        write_raw(
            tmp_path,
            orders=[make_order(f"o{day}", day=september(day)) for day in (1, 2, 3)],
        ),
    )
    raw.import_history(raw, [ORDERS])
    raw.register("pruned")
    latest_df = spark.sql(
        "SELECT order_id FROM pruned.raw_orders WHERE load_date > DATE '2018-09-02'"
    )
    for file in tmp_path.glob("raw_orders/*/load_date=2018-09-02/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    assert_rows(latest_df, [("o3",)])


def test_rejects_sql_injection_in_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        publish_database(spark, f"{tmp_path}/raw", f"{tmp_path}/marts", "a; b")
