"""Test that streaming queries match the batch results regardless of row order, failures and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.plain_sql import SqlStatementLibrary
from martwright.session import create_local_dataframe
from martwright.sources.catalog import ORDERS
from martwright.sources.raw import RawLayer
from martwright.streaming import journal, queries
from tests.comparing import assert_rows, assert_same_rows, run_sql
from tests.faults import stopped_at_commit
from tests.rows import make_order, create_raw_df, september, write_raw

NUM_BATCHES = 3

# For each stream: its input feeds and the table whose commit is interrupted to simulate a failure.
STREAMS = {
    "stream_landing_ingest": (["landing_records"], "raw_orders"),
    "stream_current_orders": (["raw_orders"], ""),
    "stream_hourly_purchases": (["raw_orders"], ""),
    "stream_item_quality": (["raw_order_items"], ""),
    "stream_fact_order_items": (["raw_orders", "raw_order_items"], ""),
    "stream_sales_daily": (["raw_orders", "raw_order_items"], ""),
}


def write_micro_batch(
    source_dir: str, input_dir: Path, feeds: list[str], batch_id: int
) -> None:
    """Write one slice of each feed's deterministically shuffled rows as a new Parquet file."""
    for feed in feeds:
        rows = pq.read_table(f"{source_dir}/{feed}.parquet")
        indices = random.Random(feed).sample(range(rows.num_rows), rows.num_rows)
        (input_dir / f"{feed}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.take(indices[batch_id::NUM_BATCHES]),
            input_dir / f"{feed}.parquet" / f"{batch_id}.parquet",
        )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_despite_out_of_order_rows_and_restarts(
    spark, untidy_dir, tmp_path, name
):
    (feeds, failing_table), input_dir, output_dir = (
        STREAMS[name],
        tmp_path / "inbox",
        tmp_path / "output",
    )

    def run_stream():
        return getattr(queries, name)(spark, str(input_dir), str(output_dir))

    write_micro_batch(untidy_dir, input_dir, feeds, 0)
    run_stream()
    write_micro_batch(untidy_dir, input_dir, feeds, 1)
    for after_commit in (False, True):
        with stopped_at_commit(output_dir / failing_table, after_commit):
            run_stream()
    write_micro_batch(untidy_dir, input_dir, feeds, 2)
    assert_same_rows(
        run_stream(), run_sql(untidy_dir, SqlStatementLibrary().statement(name))
    )


def newest(rows):
    return rows.groupBy("key").agg(F.max("number").alias("number"))


def test_journal_appends_without_rewriting_and_compacts_superseded_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "FAN_IN", 2)
    state_journal = journal.Journal(spark, str(tmp_path), ["key"], newest)
    snapshots = []
    for i in range(5):
        state_journal.append(
            create_local_dataframe(
                spark, [(None, i), (f"only in {i}", i)], "key string, number int"
            ),
            {},
        )
        snapshots.append(state_journal.table.read().select("key", "number"))

    unique_key_rows = [(f"only in {i}", i) for i in range(5)]
    assert_rows(snapshots[3], [(None, 3), *unique_key_rows[:4]])
    assert set(snapshots[3].inputFiles()) < set(snapshots[4].inputFiles())
    assert {Path(file).parent.name for file in snapshots[4].inputFiles()} == {
        "entry=4",
        "entry=5",
    }
    assert_rows(state_journal.read(), [(None, 4), *unique_key_rows])
    assert_rows(
        state_journal.earlier(create_local_dataframe(spark, [(None,)], "key string")),
        [(None, 3), (None, 4)],
    )


def test_point_lookup_scans_small_fraction_of_journal(spark, configure, tmp_path):
    state_journal = journal.Journal(spark, str(tmp_path), ["key"], newest)
    state_journal.append(
        spark.range(400_000).select(col("id").alias("key"), lit(1).alias("number")), {}
    )
    # Disable AQE because an adaptive plan would hide the scan node and its row count metric.
    configure({"spark.sql.adaptive.enabled": "false"})
    matched_df = state_journal.earlier(
        create_local_dataframe(spark, [(7,)], "key long")
    )
    assert matched_df.collect() == [(7, 1)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_stream_rejects_raw_folder_with_loaded_batches(spark, tmp_path):
    RawLayer(spark, str(tmp_path)).replace_batches(
        ORDERS, create_raw_df(spark, ORDERS, [make_order("o2")]), [september(1)]
    )
    with pytest.raises(ValueError, match="holds loaded batches"):
        queries.stream_current_orders(spark, str(tmp_path))


def test_stream_leaves_session_config_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    queries.stream_hourly_purchases(
        spark, write_raw(tmp_path, orders=[make_order("o1")])
    )
    assert spark.conf.getAll == original_conf and not any(
        "stateStore" in key for key in original_conf
    )
