"""Streaming queries over the Parquet sources in `data_dir`. Each processes the available data and returns its result.

Tables and checkpoints are written to `output_dir`, or to a scratch directory if it is omitted. Reusing the same
`output_dir` resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, substring_index
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.numbers import cast_decimals_to_double
from martwright.operators.joins import union_all
from martwright.sources import landed
from martwright.sources.catalog import ORDER_ITEMS, ORDERS, SOURCES, Source
from martwright.sources.raw import RawLayer
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.table import Table
from martwright.streaming import marts, monitors
from martwright.streaming.ingest import ingest_records, quarantine_table
from martwright.streaming.runner import read_parquet_stream


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landing records and return the loaded and quarantined row counts per batch and source."""
    raw = RawLayer(spark, output_dir or create_scratch_folder(spark))
    records_df = read_parquet_stream(
        spark, landed.records_path(data_dir), landed.RECORDS_SCHEMA
    )
    ingest_records(records_df, data_dir, raw).awaitTermination()

    loaded_dfs = [
        raw.read(source).select("load_date", "source_file", lit(True))
        for source in SOURCES
    ]
    quarantined_df = (
        quarantine_table(raw).read().select("batch_date", "file_name", lit(False))
    )
    combined_df = union_all(
        df.toDF("batch_date", "file_name", "is_loaded")
        for df in [*loaded_dfs, quarantined_df]
    )
    counts_df = combined_df.groupBy("batch_date", "file_name").agg(
        count_if("is_loaded").alias("loaded_cnt"),
        count_if(~col("is_loaded")).alias("quarantined_cnt"),
    )
    source_name = substring_index("file_name", ".", 1).alias("source_name")
    return counts_df.select("batch_date", source_name, "loaded_cnt", "quarantined_cnt")


def stream_current_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current state of each order from a stream of order versions."""
    table = _run_stream_to_completion(
        marts.follow_current_orders, RawLayer(spark, data_dir), [ORDERS], output_dir
    )
    return marts.current_orders_journal(spark, table.path).read()


def stream_fact_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the order item fact table from the order and item streams, regardless of which arrives first."""
    table = _run_stream_to_completion(
        marts.follow_item_fact,
        RawLayer(spark, data_dir),
        [ORDERS, ORDER_ITEMS],
        output_dir,
    )
    return cast_decimals_to_double(
        marts.item_fact_journal(spark, table.path).read().drop("revision")
    )


def stream_sales_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily KPIs from the order and item streams, updating earlier dates as needed."""
    table = _run_stream_to_completion(
        marts.follow_sales_daily,
        RawLayer(spark, data_dir),
        [ORDERS, ORDER_ITEMS],
        output_dir,
    )
    return cast_decimals_to_double(table.read())


def stream_hourly_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct orders per purchase hour."""
    return _run_stream_to_completion(
        monitors.follow_hourly_purchases,
        RawLayer(spark, data_dir),
        [ORDERS],
        output_dir,
    ).read()


def stream_item_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null IDs, negative amounts and duplicate keys in the item stream per batch date."""
    table = _run_stream_to_completion(
        monitors.follow_item_quality,
        RawLayer(spark, data_dir),
        [ORDER_ITEMS],
        output_dir,
    )
    return cast_decimals_to_double(table.read())


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery],
    raw: RawLayer,
    sources: Sequence[Source],
    output_dir: str | None,
) -> Table:
    for table in map(raw.table, sources):
        if table.exists():
            # A batch load may overwrite an earlier batch, and a stream cannot retract rows.
            raise ValueError(
                f"{table.path} holds loaded batches, which a stream would miss; use the incremental runs"
            )
    path = output_dir or create_scratch_folder(raw.spark)
    stream_dfs = [
        read_parquet_stream(raw.spark, raw.export_path(source), source.raw_schema)
        for source in sources
    ]
    start_query(*stream_dfs, path).awaitTermination()
    return Table(raw.spark, path)
