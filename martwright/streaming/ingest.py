"""Streaming ingestion of CSV records into the raw layer."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from martwright.session import run_concurrently
from martwright.sources.catalog import SOURCES, Source
from martwright.sources.raw import RawLayer
from martwright.sources.records import validate_records, to_raw_rows
from martwright.sources.table import Table
from martwright.streaming.runner import MicroBatch, start_foreach_batch

# Compact an older date partition once this many micro-batches have appended to it.
COMPACTION_FOLDER_THRESHOLD = 16


def quarantine_table(raw_layer: RawLayer) -> Table:
    """Return the table of rejected records, each with its text, `reason`, `field_cnt` and `bad_column`."""
    return Table(raw_layer.spark, f"{raw_layer.root}/quarantine", "batch_date")


def ingest_records(
    records_df: DataFrame,
    landing_dir: str,
    raw_layer: RawLayer,
    every: str | None = None,
) -> StreamingQuery:
    """Stream valid records to their raw tables, with lineage columns, and invalid records to the quarantine table.

    Unlike the batch load, this does not wait for a complete batch, and it accepts or rejects each record individually.
    """

    def process_batch(validated_df: DataFrame, batch: MicroBatch) -> None:
        loaded_at = datetime.now(UTC)
        is_valid = col("reason").isNull()

        def append_records(source: Source | None) -> None:
            if source is None:
                table = quarantine_table(raw_layer)
                df = validated_df.filter(~is_valid).drop("fields")
            else:
                table = raw_layer.table(source)
                df = to_raw_rows(
                    validated_df.filter(is_valid), source, landing_dir, loaded_at
                )
            if not batch.is_applied_to(table):
                table.append(df, batch.properties)
            table.compact(COMPACTION_FOLDER_THRESHOLD)
            if source is not None:
                raw_layer.renew_view(source)

        validated_df.persist()
        try:
            run_concurrently(
                validated_df.sparkSession, append_records, [*SOURCES, None]
            )
        finally:
            validated_df.unpersist()

    return start_foreach_batch(
        validate_records(records_df), process_batch, raw_layer.root, every
    )
