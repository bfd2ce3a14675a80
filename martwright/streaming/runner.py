"""Helpers for starting streaming queries that write micro-batches to tables exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martwright.sources import files
from martwright.sources.scratch import scratch_scope
from martwright.sources.table import Table

# Cap the micro-batch size so that a restart loses a bounded amount of work when processing a backlog.
MICRO_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 * 2**30)}

# Store state on disk unless the session overrides this. State never expires, so it would outgrow the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """Micro-batch identifier, committed to a table together with the rows to make replays idempotent."""

    stream: str
    batch_no: int

    def is_applied_to(self, table: Table) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        return table.properties().get(self.stream, -1) >= self.batch_no

    @property
    def properties(self) -> dict:
        """The table properties to commit with this micro-batch's rows."""
        return {self.stream: self.batch_no}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    rate_limit_options: Mapping[str, str] = MICRO_BATCH_LIMIT,
) -> DataFrame:
    """Read a Parquet file or directory as a streaming DataFrame."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{hadoop_path.getParent()}/{{{hadoop_path.getName()}}}"
    return spark.readStream.schema(schema).options(**rate_limit_options).parquet(path)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB for queries started in this context. They copy the session config, which is restored on exit."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, checkpointing under `output_dir`.

    With a `trigger_interval` such as "1 minute", the query keeps running; otherwise it processes the available data
    and stops. After a failure, Spark replays the last micro-batch with the same `MicroBatch` identifier, which
    `process_batch` commits together with its rows.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, MicroBatch(f"stream {query_id}", batch_id))

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.trigger(**trigger).foreachBatch(run_batch).start()
