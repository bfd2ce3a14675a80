"""Readers for landing tables, for platforms that ingest individual records instead of using a landing directory."""

from pyspark.sql import DataFrame, SparkSession

FILES_SCHEMA = "file_uri string, batch_date date, file_name string, header_line string, arrived_ts timestamp"
RECORDS_SCHEMA = (
    "record_id bigint, batch_date date, file_name string, record_text string"
)


def records_path(data_dir: str) -> str:
    """Return the path to the landing records table."""
    return f"{data_dir}/landing_records.parquet"


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files table: one row per landed file, including its header line."""
    return spark.read.schema(FILES_SCHEMA).parquet(f"{data_dir}/landing_files.parquet")


def read_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing records table: one row per CSV record in each landed file."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(records_path(data_dir))
