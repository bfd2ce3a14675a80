"""Data quality and profiling queries over the landed files and records in `data_dir`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.sources.inspection import detect_header_drift, infer_column_types
from martwright.sources.landed import read_landed_files, read_landed_records
from martwright.sources.landing import check_manifest
from martwright.sources.records import is_valid_by_regex, validate_records, with_fields

EXPECTED_BATCHES = tuple(date(2018, 10, day) for day in range(1, 10))


def batch_manifest_missing(
    spark: SparkSession, data_dir: str, batch_dates: Sequence[date] = EXPECTED_BATCHES
) -> DataFrame:
    """Return the source files missing from each expected batch."""
    return check_manifest(read_landed_files(spark, data_dir), batch_dates).report


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that would cause its file to be rejected, with the reason."""
    candidates_df = read_landed_records(spark, data_dir).filter(~is_valid_by_regex())
    invalid_df = validate_records(candidates_df).filter(col("reason").isNotNull())
    return invalid_df.select(
        "record_id",
        "batch_date",
        "file_name",
        "reason",
        "field_cnt",
        "bad_column",
        "record_text",
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every header position that differs from the declared schema."""
    return detect_header_drift(read_landed_files(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each landed column from its values."""
    return infer_column_types(
        read_landed_files(spark, data_dir),
        with_fields(read_landed_records(spark, data_dir)),
    )
