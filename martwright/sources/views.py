"""Catalog views over stored tables, for SQL clients that do not use this library.

A view references the immutable folders of one commit, so it stays readable even if a later write fails. Each root
folder has a marker file per database that its tables are registered in, which jobs use to find the views to refresh.
"""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from martwright.sources import files
from martwright.sources.table import NULL_PARTITION, Table

log = logging.getLogger(__name__)


def register_database(spark: SparkSession, root: str, database: str) -> None:
    """Record that the tables in `root` are published in `database`, creating the database if it does not exist."""
    if not database.isidentifier():
        raise ValueError(
            f"A database name consists of letters, digits and underscores, unlike {database!r}"
        )
    location = files.qualify_path(spark, f"{root}/_catalog/{database}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(location)}"
    )
    if not files.exists(spark, f"{root}/_databases/{database}"):
        files.publish_text(spark, f"{root}/_databases/{database}", "")


def list_registered_databases(spark: SparkSession, root: str) -> list[str]:
    """Return the databases registered for `root` that exist in this session's catalog."""
    registered = [
        name
        for name in files.list_names(spark, f"{root}/_databases")
        if name.isidentifier()
    ]
    missing = [name for name in registered if not spark.catalog.databaseExists(name)]
    if missing:
        log.warning(
            "Views of %s are not renewed in %s, which this session's catalog lacks",
            root,
            ", ".join(missing),
        )
    return [name for name in registered if name not in missing]


def create_view(name: str, table: Table, schema: StructType) -> None:
    """Create or replace a view over the table's current files, with the columns and comments in `schema`."""
    comments = {field.name: field.metadata.get("comment", "") for field in schema}
    define_view(
        table.spark,
        name,
        table_query(table, schema),
        table.properties().get("description", ""),
        comments,
    )


def define_view(
    spark: SparkSession,
    name: str,
    query: str,
    description: str,
    comments: dict[str, str],
) -> None:
    """Create or replace a view with a description. `comments` maps each query column, in order, to its comment."""
    columns = ", ".join(
        f"{column} COMMENT {to_sql_literal(comment)}"
        for column, comment in comments.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({columns}) COMMENT {to_sql_literal(description)} AS {query}"
    )


def table_query(table: Table, schema: StructType) -> str:
    """Build a query that reads all of the table's current folders in a single scan. Partition filters skip files."""
    folders = [folder.removeprefix(f"{table.path}/") for folder in table.folders()]
    if not folders:
        return f"SELECT {', '.join(_cast_to_field_sql('NULL', field) for field in schema)} WHERE false"
    # Partition values are stored in folder names, not in the data files.
    partition_column = folders[0].partition("/")[2].partition("=")[0]
    raw_value_sql = (
        "substring_index(substring_index(_metadata.file_path, '=', -1), '/', 1)"
    )
    value_sql = (
        f"CASE WHEN {raw_value_sql} <> '{NULL_PARTITION}' THEN {raw_value_sql} END"
    )
    select_list = ", ".join(
        (
            _cast_to_field_sql(value_sql, field)
            if field.name == partition_column
            else field.name
        )
        for field in schema
    )
    return f"SELECT {select_list} FROM parquet.`{files.qualify_path(table.spark, table.path)}/{{{','.join(folders)}}}`"


def parquet_query(spark: SparkSession, path: str, schema: StructType) -> str:
    """Build a query that casts plain Parquet files to `schema`. Timestamps without a time zone are treated as UTC."""
    ntz_columns = {
        field.name
        for field in spark.read.parquet(path).schema
        if field.dataType == TimestampNTZType()
    }
    to_utc_sql = (
        "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {}))"
    )
    select_exprs = (
        _cast_to_field_sql(
            to_utc_sql.format(field.name) if field.name in ntz_columns else field.name,
            field,
        )
        for field in schema
    )
    return f"SELECT {', '.join(select_exprs)} FROM parquet.`{files.qualify_path(spark, path)}`"


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _cast_to_field_sql(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"
