"""Generate a data dictionary from the tables of a built warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, posexplode

from martwright.models.graph import MARTS
from martwright.operators.joins import union_all
from martwright.plans.warehouse import Warehouse
from martwright.quality.suite import SUITE
from martwright.session import create_local_dataframe

_ENTRY_SCHEMA = (
    "model string, column_no long, column_name string, data_type string, description string, checks string,"
    " model_description string, built_from string"
)


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each written mart, with its description, lineage, checks and null count."""
    marts = warehouse.written()
    if not marts:
        raise FileNotFoundError(f"There is no mart in {warehouse.root}")
    entries = []
    for mart, df in marts.items():
        mart_metadata = warehouse.table(mart).properties().get("description"), ",".join(
            MARTS[mart].inputs
        )
        for column_no, field in enumerate(df.schema, start=1):
            column_metadata = (
                field.dataType.simpleString(),
                field.metadata.get("comment"),
                _format_column_checks(mart, field.name),
            )
            entries.append(
                (mart, column_no, field.name, *column_metadata, *mart_metadata)
            )
    null_counts = union_all(_count_nulls(mart, df) for mart, df in marts.items())
    return create_local_dataframe(warehouse.spark, entries, _ENTRY_SCHEMA).join(
        null_counts, ["model", "column_no"]
    )


def _format_column_checks(mart: str, column: str) -> str:
    return ",".join(
        sorted(
            check.kind
            for check in SUITE
            if check.model == mart and (mart, column) in check.reads
        )
    )


def _count_nulls(mart: str, df: DataFrame) -> DataFrame:
    totals = df.agg(
        count("*").alias("row_cnt"), array(*map(count, df.columns)).alias("filled")
    )
    return totals.select(
        "row_cnt", posexplode("filled").alias("position", "filled")
    ).select(
        lit(mart).alias("model"),
        (col("position") + 1).alias("column_no"),
        "row_cnt",
        (col("row_cnt") - col("filled")).alias("null_cnt"),
    )
