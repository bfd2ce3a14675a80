"""Expose the raw tables and all models to SQL and BI tools through a single catalog database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.models.catalog_views import register_history
from martwright.models.graph import MODELS, VIEWS
from martwright.operators.joins import union_all
from martwright.plans.warehouse import Warehouse, control_totals
from martwright.session import run_concurrently
from martwright.sources.catalog import SOURCES
from martwright.sources.raw import RawLayer

RAW_TABLES = tuple(source.table_name for source in SOURCES)


def publish_database(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, database: str
) -> list[str]:
    """Publish the nine raw tables and the 19 models, and return the names that are currently queryable.

    This only needs to be called once. Later loads refresh the raw tables behind the staging and current-state views,
    and each job that writes a mart refreshes its view, or creates it on the first write.
    """
    marts = Warehouse(spark, warehouse_dir).register(database)
    register_history(RawLayer(spark, raw_dir), database)
    return [*RAW_TABLES, *VIEWS, *marts]


def summarise_relations(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, column count and, where available, latest load date and GMV of all 28 relations."""

    def summarise_relation(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        last_load_date = (
            F.max("load_date") if "load_date" in df.columns else lit(None).cast("date")
        )
        return control_totals(name, df, last_load_date.alias("last_load_date"))

    summary = union_all(
        run_concurrently(spark, summarise_relation, [*RAW_TABLES, *MODELS]).values()
    )
    return summary.select(
        col("model").alias("relation_name"),
        "row_cnt",
        "column_cnt",
        "last_load_date",
        "gmv_sum",
    )
