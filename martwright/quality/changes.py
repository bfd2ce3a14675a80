"""Compare marts before and after a job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from martwright.functions.keys import packed
from martwright.models.graph import MART_KEYS
from martwright.operators.joins import union_all
from martwright.plans.warehouse import control_totals
from martwright.session import create_local_dataframe
from martwright.sources.catalog import LINEAGE_COLUMNS

_REPORT_SCHEMA = "model string, row_cnt long, added_cnt long, removed_cnt long, changed_cnt long, gmv_sum double"


def mart_changes(
    spark: SparkSession, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Report row count, GMV and the number of keys added, removed or changed since `before` for each mart in `after`.

    Comparisons are null-safe, including on keys, and ignore lineage columns.
    """
    empty_report = create_local_dataframe(spark, [], _REPORT_SCHEMA)
    if not after:
        return empty_report
    changes = union_all(
        _diff_by_key(mart, before.get(mart, df.filter("false")), df)
        for mart, df in after.items()
    )
    totals = union_all(control_totals(mart, df) for mart, df in after.items())
    return totals.join(changes, "model").select(*empty_report.columns)


def _diff_by_key(mart: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Count added, removed and changed keys, shuffling only the packed keys and a 64-bit hash of each row."""
    keys = MART_KEYS[mart]
    value_columns = [
        col(name) for name in after.columns if name not in (*keys, *LINEAGE_COLUMNS)
    ]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*value_columns, *(column.isNull() for column in value_columns))
    packed_keys = [
        packed(key).alias(key) if (key, "string") in after.dtypes else key
        for key in keys
    ]
    hashed_dfs = before.select(*packed_keys, row_hash.alias("old")), after.select(
        *packed_keys, row_hash.alias("new")
    )
    grouped = (
        hashed_dfs[0]
        .unionByName(hashed_dfs[1], allowMissingColumns=True)
        .groupBy(*keys)
    )
    return grouped.agg(F.max("old").alias("old"), F.max("new").alias("new")).agg(
        lit(mart).alias("model"),
        count_if(col("old").isNull()).alias("added_cnt"),
        count_if(col("new").isNull()).alias("removed_cnt"),
        count_if(col("old") != col("new")).alias("changed_cnt"),
    )
