"""Backfill-style run sequences over the raw tables in `data_dir`. Each run reads the batches up to its run date.

Tables are written to `output_dir`, or to a scratch folder if it is not set.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martwright.functions.numbers import cast_decimals_to_double
from martwright.models.dimensions import LOAD_MONTH
from martwright.models.facts import MONTH
from martwright.models.graph import MARTS
from martwright.operators.joins import union_all
from martwright.plans import incremental
from martwright.plans.build import (
    build_selection,
    build_warehouse,
    refresh_warehouse,
    write_marts,
)
from martwright.plans.daily_sales import replay_daily_merges
from martwright.plans.sql_access import publish_database, summarise_relations
from martwright.plans.warehouse import Warehouse, control_totals
from martwright.session import create_local_dataframe
from martwright.sources.catalog import CUSTOMERS
from martwright.sources.raw import RawLayer
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.table import Table

BUILD_RUNS = (date(2018, 1, 1), date(2018, 9, 9), date(2018, 10, 1))
DAILY_RUNS = (
    date(2018, 9, 24),
    date(2018, 9, 25),
    date(2018, 9, 28),
    date(2018, 10, 1),
)
CATCH_UP_RUNS = (date(2018, 9, 1), date(2018, 9, 15), date(2018, 10, 1))
INGESTION_CUTOFFS = (
    datetime(2018, 8, 10, tzinfo=UTC),
    datetime(2018, 9, 20, tzinfo=UTC),
)
BUILD_TIME = time(6, tzinfo=UTC)

# Per build: the layer or model, whether to include downstream models, and the as-of date (None for all batches).
SELECTIVE_RUNS = (
    ("marts", False, date(2018, 1, 1)),
    ("fact_orders", True, date(2018, 9, 1)),
    ("intermediate", False, None),
    ("fact_order_items", False, None),
    ("agg_orders", False, None),
)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = BUILD_RUNS,
) -> DataFrame:
    """Run validated builds into one warehouse, and report each model's status and row count after every run."""
    warehouse = Warehouse(spark, output_dir or create_scratch_folder(spark))
    statuses = []
    row_counts = [
        create_local_dataframe(
            spark, [], "run_date date, model string, stored_rows long"
        )
    ]
    for day in run_dates:
        build = build_warehouse(
            spark,
            data_dir,
            warehouse.root,
            datetime.combine(day, BUILD_TIME),
            as_of=day,
        )
        statuses += [(day, model, status) for model, status in build.statuses.items()]
        row_counts += [
            df.agg(
                lit(day).alias("run_date"),
                lit(mart).alias("model"),
                count("*").alias("stored_rows"),
            )
            for mart, df in warehouse.written().items()
        ]
    report = create_local_dataframe(
        spark, statuses, "run_date date, model string, status string"
    )
    return report.join(union_all(row_counts), ["run_date", "model"], "left")


def warehouse_selective_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one layer or model at a time, and report each model's check results and totals after every run."""
    warehouse = Warehouse(spark, output_dir or create_scratch_folder(spark))
    results, totals = [], []
    for run_no, (selector, downstream, day) in enumerate(SELECTIVE_RUNS, start=1):
        build = build_selection(
            spark, data_dir, warehouse.root, selector, downstream=downstream, as_of=day
        )
        versions = {mart: warehouse.table(mart).version() for mart in MARTS}
        # Tables that this build did not change already have control totals.
        seen_versions = {(model, version) for _, model, _, _, version in results}
        for mart, df in warehouse.written(
            mart for mart in MARTS if (mart, versions[mart]) not in seen_versions
        ).items():
            totals.append(
                control_totals(mart, df, lit(versions[mart]).alias("version"))
            )
        for model, status in build.statuses.items():
            results.append(
                (run_no, model, status, build.failures(model), versions.get(model))
            )
    report = create_local_dataframe(
        spark,
        results,
        "run_no long, model string, status string, failures long, version int",
    )
    return report.join(union_all(totals), ["model", "version"], "left").select(
        "run_no",
        "model",
        "status",
        "failures",
        col("row_cnt").alias("stored_rows"),
        "gmv_sum",
    )


def warehouse_sql_access(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    built_through: date = CATCH_UP_RUNS[0],
) -> DataFrame:
    """Summarise the 28 published relations from a separate session after a build, another load, and a rebuild.

    If `database` is not set, a new one is created so that no existing view is replaced.
    """
    root, database = (
        output_dir or create_scratch_folder(spark),
        database or f"martwright_{uuid4().hex}",
    )
    history = RawLayer(spark, data_dir)
    raw = RawLayer(spark, f"{root}/raw")
    marts_dir = f"{root}/marts"

    def snapshot_totals(stage: str) -> DataFrame:
        totals = summarise_relations(spark.newSession(), database).select(
            lit(stage).alias("stage"), "*"
        )
        return create_local_dataframe(spark, totals.collect(), totals.schema)

    publish_database(spark, raw.root, marts_dir, database)
    raw.import_history(history.as_of(built_through))
    write_marts(spark, raw.root, marts_dir)
    after_build = snapshot_totals("built")
    raw.add_history(history.newer_than(built_through))
    after_load = snapshot_totals("loaded")
    write_marts(spark, raw.root, marts_dir, incremental=True)
    return union_all([after_build, after_load, snapshot_totals("rebuilt")])


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine marts, and return the control totals of the written tables."""
    models = refresh_warehouse(
        spark, data_dir, output_dir or create_scratch_folder(spark)
    )
    return union_all(control_totals(mart, models[mart]) for mart in MARTS)


def warehouse_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = CATCH_UP_RUNS,
) -> DataFrame:
    """Incrementally update all nine marts for each run date, and return their control totals."""
    warehouse = Warehouse(spark, output_dir or create_scratch_folder(spark))
    for day in run_dates:
        incremental.update_warehouse(spark, data_dir, warehouse.root, day)
    return union_all(
        control_totals(mart, df) for mart, df in warehouse.written().items()
    )


def agg_sales_daily_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = DAILY_RUNS,
) -> DataFrame:
    """Return the daily KPIs after a full load followed by incremental merges with a one-day lookback."""
    table = replay_daily_merges(
        RawLayer(spark, data_dir), output_dir or create_scratch_folder(spark), run_dates
    )
    return cast_decimals_to_double(table.read())


def fact_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = CATCH_UP_RUNS,
) -> DataFrame:
    """Build the order fact table incrementally, recording the run that last recomputed each order."""
    return _run_incremental_updates(
        incremental.update_order_fact, RawLayer(spark, data_dir), output_dir, run_dates
    ).drop(MONTH)


def fact_order_items_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = CATCH_UP_RUNS,
) -> DataFrame:
    """Build the item fact table incrementally, recording the run that last recomputed each item."""
    return _run_incremental_updates(
        incremental.update_item_fact, RawLayer(spark, data_dir), output_dir, run_dates
    ).drop(MONTH)


def agg_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = CATCH_UP_RUNS,
) -> DataFrame:
    """Build the order summary incrementally, recording the run that last recomputed each order."""
    return _run_incremental_updates(
        incremental.update_order_summary,
        RawLayer(spark, data_dir),
        output_dir,
        run_dates,
    ).drop(MONTH)


def agg_sales_daily_revised(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = CATCH_UP_RUNS,
) -> DataFrame:
    """Build the daily KPIs incrementally, recomputing every affected day with no lookback limit, so none goes stale."""
    return _run_incremental_updates(
        incremental.update_sales_daily, RawLayer(spark, data_dir), output_dir, run_dates
    )


def agg_seller_monthly_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = CATCH_UP_RUNS,
) -> DataFrame:
    """Build the seller KPIs incrementally, recomputing the months affected by new batches."""
    return _run_incremental_updates(
        incremental.update_seller_monthly,
        RawLayer(spark, data_dir),
        output_dir,
        run_dates,
    )


def dim_customers_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = INGESTION_CUTOFFS,
) -> DataFrame:
    """Build the customer dimension by upserting rows in ingestion order, split into runs at the `cuts` timestamps."""
    customers = RawLayer(spark, data_dir).read(CUSTOMERS)
    path = output_dir or create_scratch_folder(spark)
    for run_no, (start, end) in enumerate(pairwise([None, *cuts, None]), start=1):
        incoming = (
            customers.filter(col("ingestion_ts") >= start) if start else customers
        )
        incoming = incoming.filter(col("ingestion_ts") < end) if end else incoming
        incremental.upsert_dimension(CUSTOMERS, incoming, path, run_no)
    return Table(spark, path).read().drop(LOAD_MONTH)


def _run_incremental_updates(
    update: Callable[[RawLayer, str, date], Table],
    raw: RawLayer,
    output_dir: str | None,
    run_dates: Sequence[date],
) -> DataFrame:
    path = output_dir or create_scratch_folder(raw.spark)
    for day in run_dates:
        update(raw, path, day)
    return cast_decimals_to_double(Table(raw.spark, path).read())
