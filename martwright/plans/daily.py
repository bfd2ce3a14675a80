"""The daily pipeline, from the landing zone to the marts."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.build import build_warehouse, write_marts
from martwright.plans.ingest import open_batches
from martwright.plans.warehouse import Warehouse
from martwright.quality.changes import mart_changes
from martwright.sources import files
from martwright.sources.landing import LandingZone
from martwright.sources.raw import RawLayer

PUBLISHED = "published"
ALREADY_PUBLISHED = "already_published"
NOT_LOADED = "not_loaded"
BLOCKED = "blocked"


def run_daily(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    warehouse_dir: str,
    batch_dates: Iterable[date] | None = None,
    run_checks: bool = False,
    file_tables: Mapping[str, str] | None = None,
) -> dict[date, str]:
    """Load batches in date order (by default, all in the landing zone) and rebuild the marts after each complete one.

    A published batch gets a marker file in the warehouse and is skipped until its files are redelivered. A restart
    therefore neither repeats completed work nor lets an old batch publish partially loaded rows from a newer, failed
    batch. With `run_checks`, freshness and data quality checks can block the build, and the next run retries the batch.
    `file_tables` maps file names to raw tables, as in `LandingZone`.
    """
    landing = LandingZone(spark, landing_dir, file_tables)
    days = landing.batch_dates() if batch_dates is None else sorted(batch_dates)
    published_markers = files.list_names(spark, f"{warehouse_dir}/_published")
    markers = {day: f"{day}.{landing.delivery_id(day) or ''}" for day in days}
    # A batch whose files have been deleted matches the marker of any delivery for that date.
    pending_days = [
        day
        for day in days
        if not any(name.startswith(markers[day]) for name in published_markers)
    ]
    statuses = dict.fromkeys(days, ALREADY_PUBLISHED)
    with open_batches(landing, pending_days) as ingestion:
        for day, load in ingestion.loads.items():
            ingestion.store(RawLayer(spark, raw_dir), [day])
            statuses[day] = NOT_LOADED
            if load.is_complete:
                statuses[day] = _publish(
                    spark, raw_dir, warehouse_dir, markers[day], run_checks
                )
    return statuses


def reprocess_batch(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    warehouse_dir: str,
    batch_date: date,
    file_tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Process a batch's current files into the marts, even if it was published before, and return the `mart_changes`.

    Keys found only in an earlier delivery fall back to their other versions, or are deleted if they have none. The
    marts change only if all nine files load. Calling this again with the same files is a no-op.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    marts_before = warehouse.written()
    run_daily(
        spark,
        landing_dir,
        raw_dir,
        warehouse_dir,
        [batch_date],
        file_tables=file_tables,
    )
    return mart_changes(spark, marts_before, warehouse.written())


def mark_published(spark: SparkSession, warehouse_dir: str, batch_date: date) -> None:
    """Write a marker for a batch that was published outside the daily run, for example by a full refresh."""
    if not files.exists(
        spark, marker_path := f"{warehouse_dir}/_published/{batch_date}.history"
    ):
        files.publish_text(spark, marker_path, datetime.now(UTC).isoformat())


def _publish(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, marker: str, run_checks: bool
) -> str:
    if not run_checks:
        write_marts(spark, raw_dir, warehouse_dir, incremental=True)
    elif not build_warehouse(
        spark, raw_dir, warehouse_dir, datetime.now(UTC)
    ).succeeded:
        return BLOCKED
    files.publish_text(
        spark, f"{warehouse_dir}/_published/{marker}", datetime.now(UTC).isoformat()
    )
    return PUBLISHED
