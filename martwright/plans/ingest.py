"""Load landing batches into the raw layer. `file_tables` maps file names to raw tables, as in `LandingZone`."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.functions.numbers import sum_columns
from martwright.operators.joins import union_all
from martwright.session import create_local_dataframe, run_concurrently
from martwright.sources.catalog import SOURCES, Source
from martwright.sources.landing import Delivery, LandingZone
from martwright.sources.raw import RawLayer
from martwright.sources.table import Table

log = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"
EMPTY_BATCH = "empty_batch"
INCOMPLETE_BATCH = "incomplete_batch"


@dataclass(frozen=True)
class BatchLoadResult:
    """The load status of each source in a batch, with an error message if the batch did not load completely."""

    batch_date: date
    statuses: dict[Source, str]
    problem: str | None = None

    @property
    def is_complete(self) -> bool:
        return self.problem is None


@dataclass(frozen=True)
class ValidatedBatches:
    """Validated batches and their load results. They can be written together or individually."""

    delivery: Delivery
    loads: dict[date, BatchLoadResult]

    def store(self, raw: RawLayer, batch_dates: Iterable[date]) -> None:
        """Overwrite the given batches' partitions with their loadable files, using one commit per table."""
        _write_batches(
            self.delivery,
            raw,
            _get_loaded_dates(self.loads[day] for day in batch_dates),
        )


@contextmanager
def open_batches(
    landing: LandingZone, batch_dates: Sequence[date]
) -> Iterator[ValidatedBatches]:
    """Validate batches in a single pass and yield them for writing inside the `with` block.

    A batch missing any of the nine files is rejected. Otherwise its sources load in catalog order up to the first
    file with an invalid record: that source fails and the rest are skipped.
    """
    rejected = _get_rejected_batches(landing, batch_dates)
    with landing.open(day for day in batch_dates if day not in rejected) as delivery:
        results = {
            day: rejected.get(day) or _resolve_load_statuses(day, delivery)
            for day in batch_dates
        }
        yield ValidatedBatches(delivery, results)


def load_batch(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    batch_date: date,
    file_tables: Mapping[str, str] | None = None,
) -> BatchLoadResult:
    """Validate and load one batch, overwriting its partition in each raw table. See `open_batches` for the rules."""
    return load_batches(spark, landing_dir, raw_dir, [batch_date], file_tables)[0]


def load_batches(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    batch_dates: Sequence[date],
    file_tables: Mapping[str, str] | None = None,
) -> list[BatchLoadResult]:
    """Validate and load each batch independently. The number of Spark jobs does not grow with the batch count."""
    with open_batches(
        LandingZone(spark, landing_dir, file_tables), batch_dates
    ) as batches:
        batches.store(RawLayer(spark, raw_dir), batch_dates)
    return list(batches.loads.values())


def reload_batch(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    batch_date: date,
    sources: Iterable[Source] = SOURCES,
    file_tables: Mapping[str, str] | None = None,
) -> list[Source]:
    """Reload one batch of the given sources from a new delivery, and return the sources that were overwritten.

    Files are handled independently: a missing file or one with an invalid record leaves its table unchanged, and a
    file with no records empties its partition.
    """
    with LandingZone(spark, landing_dir, file_tables).open(
        [batch_date], sources
    ) as delivery:
        accepted = [
            source for source in SOURCES if (batch_date, source) in delivery.accepted
        ]
        _write_batches(
            delivery,
            RawLayer(spark, raw_dir),
            {source: [batch_date] for source in accepted},
        )
    return accepted


def scan_source(
    spark: SparkSession, landing_dir: str, source: Source, table_path: str
) -> DataFrame:
    """Overwrite a transient table with a source's rows from all landing batches, bypassing the raw layer.

    A file with an invalid record is skipped and logged in a warning.
    """
    landing = LandingZone(spark, landing_dir)
    table = Table(spark, table_path)
    with landing.open(landing.batch_dates(), [source]) as delivery:
        table.replace(delivery.rows(source))
    return table.read()


def build_load_report(raw: RawLayer, results: Sequence[BatchLoadResult]) -> DataFrame:
    """Return one row per batch and source with its status and, if it was loaded, its current row count."""
    statuses = create_local_dataframe(
        raw.spark,
        [
            (result.batch_date, source.name, status, 0)
            for result in results
            for source, status in result.statuses.items()
        ],
        "batch_date date, source_name string, status string, rows_loaded long",
    )
    stored_rows = [
        raw.table(source)
        .read(days)
        .select("load_date", lit(source.name), lit(LOADED), lit(1))
        for source, days in _get_loaded_dates(results).items()
    ]
    row_counts = union_all(
        [statuses, *(df.toDF(*statuses.columns) for df in stored_rows)]
    )
    return row_counts.groupBy("batch_date", "source_name", "status").agg(
        *sum_columns("rows_loaded")
    )


def _get_loaded_dates(results: Iterable[BatchLoadResult]) -> dict[Source, list[date]]:
    dates_by_source = defaultdict(list)
    for result in results:
        for source in (
            source for source, status in result.statuses.items() if status == LOADED
        ):
            dates_by_source[source].append(result.batch_date)
    return dates_by_source


def _get_rejected_batches(
    landing: LandingZone, batch_dates: Sequence[date]
) -> dict[date, BatchLoadResult]:
    """Return the load result of each batch that fails the manifest check."""
    missing_files = defaultdict(list)
    for row in landing.manifest(batch_dates).blocking.collect():
        missing_files[
            row.batch_date, INCOMPLETE_BATCH if row.found_cnt else EMPTY_BATCH
        ].append(row.file_name)
    results = {}
    for (day, status), file_names in missing_files.items():
        message = f"{landing.folder(day)} lacks {', '.join(sorted(file_names))}"
        log.warning("Not loaded: %s", message)
        results[day] = BatchLoadResult(day, dict.fromkeys(SOURCES, status), message)
    return results


def _resolve_load_statuses(day: date, delivery: Delivery) -> BatchLoadResult:
    statuses = dict.fromkeys(SOURCES, SKIPPED)
    for source in SOURCES:
        if (day, source) in delivery.refused:
            return BatchLoadResult(
                day, statuses | {source: FAILED}, delivery.refused[day, source]
            )
        statuses[source] = LOADED
    return BatchLoadResult(day, statuses)


def _write_batches(
    delivery: Delivery, raw: RawLayer, dates_by_source: Mapping[Source, list[date]]
) -> None:
    def replace_batches(source: Source) -> None:
        raw.replace_batches(
            source,
            delivery.rows(source, dates_by_source[source]),
            dates_by_source[source],
        )

    run_concurrently(raw.spark, replace_batches, dates_by_source)
