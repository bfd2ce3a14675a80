"""The landing zone: one `dt=YYYY-MM-DD` subfolder per batch, with one CSV file per source."""

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    replace,
    size,
    substring_index,
    url_decode,
    when,
)

from martwright.gate import Gate
from martwright.session import create_local_dataframe
from martwright.sources import files
from martwright.sources.catalog import SOURCES, Source, sources_by_file
from martwright.sources.csv_files import HEADER, RECORD, csv_records
from martwright.sources.records import (
    declared_columns,
    is_valid_by_regex,
    validate_records,
    to_raw_rows,
    with_fields,
)
from martwright.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """Landing files that have been read and validated.

    Attributes:
        texts: The `batch_date`, `file_name`, `record_text` and `role` of every header and record. `file_name` is
            normalized to the source's default file name.
        file_names: The name under which each source's files were delivered.
        accepted: The (batch date, source) of each file with no bad records.
        refused: An error message for each rejected file, giving its path and the reason.
    """

    root: str
    texts: DataFrame
    file_names: dict[Source, str]
    accepted: frozenset[tuple[date, Source]]
    refused: dict[tuple[date, Source], str]
    read_at: datetime

    def rows(
        self, source: Source, batch_dates: Collection[date] | None = None
    ) -> DataFrame:
        """Return the raw rows of a source's accepted files, optionally filtered to the given batches."""
        dates = [
            day
            for day, src in self.accepted
            if src is source and (batch_dates is None or day in batch_dates)
        ]
        records_df = self.records().filter(col("batch_date").isin(dates))
        return to_raw_rows(
            records_df, source, self.root, self.read_at, self.file_names[source]
        )

    def records(self) -> DataFrame:
        """Return all records with their parsed `fields`."""
        return with_fields(self.texts.filter(col("role") == RECORD))

    def bad_records(self) -> DataFrame:
        """Return the records that caused files to be rejected, with the `reason` and any `bad_column`."""
        return _find_bad_records(self.texts)

    def headers(self) -> DataFrame:
        """Return the `header_line` of each file that has one."""
        headers_df = self.texts.filter(col("role") == HEADER)
        return headers_df.select(
            "batch_date", "file_name", col("record_text").alias("header_line")
        ).distinct()


@dataclass(frozen=True)
class LandingZone:
    """Read-only access to a landing folder.

    Attributes:
        file_tables: Maps file names to raw tables, for files that do not follow the `X.csv` to `raw_X` convention.
    """

    spark: SparkSession
    root: str
    file_tables: Mapping[str, str] | None = None

    @property
    def sources(self) -> dict[str, Source]:
        """The sources required in every batch, keyed by file name."""
        return sources_by_file(self.file_tables)

    def folder(self, batch_date: date) -> str:
        """Return the folder path of a batch."""
        return f"{self.root.rstrip('/')}/dt={batch_date}"

    def batch_dates(self) -> list[date]:
        """Return the dates that have a batch folder, in ascending order."""
        names = files.list_names(self.spark, self.root)
        return [
            date.fromisoformat(name.removeprefix("dt="))
            for name in names
            if name.startswith("dt=")
        ]

    def delivery_id(self, batch_date: date) -> str | None:
        """Return a hash that changes when a source file is redelivered, or None if the batch has no source files."""
        file_stats = files.list_file_stats(self.spark, self.folder(batch_date))
        source_stats = [
            (name, file_stats[name]) for name in self.sources if name in file_stats
        ]
        return (
            sha256(repr(source_stats).encode()).hexdigest()[:16]
            if source_stats
            else None
        )

    def listing(self, batch_dates: Iterable[date]) -> DataFrame:
        """List the `batch_date` and `file_name` of each object in the given batches, without reading its content."""
        return create_local_dataframe(
            self.spark, self._objects(batch_dates), "batch_date date, file_name string"
        )

    def manifest(self, batch_dates: Collection[date]) -> Gate:
        """Check the given batches for missing files; see `check_manifest`."""
        return check_manifest(self.listing(batch_dates), batch_dates, self.file_tables)

    @contextmanager
    def open(
        self, batch_dates: Iterable[date], sources: Iterable[Source] = SOURCES
    ) -> Iterator[Delivery]:
        """Validate the source files that exist and yield a `Delivery` that is readable within the `with` block.

        A single bad record rejects the entire file.
        """
        file_names = {source: name for name, source in self.sources.items()}
        sources_by_name = {file_names[source]: source for source in sources}
        paths = {
            (day, sources_by_name[name]): f"{self.folder(day)}/{name}"
            for day, name in self._objects(batch_dates)
            if name in sources_by_name
        }
        records_context = csv_records(
            self.spark,
            list(paths.values()),
            _batch_and_file_columns(sources_by_name),
            size(declared_columns()),
        )
        with scratch_scope(self.spark), records_context as text_df:
            rejected = {}
            for day, name, error_count, sample_error in _summarise_errors_by_file(
                text_df
            ).collect():
                file_key = day, sources_by_file()[name]
                rejected[file_key] = (
                    f"{paths[file_key]} has {error_count} bad record(s), such as: {sample_error}"
                )
                log.warning("Refused: %s", rejected[file_key])
            accepted = frozenset(paths.keys() - rejected.keys())
            yield Delivery(
                self.root, text_df, file_names, accepted, rejected, datetime.now(UTC)
            )

    def _objects(self, batch_dates: Iterable[date]) -> list[tuple[date, str]]:
        return [
            (day, name)
            for day in batch_dates
            for name in files.list_names(self.spark, self.folder(day))
        ]


def _batch_and_file_columns(sources: Mapping[str, Source]) -> dict[str, Column]:
    date_and_name = substring_index(substring_index("path", "/dt=", -1), "/", 2)
    file_name = encoded_name = substring_index(date_and_name, "/", -1)
    for name, source in sources.items():
        if name != source.file_name:
            # Paths are URIs, where "+" is literal. Escape it so that it is not decoded as a space.
            decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
            file_name = when(decoded_name == name, source.file_name).otherwise(
                file_name
            )
    return {
        "batch_date": substring_index(date_and_name, "/", 1).cast("date"),
        "file_name": file_name,
    }


def _find_bad_records(text_df: DataFrame) -> DataFrame:
    needs_validation = when(col("role") == RECORD, ~is_valid_by_regex()).otherwise(
        col("role") != HEADER
    )
    validated_df = validate_records(text_df.filter(needs_validation))
    reason = when(col("role") != RECORD, col("role")).otherwise(col("reason"))
    return validated_df.withColumn("reason", reason).filter(col("reason").isNotNull())


def _summarise_errors_by_file(text_df: DataFrame) -> DataFrame:
    sample_error = F.min(concat_ws(" in ", "reason", "bad_column"))
    return (
        _find_bad_records(text_df)
        .groupBy("batch_date", "file_name")
        .agg(count("*"), sample_error)
    )


def check_manifest(
    listing_df: DataFrame,
    batch_dates: Iterable[date],
    file_tables: Mapping[str, str] | None = None,
) -> Gate:
    """Report each source file missing from an expected batch. A batch with missing files must not be loaded.

    File names must match exactly. An empty file counts as present, and an unexpected object never counts as a source.
    """
    required_names = list(sources_by_file(file_tables))
    expected_df = create_local_dataframe(
        listing_df.sparkSession, [(day,) for day in set(batch_dates)], "batch_date date"
    )
    found_df = listing_df.groupBy("batch_date").agg(
        count("*").alias("found_cnt"),
        collect_set(
            when(col("file_name").isin(required_names), col("file_name"))
        ).alias("present"),
    )
    missing_df = expected_df.join(found_df, "batch_date", "left").select(
        "batch_date",
        explode(array_except(lit(required_names), coalesce("present", array()))).alias(
            "file_name"
        ),
        when(col("found_cnt").isNull(), "empty_batch")
        .otherwise("missing_file")
        .alias("reason"),
        coalesce("found_cnt", lit(0)).alias("found_cnt"),
    )
    return Gate.on_any_row(missing_df)
