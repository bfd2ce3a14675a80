"""Track which raw batches a table has processed and which are still pending."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.operators.joins import union_all
from martwright.operators.sieve import BloomFilter
from martwright.sources.catalog import Source
from martwright.sources.raw import RawLayer
from martwright.sources.table import Table

# Table properties: the watermark (last load date processed), and the processed delivery of each batch up to it.
PROCESSED_THROUGH = "processed_through"
DELIVERIES = "processed_deliveries"


class IncrementalRun:
    """The changes a table must process to be up to date as of a given day.

    Attributes:
        processed: The load date of the last processed batch. None means a full load is required.
        reloaded: For each source, the dates of the batches that were reloaded after being processed.
        progress: The table properties to commit together with the run's rows.
    """

    def __init__(
        self, raw: RawLayer, table: Table, day: date, sources: Sequence[Source]
    ):
        properties = table.properties()
        self.processed = (
            date.fromisoformat(properties[PROCESSED_THROUGH])
            if DELIVERIES in properties
            else None
        )
        self.day = max(day, self.processed or day)
        self._raw = raw.as_of(self.day)
        self._seen = properties.get(DELIVERIES, {})
        deliveries = {source.name: self._raw.deliveries(source) for source in sources}
        self.progress = {
            PROCESSED_THROUGH: self.day.isoformat(),
            DELIVERIES: deliveries,
        }
        self.reloaded = {
            source: self._reloaded_days(source, deliveries[source.name])
            for source in sources
        }
        if not all(
            raw.still_holds(source, self._replaced(source)) for source in sources
        ):
            # Retention has removed a superseded delivery, so its keys are unknown. Fall back to a full load.
            self.processed = None

    @property
    def has_reloads(self) -> bool:
        return any(self.reloaded.values())

    @property
    def is_due(self) -> bool:
        return self.processed is None or self.processed < self.day or self.has_reloads

    def touched(self, keys: Sequence[str]) -> DataFrame:
        """Return the keys in new batches and in both the old and new deliveries of each reloaded batch."""
        dfs = []
        for source, days in self.reloaded.items():
            is_new = (col("load_date") > self.processed) | col("load_date").isin(days)
            dfs.append(self._raw.read(source).filter(is_new))
            dfs += self._raw.read_deliveries(source, self._replaced(source))
        return union_all(df.select(*keys) for df in dfs)

    def versions(self, source: Source, keys: Sequence[str]) -> DataFrame:
        """Return the raw rows that may supersede the stored records.

        New batches are enough unless there is a reload, which can remove a row and make an older version current.
        """
        if self.processed and self.has_reloads:
            return BloomFilter(keys, self.touched(keys)).matching(
                self._raw.read(source)
            )
        return self._raw.newer_than(self.processed).read(source)

    def _reloaded_days(
        self, source: Source, deliveries: dict[str, list[str]]
    ) -> list[date]:
        if self.processed is None:
            return []
        seen = self._seen[source.name]
        days = (
            date.fromisoformat(day)
            for day in seen | deliveries
            if seen.get(day) != deliveries.get(day)
        )
        return sorted(day for day in days if day <= self.processed)

    def _replaced(self, source: Source) -> dict[date, list[str] | None]:
        return {
            day: self._seen[source.name].get(day.isoformat())
            for day in self.reloaded[source]
        }
