"""The raw layer: the full history of loaded batches, uncleaned, with lineage columns."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.session import run_concurrently
from martwright.sources import files, views
from martwright.sources.catalog import SOURCES, Source
from martwright.sources.table import Table, partition_of

# Table properties: the batches that loads have overwritten, and whether the exported history has been imported.
_REPLACED = "replaced_batches"
_IMPORTED = "imported"

# A snapshot of each batch's folders; None for a batch that was read from the export at the time.
Deliveries = Mapping[date, list[str] | None]


@dataclass(frozen=True)
class RawLayer:
    """The raw tables under one root folder, optionally filtered to a range of batch dates.

    The load jobs write source X to the table `raw_X`, partitioned by `load_date`. History from a legacy platform
    can stay in a read-only Parquet export, `raw_X.parquet`. A loaded batch takes precedence over exported rows
    with the same date.
    """

    spark: SparkSession
    root: str
    after: date | None = None
    through: date | None = None

    def as_of(self, batch_date: date) -> "RawLayer":
        """Return the layer filtered to batches on or before `batch_date`."""
        return replace(self, through=batch_date)

    def newer_than(self, batch_date: date | None) -> "RawLayer":
        """Return the layer filtered to batches after `batch_date`. None means no lower bound."""
        return replace(self, after=batch_date)

    def table(self, source: Source) -> Table:
        """Return the partitioned raw table for a source."""
        return Table(self.spark, f"{self.root}/{source.table_name}", "load_date")

    def export_path(self, source: Source) -> str:
        """Return the path of a source's export, which may be a single file or a folder."""
        is_linked = files.exists(self.spark, self._link)
        return f"{files.read_text(self.spark, self._link) if is_linked else self.root}/{source.table_name}.parquet"

    def read(self, source: Source) -> DataFrame:
        """Read a source, pruning partitions outside the batch date range."""
        df = self._all_batches(source)
        if self.after is not None:
            df = df.filter(col("load_date") > self.after)
        if self.through is not None:
            df = df.filter(col("load_date") <= self.through)
        return df

    def deliveries(self, source: Source) -> dict[str, list[str]]:
        """Map each loaded batch in range to its folders, which change with every load. Reads metadata only."""
        table = self.table(source)
        start = str(self.after or date.min)
        end = str(self.through or date.max)
        folders_by_date = {day: [] for day in table.properties().get(_REPLACED, [])}
        for folder in table.folders():
            folders_by_date.setdefault(partition_of(folder), []).append(
                folder.removeprefix(f"{table.path}/")
            )
        return {
            day: names for day, names in folders_by_date.items() if start < day <= end
        }

    def still_holds(self, source: Source, deliveries: Deliveries) -> bool:
        """Return whether all folders of earlier deliveries still exist, as retention may have deleted some."""
        return all(
            files.exists(self.spark, folder)
            for folder in self._folders(source, deliveries)
        )

    def read_deliveries(
        self, source: Source, deliveries: Deliveries
    ) -> list[DataFrame]:
        """Read the source columns of earlier deliveries, even if they have since been superseded."""
        reader = self.spark.read.schema(source.raw_schema)
        export_path = self.export_path(source)
        folders = self._folders(source, deliveries)
        export_dates = [day for day in deliveries if deliveries[day] is None]
        dfs = [reader.parquet(*folders)] if folders else []
        if export_dates and files.exists(self.spark, export_path):
            dfs.append(
                reader.parquet(export_path).filter(col("load_date").isin(export_dates))
            )
        return [df.select(*source.columns) for df in dfs]

    def replace_batches(
        self, source: Source, df: DataFrame, batch_dates: Collection[date]
    ) -> None:
        """Overwrite the given batches with `df`, without a shuffle."""
        table = self.table(source)
        replaced_dates = sorted(
            {*table.properties().get(_REPLACED, []), *map(date.isoformat, batch_dates)}
        )
        table.replace_partitions(
            df, batch_dates, {_REPLACED: replaced_dates}, is_clustered=True
        )
        self.renew_view(source)

    def link_history(self, export_dir: str) -> None:
        """Use the exports in `export_dir` as this layer's history, without copying them."""
        files.publish_text(self.spark, self._link, export_dir)
        run_concurrently(self.spark, self.renew_view, SOURCES)

    def import_history(
        self, source_layer: "RawLayer", sources: Iterable[Source] = SOURCES
    ) -> None:
        """Overwrite the tables with all batches of `source_layer`, which may be this layer, without a shuffle."""

        def copy_source(source: Source) -> None:
            self.table(source).replace(
                source_layer.read(source), {_IMPORTED: True}, is_clustered=True
            )
            self.renew_view(source)

        run_concurrently(self.spark, copy_source, sources)

    def add_history(
        self, source_layer: "RawLayer", sources: Iterable[Source] = SOURCES
    ) -> None:
        """Copy the batches of `source_layer` into this layer, overwriting only those with the same date."""

        def copy_source(source: Source) -> None:
            df = source_layer.read(source)
            batch_dates = [
                row.load_date for row in df.select("load_date").distinct().collect()
            ]
            self.replace_batches(source, df, batch_dates)

        run_concurrently(self.spark, copy_source, sources)

    def register(self, database: str) -> None:
        """Register the nine tables as views in a catalog database. They cover all batches and refresh on every load."""
        views.register_database(self.spark, self.root, database)
        run_concurrently(self.spark, self.renew_view, SOURCES)

    def renew_view(self, source: Source) -> None:
        """Refresh a source's view in every registered database so that it points to the current files."""
        description = (
            f"Every loaded batch of {source.file_name}, as delivered, with its lineage."
        )
        comments = dict.fromkeys(source.raw_schema.names, "")
        for database in views.list_registered_databases(self.spark, self.root):
            views.define_view(
                self.spark,
                f"{database}.{source.table_name}",
                self._query(source),
                description,
                comments,
            )

    @property
    def _link(self) -> str:
        return f"{self.root}/_history"

    def _folders(self, source: Source, deliveries: Deliveries) -> list[str]:
        return [
            f"{self.table(source).path}/{name}"
            for names in deliveries.values()
            for name in names or []
        ]

    def _query(self, source: Source) -> str:
        """Build the SQL equivalent of `_all_batches`. It returns no rows for a source with no table or export."""
        table = self.table(source)
        export_path = self.export_path(source)
        properties = table.properties()
        table_sql = views.table_query(table, source.raw_schema)
        if properties.get(_IMPORTED) or not files.exists(self.spark, export_path):
            return table_sql
        replaced_dates_sql = ", ".join(
            f"DATE '{day}'" for day in properties.get(_REPLACED, [])
        )
        predicate = (
            f"load_date NOT IN ({replaced_dates_sql})" if replaced_dates_sql else "true"
        )
        return f"{views.parquet_query(self.spark, export_path, source.raw_schema)} WHERE {predicate} UNION ALL {table_sql}"

    def _all_batches(self, source: Source) -> DataFrame:
        table = self.table(source)
        export_path = self.export_path(source)
        reader = self.spark.read.schema(source.raw_schema)
        if not table.exists():
            return reader.parquet(export_path)
        properties = table.properties()
        if properties.get(_IMPORTED) or not files.exists(self.spark, export_path):
            return table.read()
        is_replaced = col("load_date").isin(
            [date.fromisoformat(day) for day in properties.get(_REPLACED, [])]
        )
        return (
            reader.parquet(export_path).filter(~is_replaced).unionByName(table.read())
        )
