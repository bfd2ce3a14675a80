"""Warehouse builds from the raw layer, with or without blocking data quality checks."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Row, SparkSession

from martwright.gate import ERROR, PASS, WARN
from martwright.models.graph import (
    AGGREGATES,
    DIMENSIONS,
    LAYERS,
    MARTS,
    MODELS,
    Models,
    select_models,
)
from martwright.plans.warehouse import Warehouse
from martwright.quality.freshness import check_freshness
from martwright.quality.suite import SUITE, check_models
from martwright.sources.raw import RawLayer

log = logging.getLogger(__name__)

FAILED = "failed"
SKIPPED = "skipped"
STALE = "stale"
UNSELECTED = "unselected"


@dataclass(frozen=True)
class BuildResult:
    """The status of each model after a build, and the report rows of the checks that did not pass."""

    statuses: dict[str, str]
    findings: list[Row] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return all(
            status in (PASS, WARN, UNSELECTED) for status in self.statuses.values()
        )

    def failures(self, model: str) -> int | None:
        """Return a model's failure count across all checks, including warnings, or None if it was not built."""
        if self.statuses[model] not in (PASS, WARN, FAILED):
            return None
        return sum(
            finding.failures for finding in self.findings if finding.model == model
        )


def build_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    as_of: date | None = None,
) -> BuildResult:
    """Check freshness at `run_time`, then build and check the models layer by layer from the batches up to `as_of`.

    A stale source aborts the build before anything is computed. A model that fails an error-level check blocks all
    downstream models; warnings are non-blocking. Blocked tables keep their existing data.
    """
    raw = RawLayer(spark, raw_dir, through=as_of)
    stale_tables = check_freshness(raw, run_time).blocking.collect()
    if stale_tables:
        log.warning(
            "Nothing was built; stale: %s",
            ", ".join(row.table_name for row in stale_tables),
        )
        return BuildResult(dict.fromkeys(MODELS, STALE), stale_tables)
    return _build_layers(raw, Warehouse(spark, warehouse_dir), MODELS)


def build_selection(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    *selectors: str,
    downstream: bool = False,
    as_of: date | None = None,
) -> BuildResult:
    """Build and check the selected models or layers (staging, intermediate, marts); `downstream` adds their dependents.

    Checks block as in `build_warehouse`, but freshness does not. Unselected marts are read from storage, even if stale,
    and are never rewritten. A mart that has never been written is computed from the raw layer when needed.
    """
    selected = select_models(*selectors, downstream=downstream)
    return _build_layers(
        RawLayer(spark, raw_dir, through=as_of),
        Warehouse(spark, warehouse_dir),
        selected,
    )


def _build_layers(
    raw: RawLayer, warehouse: Warehouse, selected: Collection[str]
) -> BuildResult:
    models = Models(raw)
    build = BuildResult(
        {name: SKIPPED if name in selected else UNSELECTED for name in MODELS}
    )
    for layer in LAYERS:
        blocking = {
            name
            for name, status in build.statuses.items()
            if status in (FAILED, SKIPPED)
        }
        runnable = [
            name
            for name in layer
            if name in selected and blocking.isdisjoint(layer[name].inputs)
        ]
        models = warehouse.store(
            models, [name for name in runnable if name in MARTS], incremental=True
        )
        # Add unselected marts only after the write, or the item fact would read a stale order fact, not current orders.
        models = models.with_stored(
            warehouse.written(name for name in layer if name in MARTS.keys() - selected)
        )
        register_temp_views(models, runnable)
        _check_layer(models, runnable, build)
    return build


def _check_layer(models: Models, names: list[str], build: BuildResult) -> None:
    """Run the checks for newly built models in one job, excluding checks that depend on a skipped model."""
    build.statuses.update(dict.fromkeys(names, PASS))
    available = {name for name, status in build.statuses.items() if status != SKIPPED}
    checks = [
        check
        for check in SUITE
        if check.model in names and all(model in available for model, _ in check.reads)
    ]
    results = check_models(checks, models).report.collect() if checks else []
    for result in (result for result in results if result.status != PASS):
        log.info(
            "%s: %s on %s.%s",
            result.status,
            result.check_type,
            result.model,
            result.column_name,
        )
        build.findings.append(result)
        if build.statuses[result.model] != FAILED:
            build.statuses[result.model] = FAILED if result.status == ERROR else WARN


def refresh_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    marts: Collection[str] = MARTS,
) -> Models:
    """Fully refresh the given marts from the raw history without checks, and register all 19 models as views."""
    models = write_marts(spark, raw_dir, warehouse_dir, marts=marts)
    register_temp_views(models, MODELS)
    return models


def write_marts(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    incremental: bool = False,
    marts: Collection[str] = MARTS,
) -> Models:
    """Write the given marts (all by default). With `incremental`, the daily KPIs are merged rather than rebuilt.

    The item fact reads the newly written order fact and the KPI tables read both, so each history is deduplicated once.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    models = Models.from_raw(spark, raw_dir)
    for step in ([*DIMENSIONS, "fact_orders"], ["fact_order_items"], AGGREGATES):
        models = warehouse.store(
            models, [name for name in step if name in marts], incremental
        )
    return models


def register_temp_views(models: Models, names: Iterable[str]) -> None:
    """Register each named model as a temporary view of the same name, for use with `spark.sql` in this session."""
    for name in names:
        models[name].createOrReplaceTempView(name)
