"""Command-line interface. Commands exit with 0 if downstream scheduled jobs may run, and with 1 otherwise."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.times import as_utc
from martwright.gate import PASS, Gate
from martwright.models.graph import MARTS, MODELS, NAMED_LAYERS
from martwright.plans.build import build_selection, build_warehouse, refresh_warehouse
from martwright.plans.daily import ALREADY_PUBLISHED, PUBLISHED, run_daily
from martwright.plans.incremental import MART_UPDATERS, update_warehouse
from martwright.plans.ingest import load_batches, reload_batch
from martwright.plans.sql_access import publish_database
from martwright.plans.warehouse import Warehouse, open_models
from martwright.quality.dictionary import build_data_dictionary
from martwright.quality.freshness import check_freshness
from martwright.quality.suite import run_suite
from martwright.registry import discover_queries
from martwright.session import build_session
from martwright.sources.catalog import SOURCES
from martwright.sources.inspection import detect_header_drift, infer_column_types
from martwright.sources.landing import LandingZone
from martwright.sources.raw import RawLayer
from martwright.sources.scratch import materialize
from martwright.sources.table import Table

_SOURCES = {source.name: source for source in SOURCES}

# Maximum number of rows a command prints per result.
_MAX_DISPLAY_ROWS = 200


def _inspect(spark: SparkSession, args: Namespace) -> bool:
    """Show missing files, header drift, bad records and inferred types for batches, without loading anything."""
    landing = LandingZone(spark, args.landing, dict(args.file))
    with landing.open(args.dates) as delivery:
        error_reports = [
            landing.manifest(args.dates).report,
            detect_header_drift(delivery.headers()),
            delivery.bad_records().select(
                "batch_date", "file_name", "reason", "bad_column", "record_text"
            ),
        ]
        for report in [
            *error_reports,
            infer_column_types(delivery.headers(), delivery.records()),
        ]:
            _show(report)
        return all(report.isEmpty() for report in error_reports)


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Validate batches and load them into the raw tables."""
    results = load_batches(spark, args.landing, args.raw, args.dates, dict(args.file))
    for result in results:
        print(f"{result.batch_date}: {result.problem or 'loaded'}")
    return all(result.is_complete for result in results)


def _reload(spark: SparkSession, args: Namespace) -> bool:
    """Replace loaded batches of the selected sources with redelivered files."""
    selected = {_SOURCES[name] for name in args.source or _SOURCES}
    replaced = {
        day: reload_batch(spark, args.landing, args.raw, day, selected, dict(args.file))
        for day in args.dates
    }
    for day, sources in replaced.items():
        print(
            f"{day}: replaced {', '.join(source.name for source in sources) or 'nothing'}"
        )
    return all(set(sources) == selected for sources in replaced.values())


def _check_freshness(spark: SparkSession, args: Namespace) -> bool:
    """Check whether the raw tables are fresh enough for a build."""
    gate = check_freshness(RawLayer(spark, args.raw), args.at or datetime.now(UTC))
    _show(gate.report)
    return gate.passed()


def _build(spark: SparkSession, args: Namespace) -> bool:
    """Build and check all or selected models. Failed checks block dependents; stale sources block a full build."""
    paths = args.raw, args.warehouse
    if args.select:
        result = build_selection(
            spark, *paths, *args.select, downstream=args.downstream, as_of=args.as_of
        )
    else:
        result = build_warehouse(
            spark, *paths, args.at or datetime.now(UTC), args.as_of
        )
    for model, status in result.statuses.items():
        print(f"{model}: {status}")
    return result.succeeded


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild all or selected marts from the full raw history, without checks."""
    refresh_warehouse(spark, args.raw, args.warehouse, args.mart or MARTS)
    return True


def _daily(spark: SparkSession, args: Namespace) -> bool:
    """Load batches in date order and rebuild the marts after each complete one."""
    outcomes = run_daily(
        spark,
        args.landing,
        args.raw,
        args.warehouse,
        args.dates,
        args.checked,
        dict(args.file),
    )
    for day, outcome in outcomes.items():
        print(f"{day}: {outcome}")
    return all(
        outcome in (PUBLISHED, ALREADY_PUBLISHED) for outcome in outcomes.values()
    )


def _update(spark: SparkSession, args: Namespace) -> bool:
    """Update the marts incrementally, recomputing only data affected by new batches, without checks."""
    update_warehouse(
        spark, args.raw, args.warehouse, args.through, set(args.mart or MART_UPDATERS)
    )
    return True


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the data quality checks on a built warehouse and show those that do not pass."""
    report = materialize(
        run_suite(
            open_models(spark, args.raw, args.warehouse), args.model or MODELS
        ).report
    )
    _show(report.filter(col("status") != PASS))
    return Gate.on_errors(report).passed()


def _show_docs(spark: SparkSession, args: Namespace) -> bool:
    """Show every column of a built warehouse with its description, checks and nulls."""
    _show(build_data_dictionary(Warehouse(spark, args.warehouse)))
    return True


def _register(spark: SparkSession, args: Namespace) -> bool:
    """Register the marts as views in a catalog database. Subsequent jobs keep the views up to date."""
    marts = Warehouse(spark, args.warehouse).register(args.database)
    print(f"{args.database}: registered {', '.join(marts) or 'nothing'}")
    return bool(marts)


def _publish(spark: SparkSession, args: Namespace) -> bool:
    """Like register, but also include the raw tables and the staging and current-state models."""
    print(
        f"{args.database}: published {', '.join(publish_database(spark, args.raw, args.warehouse, args.database))}"
    )
    return True


def _list_unused_files(spark: SparkSession, args: Namespace) -> bool:
    """List the folders and commit files that a table no longer needs, for a retention job to remove."""
    for path in Table(spark, args.table).unused_folders():
        print(path)
    return True


def _query(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in report, prediction or streaming query by name."""
    query = discover_queries()[args.name]
    parameters = inspect.signature(query).parameters
    raw_params = {"warehouse_dir": args.marts, "output_dir": args.state} | dict(
        args.set or []
    )
    unknown_params = [
        name for name, value in raw_params.items() if value and name not in parameters
    ]
    if unknown_params:
        raise SystemExit(f"{args.name} does not take {', '.join(unknown_params)}")
    kwargs = {
        name: _parse_parameter(parameters[name].default, value)
        for name, value in raw_params.items()
        if value
    }
    result_df = query(spark, args.raw, **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)
    return True


_ARGUMENTS = {
    "dates": dict(
        nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD", help="the batches"
    ),
    "name": dict(
        choices=discover_queries(), metavar="NAME", help="one of the queries below"
    ),
    "--landing": dict(
        required=True,
        help="folder with one dt=YYYY-MM-DD folder of CSV files per batch",
    ),
    "--raw": dict(required=True, help="folder of the raw tables"),
    "--warehouse": dict(required=True, help="folder of the marts"),
    "--table": dict(required=True, help="folder of the table"),
    "--database": dict(
        required=True, help="a database in the session's catalog; created if absent"
    ),
    "--through": dict(
        required=True,
        type=date.fromisoformat,
        help="the last batch that has been loaded whole",
    ),
    "--at": dict(
        type=datetime.fromisoformat,
        help="time at which freshness is judged, in UTC (default: now)",
    ),
    "--as-of": dict(type=date.fromisoformat, help="ignore the batches after this day"),
    "--checked": dict(
        action="store_true", help="let freshness and data checks block the build"
    ),
    "--file": dict(
        action="append",
        nargs=2,
        default=[],
        metavar=("NAME", "TABLE"),
        help="a file not named X.csv",
    ),
    "--select": dict(
        action="append",
        choices=[*NAMED_LAYERS, *MODELS],
        metavar="NAME",
        help="a layer or a model",
    ),
    "--downstream": dict(
        action="store_true", help="also build all that the selected models feed"
    ),
    "--source": dict(
        action="append",
        choices=_SOURCES,
        metavar="NAME",
        help="repeatable (default: all)",
    ),
    "--model": dict(
        action="append",
        choices=MODELS,
        metavar="NAME",
        help="repeatable (default: all)",
    ),
    "--mart": dict(
        action="append",
        choices=MART_UPDATERS,
        metavar="NAME",
        help="repeatable (default: all)",
    ),
    "--marts": dict(
        help="warehouse to use, instead of deriving the marts from the raw tables"
    ),
    "--state": dict(
        help="folder in which a stream or a series of runs keeps its tables and resumes"
    ),
    "--set": dict(
        action="append",
        nargs=2,
        metavar=("NAME", "VALUE"),
        help="a date or time of the query; repeatable",
    ),
    "--output": dict(
        help="new folder for the whole result as Parquet (default: show the first rows)"
    ),
}
_COMMANDS = {
    "inspect": (_inspect, ["--landing", "--file", "dates"]),
    "load": (_load, ["--landing", "--raw", "--file", "dates"]),
    "reload": (_reload, ["--landing", "--raw", "--source", "--file", "dates"]),
    "freshness": (_check_freshness, ["--raw", "--at"]),
    "build": (
        _build,
        ["--raw", "--warehouse", "--at", "--as-of", "--select", "--downstream"],
    ),
    "refresh": (_refresh, ["--raw", "--warehouse", "--mart"]),
    "daily": (
        _daily,
        ["--landing", "--raw", "--warehouse", "--checked", "--file", "dates"],
    ),
    "update": (_update, ["--raw", "--warehouse", "--through", "--mart"]),
    "check": (_check, ["--raw", "--warehouse", "--model"]),
    "docs": (_show_docs, ["--warehouse"]),
    "register": (_register, ["--warehouse", "--database"]),
    "publish": (_publish, ["--raw", "--warehouse", "--database"]),
    "unused": (_list_unused_files, ["--table"]),
    "query": (_query, ["name", "--raw", "--marts", "--state", "--set", "--output"]),
}
_MART_WRITE_COMMANDS = (_build, _refresh, _daily, _update)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Builds a session with the library's defaults if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = spark or build_session()
    succeeded = args.run(spark, args)
    if args.run in _MART_WRITE_COMMANDS and args.database:
        _register(spark, args)
    return 0 if succeeded else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martwright",
        description="From dated CSV batches of orders to checked marts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (run, flags) in _COMMANDS.items():
        kwargs = dict(
            help=run.__doc__,
            description=run.__doc__,
            epilog=_format_query_list() if run is _query else None,
        )
        subparser = subparsers.add_parser(
            name, formatter_class=RawDescriptionHelpFormatter, **kwargs
        )
        subparser.set_defaults(run=run)
        for flag in flags:
            subparser.add_argument(flag, **_ARGUMENTS[flag])
        if run in _MART_WRITE_COMMANDS:
            subparser.add_argument(
                "--database", help="register the marts in this database afterwards"
            )
    return parser


def _format_query_list() -> str:
    lines = ["queries and their parameters:"]
    for name, query in discover_queries().items():
        options = list(inspect.signature(query).parameters)[2:]
        lines += [
            f"  {name}({', '.join(options)})",
            f"      {inspect.getdoc(query).splitlines()[0]}",
        ]
    return "\n".join(lines)


def _parse_parameter(default: object, text: str) -> object:
    """Parse a query parameter as the type of its default value. Multiple dates are comma-separated."""
    if isinstance(default, tuple):
        return tuple(_parse_parameter(default[0], part) for part in text.split(","))
    if isinstance(default, datetime):
        return as_utc(datetime.fromisoformat(text))
    return date.fromisoformat(text) if isinstance(default, date) else text


def _show(df: DataFrame) -> None:
    df.orderBy(*df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)
