"""Register the staging and current-state models as persistent views in a catalog database.

Catalogs store views as SQL text, so the cleaning steps in `staging` are reimplemented here in SQL. Column order,
patterns and version ranking come from the models themselves. The views reference the raw tables by name, so they
reflect a new load as soon as those tables do.
"""

from collections.abc import Sequence

from martwright.functions.text import WHITE_SPACE
from martwright.functions.times import SECONDS_PER_DAY, TIMESTAMP_PATTERN
from martwright.models.current import get_version_order_columns
from martwright.models.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from martwright.models.graph import MODELLED_SOURCES, Models, current_name, staging_name
from martwright.models.staging import (
    CORRECTED_NAMES,
    ORDER_TIMESTAMP_RENAMES,
    stage_source,
)
from martwright.session import create_local_dataframe, run_concurrently
from martwright.sources.catalog import Source
from martwright.sources.raw import RawLayer
from martwright.sources.views import define_view, to_sql_literal


def _trim_to_null_sql(expr: str) -> str:
    whitespace = "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE)
    return f"nullif(btrim({expr}, '{whitespace}'), '')"


def _parse_timestamp_sql(expr: str) -> str:
    has_timezone = f"endswith({expr}, 'Z') OR substring({expr}, -6, 1) IN ('+', '-')"
    suffix = f"CASE WHEN octet_length({expr}) = 10 THEN 'T00:00:00Z' WHEN {has_timezone} THEN '' ELSE 'Z' END"
    return f"CASE WHEN {expr} RLIKE {to_sql_literal(TIMESTAMP_PATTERN)} THEN try_cast({expr} || {suffix} AS TIMESTAMP) END"


def _utc_date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT))"


# SQL expressions for transformed or renamed staging columns. All other columns pass through from the raw table.
_STAGING_EXPRESSIONS = {
    **{
        name: f"lower({_trim_to_null_sql(name)})"
        for name in ("customer_city", "seller_city", "product_category_name")
    },
    **{
        name: f"upper({_trim_to_null_sql(name)})"
        for name in ("customer_state", "seller_state")
    },
    **{name: raw_name for raw_name, name in CORRECTED_NAMES.items()},
    **{
        name: _parse_timestamp_sql(raw_name)
        for raw_name, name in ORDER_TIMESTAMP_RENAMES.items()
    },
    "order_purchase_dt": _utc_date_sql(
        _parse_timestamp_sql("order_purchase_timestamp")
    ),
    "shipping_limit_ts": "shipping_limit_date",
    "shipping_limit_dt": _utc_date_sql("shipping_limit_date"),
}


def register_history(raw: RawLayer, database: str) -> None:
    """Register the nine raw tables in a catalog database, along with the ten staging and current-state views."""
    raw.register(database)

    def register_view(model: str, query: str, columns: Sequence[str]) -> None:
        define_view(
            raw.spark,
            f"{database}.{model}",
            query,
            TABLE_DESCRIPTIONS[model],
            {name: COLUMN_DESCRIPTIONS[name] for name in columns},
        )

    def register_source_views(source: Source) -> None:
        empty_df = stage_source(
            source, create_local_dataframe(raw.spark, [], source.raw_schema)
        )
        staged_columns = empty_df.columns
        current_columns = Models(raw, {staging_name(source): empty_df})[
            current_name(source)
        ].columns
        register_view(
            staging_name(source),
            _build_staging_query(database, source, staged_columns),
            staged_columns,
        )
        register_view(
            current_name(source),
            _build_current_query(database, source, staged_columns, current_columns),
            current_columns,
        )

    run_concurrently(raw.spark, register_source_views, MODELLED_SOURCES)


def _build_staging_query(database: str, source: Source, columns: Sequence[str]) -> str:
    select_list = ", ".join(
        f"{_STAGING_EXPRESSIONS.get(name, name)} AS {name}" for name in columns
    )
    return f"SELECT {select_list} FROM {database}.{source.table_name}"


def _build_current_query(
    database: str, source: Source, staged_columns: Sequence[str], columns: Sequence[str]
) -> str:
    """Build the query that selects the latest record per business key.

    `load_date` ranks first and is aggregated separately, so queries on only keys or load dates shuffle no other column.
    """
    keys = ", ".join(source.keys)
    order_columns = ", ".join(get_version_order_columns(source, staged_columns))
    aggregates = f"max(load_date) AS load_date, max(struct({order_columns})) AS latest"
    latest_query = f"SELECT {keys}, {aggregates} FROM {database}.{staging_name(source)} GROUP BY {keys}"
    select_list = ", ".join(
        name if name in (*source.keys, "load_date") else f"latest.{name} AS {name}"
        for name in columns
    )
    return f"SELECT {select_list} FROM ({latest_query})"
