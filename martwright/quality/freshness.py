"""Source freshness checks for the raw layer."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from martwright.functions.times import as_utc, hours_between
from martwright.gate import ERROR, PASS, WARN, Gate
from martwright.operators.joins import union_all
from martwright.sources.catalog import SOURCES
from martwright.sources.raw import RawLayer

# Warn after one missed daily load and fail after two, each with a one-hour grace period.
WARN_AFTER_HOURS, ERROR_AFTER_HOURS = 25, 49


def check_freshness(
    raw: RawLayer,
    as_of: datetime,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
) -> Gate:
    """Report the hours between each transactional table's last load and `as_of`. An empty table is an error."""
    last_loads = union_all(
        raw.read(source).agg(
            lit(source.table_name).alias("table_name"),
            F.max("ingestion_ts").alias("max_loaded_at"),
        )
        for source in SOURCES
        if not source.is_static
    )
    age_hours = hours_between("max_loaded_at", lit(as_utc(as_of)))
    status = (
        when(age_hours <= warn_after, PASS)
        .when(age_hours <= error_after, WARN)
        .otherwise(ERROR)
    )
    return Gate.on_errors(
        last_loads.withColumns({"age_hours": age_hours, "status": status})
    )
