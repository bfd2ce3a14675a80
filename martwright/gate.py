"""Data quality gate: a check report that determines whether downstream jobs may run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class Gate:
    """A check's full `report` and its subset of `blocking` rows. Both are evaluated lazily."""

    report: DataFrame
    blocking: DataFrame

    @classmethod
    def on_any_row(cls, report: DataFrame) -> "Gate":
        """Create a gate that blocks on any row, for a report that lists only failures."""
        return cls(report, report)

    @classmethod
    def on_errors(cls, report: DataFrame) -> "Gate":
        """Create a gate that blocks on errors but not warnings, for a report with a `status` column."""
        return cls(report, report.filter(col("status") == ERROR))

    def passed(self) -> bool:
        """Run the check and return True if there are no blocking rows."""
        return self.blocking.isEmpty()
