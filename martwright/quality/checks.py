"""Data quality check types and a runner that evaluates them with one scan per model.

Every check filters a model to its *suspect* rows (potential failures), groups them by value, and derives a failure
count from each group's size, so all checks can share one aggregation. Foreign key checks need no join: parent keys are
unioned in, and any group without a parent row is orphaned. Partial aggregation before the shuffle prevents hot keys
from causing skew.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from decimal import Decimal
from functools import cache
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from martwright.functions.keys import packed
from martwright.functions.numbers import zero_if_null
from martwright.gate import ERROR, PASS, Gate
from martwright.operators.joins import union_all
from martwright.session import create_local_dataframe

Frames = Mapping[str, DataFrame]


@dataclass(frozen=True)
class CheckTarget:
    """The input to a check: a model, optionally joined to the per-key sums of a detail model."""

    model: str
    detail: str | None = None
    key: str | None = None

    def rows(self, frames: Frames) -> DataFrame:
        if self.detail is None:
            return frames[self.model]
        return frames[self.model].join(
            frames[self.detail].groupBy(self.key).sum(), self.key
        )


@dataclass(frozen=True)
class Check:
    """Base class for a check on a model column. By default, each suspect row counts as one failure."""

    kind: ClassVar[str]

    model: str
    column: str
    _: KW_ONLY
    severity: str = ERROR

    @property
    def subject(self) -> CheckTarget:
        """The target that this check runs against."""
        return CheckTarget(self.model)

    @property
    def reads(self) -> list[tuple[str, str]]:
        """The (model, column) pairs that this check requires."""
        return [(self.model, column) for column in self.column.split(",")]

    @property
    def grouped_by(self) -> list[str]:
        """The grouping columns used to count suspect rows."""
        return []

    def is_suspect(self) -> Column:
        """Return a predicate matching rows that may contribute to a failure."""
        raise NotImplementedError

    @staticmethod
    def failures(suspect_count: Column, parent_count: Column) -> Column:
        """Return a group's failure count, given its suspect and parent row counts."""
        return suspect_count


@dataclass(frozen=True)
class NotNull(Check):
    """Fails for each row in which the column is null."""

    kind = "not_null"

    def is_suspect(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(Check):
    """Fails for each row outside the inclusive bounds, both of which are optional. Nulls pass."""

    kind = "accepted_range"

    low: float | None = None
    high: float | None = None

    def is_suspect(self) -> Column:
        return (col(self.column) < lit(self.low)) | (col(self.column) > lit(self.high))


@dataclass(frozen=True)
class _ValueCheck(Check):
    """Base class for checks that group rows by `column`, which may be a comma-separated list of columns."""

    @property
    def grouped_by(self) -> list[str]:
        return self.column.split(",")

    def is_suspect(self) -> Column:
        return col(self.column).isNotNull()


@dataclass(frozen=True)
class AcceptedValues(_ValueCheck):
    """Fails for each distinct value that is not in `values`. Nulls pass."""

    kind = "accepted_values"

    values: tuple[str, ...]

    def is_suspect(self) -> Column:
        return ~col(self.column).isin(*self.values)

    @staticmethod
    def failures(suspect_count: Column, parent_count: Column) -> Column:
        return lit(1)


@dataclass(frozen=True)
class Unique(_ValueCheck):
    """Fails for each non-null value that occurs more than once."""

    kind = "unique"

    @staticmethod
    def failures(suspect_count: Column, parent_count: Column) -> Column:
        return when(suspect_count > 1, 1)


@dataclass(frozen=True)
class UniqueCombination(Unique):
    """Fails for each combination of the columns that occurs more than once. Null counts as a value."""

    kind = "unique_combination"

    def is_suspect(self) -> Column:
        return lit(True)


@dataclass(frozen=True)
class References(_ValueCheck):
    """Fails for each row whose non-null foreign key has no match in the parent model."""

    kind = "relationships"

    parent: str
    parent_column: str

    @property
    def reads(self) -> list[tuple[str, str]]:
        return [(self.model, self.column), (self.parent, self.parent_column)]

    @staticmethod
    def failures(suspect_count: Column, parent_count: Column) -> Column:
        return when(parent_count == 0, suspect_count)


@dataclass(frozen=True)
class Reconciles(Check):
    """Fails for each key whose total differs from the sum of its detail rows by more than the tolerance.

    Keys without detail rows, or whose detail values are all null, are not compared.
    """

    kind = "reconcile"

    detail: str
    detail_column: str
    key: str
    tolerance: Decimal | int = 0

    @property
    def subject(self) -> CheckTarget:
        return CheckTarget(self.model, self.detail, self.key)

    @property
    def reads(self) -> list[tuple[str, str]]:
        keys = [(self.model, self.key), (self.detail, self.key)]
        return [*keys, (self.model, self.column), (self.detail, self.detail_column)]

    def detail_sum(self) -> Column:
        return col(f"sum({self.detail_column})")

    def difference(self) -> Column:
        return self.detail_sum() - col(self.column)

    def is_suspect(self) -> Column:
        return F.abs(self.difference()) > lit(self.tolerance)


def get_required_columns(checks: Iterable[Check]) -> dict[str, list[str]]:
    """Return the columns that the checks require, keyed by model."""
    columns = defaultdict(list)
    for model, column in dict.fromkeys(
        column_ref for check in checks for column_ref in check.reads
    ):
        columns[model].append(column)
    return columns


def run_checks(checks: Sequence[Check], frames: Frames) -> Gate:
    """Run all checks without stopping on failure, and report one row per check with its `failures` and `status`."""
    check_rows = _build_check_rows(checks, frames)
    group_counts = check_rows.groupBy(
        *(name for name in check_rows.columns if name != "is_parent")
    ).agg(
        count_if(~col("is_parent")).alias("suspects"),
        count_if("is_parent").alias("parents"),
    )
    check_nos_by_type = defaultdict(list)
    for check_no, check in enumerate(checks):
        check_nos_by_type[type(check)].append(check_no)
    failures = coalesce(
        *(
            when(
                col("check_no").isin(check_nos),
                check_type.failures(col("suspects"), col("parents")),
            )
            for check_type, check_nos in check_nos_by_type.items()
        )
    )
    check_metadata = create_local_dataframe(
        check_rows.sparkSession,
        [
            (check_no, check.model, check.kind, check.column, check.severity)
            for check_no, check in enumerate(checks)
        ],
        "check_no int, model string, check_type string, column_name string, severity string",
    )
    report = (
        check_metadata.join(
            group_counts.groupBy("check_no").agg(F.sum(failures).alias("failures")),
            "check_no",
            "left",
        )
        .withColumn("failures", zero_if_null("failures"))
        .withColumn(
            "status", when(col("failures") == 0, PASS).otherwise(col("severity"))
        )
    )
    return Gate.on_errors(report.drop("check_no"))


class _CheckProjection(NamedTuple):
    """The filter and columns that select a check's suspect rows or parent keys from a target."""

    check_no: int
    is_parent: bool
    condition: Column
    texts: list[Column]
    numbers: list[Column]


def _build_check_rows(checks: Sequence[Check], frames: Frames) -> DataFrame:
    """Return one row per check and suspect row or parent key, with its grouping values."""
    get_target_df = cache(lambda target: target.rows(frames))
    projections_by_target = defaultdict(list)
    for check_no, check in enumerate(checks):
        values = _encode_check_columns(get_target_df(check.subject), check.grouped_by)
        projections_by_target[check.subject].append(
            _CheckProjection(check_no, False, check.is_suspect(), *values)
        )
        if isinstance(check, References):
            parent_keys = _encode_check_columns(
                frames[check.parent], [check.parent_column]
            )
            projections_by_target[CheckTarget(check.parent)].append(
                _CheckProjection(check_no, True, lit(True), *parent_keys)
            )

    num_text_fields = max(
        len(projection.texts)
        for projections in projections_by_target.values()
        for projection in projections
    )
    num_numeric_fields = max(
        len(projection.numbers)
        for projections in projections_by_target.values()
        for projection in projections
    )
    text_padding = [lit(None).cast("binary")] * num_text_fields
    numeric_padding = [lit(None).cast("long")] * num_numeric_fields

    def to_struct(projection: _CheckProjection) -> Column:
        fields = (projection.texts + text_padding)[:num_text_fields] + (
            projection.numbers + numeric_padding
        )[:num_numeric_fields]
        return when(
            projection.condition,
            struct(lit(projection.check_no), lit(projection.is_parent), *fields),
        )

    check_rows = union_all(
        get_target_df(target).select(inline(array(*map(to_struct, projections))))
        for target, projections in projections_by_target.items()
    )
    value_columns = [f"value_{i}" for i in range(num_text_fields + num_numeric_fields)]
    return check_rows.toDF("check_no", "is_parent", *value_columns).filter(
        col("check_no").isNotNull()
    )


def _encode_check_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[Column], list[Column]]:
    """Encode columns in the two types shared by all checks: integers and dates as longs, the rest as packed text."""
    text_columns, numeric_columns = [], []
    for name in columns:
        match df.schema[name].dataType:
            case DateType():
                numeric_columns.append(unix_date(name).cast("long"))
            case IntegralType():
                numeric_columns.append(col(name).cast("long"))
            case _:
                text_columns.append(packed(name))
    return text_columns, numeric_columns
