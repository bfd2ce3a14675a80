"""Minimum covariance determinant (MCD) estimation for any number and size of groups, using only DataFrame operations.

The estimate is the mean and covariance of the subset of a group with the smallest covariance determinant. It is found
by running concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from several initial estimates: select the
rows closest to the current estimate and refit on them. Ridge regularization keeps the covariance invertible when a
feature is constant across most rows (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020).

Each step aggregates all rows once, by group and narrow distance bin, then selects bins in order of increasing distance
and weights the last one pro rata. A group's rows are therefore never sorted or collected.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    count,
    expr,
    floor,
    least,
    lit,
    log2,
    median,
    row_number,
)

from martwright.operators.joins import lookup, union_all
from martwright.sources.scratch import materialize

_BINS_PER_DOUBLING = 16
# Iteration stops once no log-determinant decreases by at least this much.
_CONVERGENCE_TOLERANCE = 0.01
# Broadcast estimates with up to this many values in total (16 MB). Larger ones use a shuffle join.
_MAX_BROADCAST_VALUES = 2_000_000


class RobustCovariance:
    """MCD estimator for rows with a `group` and a `vector` that has one feature per entry in `min_spreads`.

    The squared spreads form the ridge, so deviations of about that size never count as large, even at low variance.
    `support_fraction` is the fraction of each group used for its estimate; the rest may be arbitrary outliers.
    """

    def __init__(self, min_spreads: Sequence[float], support_fraction: float = 0.75):
        self._ridge = [spread**2 for spread in min_spreads]
        self._width = len(min_spreads)
        self._support = support_fraction
        self._pairs = list(combinations_with_replacement(range(self._width), 2))

    def fit(self, df: DataFrame) -> DataFrame:
        """Return the `centre`, row-major `precision` matrix and covariance `log_determinant` of each `group`."""
        estimates = materialize(self._starts(df))
        converged, n_active = [], estimates.count()
        rank = row_number().over(
            Window.partitionBy("group").orderBy(F.round("log_determinant", 6), "start")
        )
        while n_active:
            updated = self._concentrated(self.attach(df, estimates, n_active, "inner"))
            # Two C-steps are enough to identify the best initial estimate.
            updated = materialize(
                updated.withColumn(
                    "is_behind", rank > 1 if len(converged) == 1 else lit(False)
                )
            )
            candidates = updated.filter(~F.col("is_behind")).drop("is_behind")
            converged.append(candidates.filter("is_settled"))
            estimates = candidates.filter(~F.col("is_settled"))
            n_active = estimates.count()
        return union_all([estimates, *converged]).select(
            "group", "log_determinant", "centre", "precision"
        )

    def attach(
        self, df: DataFrame, estimates: DataFrame, n_estimates: int, how: str
    ) -> DataFrame:
        """Join each row to its group's estimates, broadcasting them if the total `n_estimates` is small enough."""
        can_broadcast = (
            n_estimates * self._width * (self._width + 1) <= _MAX_BROADCAST_VALUES
        )
        return lookup(
            df, broadcast(estimates) if can_broadcast else estimates, "group", how
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of `vector` from the joined estimate."""
        deviations = [
            f"(vector[{axis}] - centre[{axis}])" for axis in range(self._width)
        ]
        terms = (
            f"{1 + (row != col)} * precision[{row * self._width + col}] * {deviations[row]} * {deviations[col]}"
            for row, col in self._pairs
        )
        return F.abs(expr(" + ".join(terms)))

    def _starts(self, df: DataFrame) -> DataFrame:
        """Compute initial estimates from the rows on each side of every feature's median.

        An outlier cluster falls on one side for some feature, so at least one initial estimate excludes it.
        """
        # Quantizing to a tenth of the minimum spread keeps cardinality low, so exact medians need little memory.
        step_sizes = [math.sqrt(ridge) / 10 for ridge in self._ridge]
        medians = [
            median(ceil(F.col("vector")[axis] / step) * step)
            for axis, step in enumerate(step_sizes)
        ]
        group_medians = materialize(
            df.groupBy("group").agg(array(*medians).alias("medians"))
        )
        subset_ids = (
            f"{2 * axis} + int(vector[{axis}] > medians[{axis}])"
            for axis in range(self._width)
        )
        joined = self.attach(df, group_medians, group_medians.count(), "inner")
        subsets = joined.withColumn(
            "start", expr(f"explode(array({', '.join(subset_ids)}))")
        )
        moments = subsets.groupBy("group", "start").agg(
            self._moments().alias("moments")
        )
        fits = moments.withColumns(
            {"fit": self._by_moments(1.0), "before": lit(math.inf)}
        )
        # Initial estimates use too few rows for their determinants to be a valid baseline for the first C-step.
        return self._inverted(fits).withColumn("log_determinant", lit(math.inf))

    def _concentrated(self, joined: DataFrame) -> DataFrame:
        distance_bin = floor(
            _BINS_PER_DOUBLING * log2(self.squared_distance() + 1e-6)
        ).alias("shell")
        bins = joined.groupBy(
            "group", "start", F.col("log_determinant").alias("before"), distance_bin
        )
        bins = bins.agg(count("*").alias("rows"), self._moments().alias("means"))

        window = Window.partitionBy("group", "start")
        quota = (
            self._support * F.sum("rows").over(window)
            - F.sum("rows").over(window.orderBy("shell"))
            + F.col("rows")
        )
        selected = bins.withColumn("taken", least("rows", quota)).filter(
            F.col("taken") > 0
        )
        means = (
            f"sum(taken * means[{index}]) / sum(taken)"
            for index in range(self._width + len(self._pairs))
        )
        moments = selected.groupBy("group", "start", "before").agg(
            expr(f"array({', '.join(means)})").alias("moments")
        )
        # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
        correction = self._support / chi_square_cdf(
            chi_square_quantile(self._support, self._width), self._width + 2
        )
        return self._inverted(moments.withColumn("fit", self._by_moments(correction)))

    def _moments(self) -> Column:
        """Return the mean of each feature, followed by the mean of each pairwise product."""
        means = [f"avg(vector[{axis}])" for axis in range(self._width)]
        means += [f"avg(vector[{row}] * vector[{col}])" for row, col in self._pairs]
        return expr(f"array({', '.join(means)})")

    def _by_moments(self, correction: float) -> Column:
        """Compute the centre and the row-major, ridge-regularized covariance from the moments."""

        def build_entry_sql(row: int, col: int) -> str:
            index = self._width + self._pairs.index((min(row, col), max(row, col)))
            ridge = self._ridge[row] if row == col else 0
            return f"{correction}D * (moments[{index}] - moments[{row}] * moments[{col}]) + {ridge}D"

        entries = ", ".join(
            build_entry_sql(*cell) for cell in product(range(self._width), repeat=2)
        )
        return expr(
            f"struct(slice(moments, 1, {self._width}) AS centre, array({entries}) AS covariance)"
        )

    def _inverted(self, fits: DataFrame) -> DataFrame:
        """Invert each covariance matrix by Gauss-Jordan elimination. The determinant is the product of the pivots."""
        n_dims = self._width
        row = f"(place div {n_dims})"
        col = f"(place % {n_dims})"
        pivot = f"state.matrix[axis * {n_dims + 1}]"
        entry = f"""CASE
            WHEN {row} = axis THEN if({col} = axis, 1, value) / {pivot}
            WHEN {col} = axis THEN -value / {pivot}
            ELSE value - state.matrix[{row} * {n_dims} + axis] * state.matrix[axis * {n_dims} + {col}] / {pivot}
        END"""
        next_state = f"(transform(state.matrix, (value, place) -> {entry}) AS matrix, state.log + ln({pivot}) AS log)"
        initial_state = "(fit.covariance AS matrix, 0D AS log)"
        inverse = expr(
            f"aggregate(sequence(0, {n_dims - 1}), {initial_state}, (state, axis) -> {next_state})"
        )
        return fits.withColumn("inverse", inverse).select(
            "group",
            "start",
            "fit.centre",
            F.col("inverse.matrix").alias("precision"),
            F.col("inverse.log").alias("log_determinant"),
            (F.col("before") - F.col("inverse.log") < _CONVERGENCE_TOLERANCE).alias(
                "is_settled"
            ),
        )


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (degrees_of_freedom / 2 + term for term in range(1000))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the squared Mahalanobis distance enclosing `probability` of a multivariate normal distribution."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_square_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high
