"""Totals, ratios and correlations that return 0 or null instead of raising on empty or degenerate input."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# A standard deviation up to this fraction of the absolute mean is treated as floating-point noise.
VARIANCE_TOLERANCE = 1e-13


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none. Decimals stay exact."""
    return F.coalesce(F.sum(column), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def share_of_total(column: str, *partition_cols: str) -> Column:
    """Return each value's share of its window partition's total. Intended for aggregated rows."""
    return ratio(column, F.sum(column).over(Window.partitionBy(*partition_cols)))


def correlation(co_moment: Column, x_moment: Column, y_moment: Column) -> Column:
    """Compute Pearson's r from central moments, clamped to [-1, 1]. Return null unless both variances are positive."""
    r = F.try_divide(co_moment, F.sqrt(x_moment * y_moment))
    return F.when(
        (x_moment > 0) & (y_moment > 0), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
    )


def pearson(
    x: Column | str, y: Column | str, window: WindowSpec | None = None
) -> Column:
    """Compute Pearson's r over a group or window, returning null if either column is constant.

    In each row, `x` and `y` must be both null or both non-null.
    """
    x, y = _to_double(x), _to_double(y)

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    def variance_or_null(values: Column) -> Column:
        variance = apply_window(F.var_pop(values))
        return F.when(
            F.sqrt(variance) > F.abs(apply_window(F.avg(values))) * VARIANCE_TOLERANCE,
            variance,
        )

    return correlation(
        apply_window(F.covar_pop(x, y)), variance_or_null(x), variance_or_null(y)
    )


def _to_double(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")
