"""Linear regressions of daily revenue and daily complaints on each other's lagged values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.functions.constants import constant_table
from tillecho.functions.dates import calendar_day_window, iso_weekday
from tillecho.models.least_squares import Moments

# Monetary amounts have four decimal places, so scaling by this factor gives integers.
_MONEY_UNITS = 10_000

_EFFECTS_SCHEMA = "term string, coefficient double, std_error double, n_days bigint"
_GRANGER_SCHEMA = "leader string, follower string, n_days bigint, f_statistic double, explained_share double"


def estimate_complaint_effects(
    revenue: DataFrame, complaints: DataFrame, n_lags: int = 3
) -> DataFrame:
    """Regress daily revenue on complaint counts at lags 0 to `n_lags` and a weekend indicator.

    Return one row per `term`. Estimates are null if the fit isn't unique.
    """
    lagged_complaints, lag_cols = _with_lags(
        complaints, F.col("n_complaints"), "lag", n_lags
    )
    scaled_revenue = (F.col("revenue") * _MONEY_UNITS).alias("money")
    moments = Moments.of(
        lagged_complaints.join(revenue, "day").select(
            *_calendar_terms(), *lag_cols, scaled_revenue
        )
    )

    terms = ["intercept", *lag_cols, "weekend"]
    results = [{"term": term, "n_days": moments.n_rows} for term in terms]
    if fit := moments.fit("money", terms):
        for result, coefficient, std_error in zip(
            results, fit.coefficients, fit.std_errors
        ):
            result.update(
                coefficient=coefficient / _MONEY_UNITS,
                std_error=std_error / _MONEY_UNITS,
            )
    return constant_table(revenue.sparkSession, results, _EFFECTS_SCHEMA)


def run_granger_tests(
    revenue: DataFrame, complaints: DataFrame, n_lags: int = 3
) -> DataFrame:
    """Test for Granger causality between revenue and complaints in both directions (Granger, 1969).

    `explained_share` is the fraction of the `follower`'s squared error removed by adding the `leader`'s lags.
    Under the null hypothesis, `f_statistic` is about 1. Both are null if the fit isn't unique or has zero residual.
    """
    lagged_complaints, complaint_lag_cols = _with_lags(
        complaints, F.col("n_complaints"), "complaints", n_lags
    )
    lagged_revenue, revenue_lag_cols = _with_lags(
        revenue, F.col("revenue") * _MONEY_UNITS, "revenue", n_lags
    )
    moments = Moments.of(
        lagged_complaints.join(lagged_revenue, "day").select(
            *_calendar_terms(), *complaint_lag_cols, *revenue_lag_cols
        )
    )

    lag_cols = {"complaints": complaint_lag_cols, "revenue": revenue_lag_cols}
    results = []
    for leader, follower in (("complaints", "revenue"), ("revenue", "complaints")):
        target, *target_lag_cols = lag_cols[follower]
        restricted_terms = ["intercept", "weekend", *target_lag_cols]
        full_terms = restricted_terms + lag_cols[leader][1:]
        restricted_fit = moments.fit(target, restricted_terms)
        full_fit = moments.fit(target, full_terms)
        result = {"leader": leader, "follower": follower, "n_days": moments.n_rows}
        if full_fit and full_fit.residual:
            rss_reduction = restricted_fit.residual - full_fit.residual
            residual_variance = full_fit.residual / (moments.n_rows - len(full_terms))
            result.update(
                f_statistic=float(rss_reduction / n_lags / residual_variance),
                explained_share=float(rss_reduction / restricted_fit.residual),
            )
        results.append(result)
    return constant_table(revenue.sparkSession, results, _GRANGER_SCHEMA)


def _with_lags(
    daily_df: DataFrame, value: Column, prefix: str, n_lags: int
) -> tuple[DataFrame, list[str]]:
    """Return `value` at lags 0 to `n_lags` per day, and the lag column names. Drop days with a missing lag."""
    lags = {
        f"{prefix}{k}": F.max(value).over(calendar_day_window(-k, -k))
        for k in range(n_lags + 1)
    }
    return daily_df.withColumns(lags).select("day", *lags).dropna(), list(lags)


def _calendar_terms() -> list[Column]:
    return [
        F.lit(1).alias("intercept"),
        (iso_weekday(F.col("day")) >= 6).alias("weekend"),
    ]
