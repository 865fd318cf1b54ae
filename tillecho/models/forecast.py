"""Forecast daily revenue per product group.

A single group's daily series is too noisy to model on its own. Each forecast is therefore the group's
recent level times a daily factor shared by all groups. The factor is fitted on total revenue and captures
day-of-week seasonality and the lagged effect of unusually high complaint volume.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.folders import checkpoint
from tillecho.functions.constants import constant
from tillecho.functions.stats import total

HORIZON_DAYS, BASELINE_DAYS = 28, 56
COMPLAINT_LAGS = 3
LEVEL_HALF_LIFE_DAYS = 42
PATTERN_HALF_LIFE_DAYS = 728

# Ridge penalty: a coefficient estimated from this many days is shrunk by half.
_RIDGE_DAYS = 4.0
_MAX_FACTOR = 3.0


def backtest(revenue: DataFrame, complaints: DataFrame) -> DataFrame:
    """Hold out the last `HORIZON_DAYS` of revenue per `day` and `sub_category`, and forecast them."""
    revenue = checkpoint(revenue)
    horizon_start = F.date_sub(
        F.lit(revenue.agg(F.max("day")).first()[0]).cast("date"), HORIZON_DAYS - 1
    )
    # Steps are day offsets from the start of the horizon, so training days are negative.
    step = F.datediff("day", horizon_start)
    daily_totals = dict(
        revenue.where(step < 0)
        .groupBy(step)
        .agg(F.sum("revenue").cast("double"))
        .collect()
    )
    daily_complaints = dict(
        complaints.where(step < 0).select(step, "n_complaints").collect()
    )

    # Days missing from the entire feed get no weight; a day with no sales for one group counts as 0.
    total_weight = (
        sum(2 ** (offset / LEVEL_HALF_LIFE_DAYS) for offset in sorted(daily_totals))
        or 1.0
    )
    weight = F.pow(2.0, step / LEVEL_HALF_LIFE_DAYS) / total_weight
    group_levels = (
        revenue.where(step < 0)
        .groupBy("sub_category")
        .agg(
            (
                total(F.when(step >= -BASELINE_DAYS, F.col("revenue"))).cast("double")
                / BASELINE_DAYS
            ).alias("baseline"),
            total((F.col("revenue") * weight).cast("decimal(28,6)")).alias("level"),
        )
    )
    factors = constant(daily_factors(daily_totals, daily_complaints), "array<double>")
    return (
        group_levels.select("*", F.posexplode(factors).alias("step", "factor"))
        .withColumn("day", F.date_add(horizon_start, "step"))
        .join(revenue, ["sub_category", "day"], "left")
        .select(
            "sub_category",
            "day",
            F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("actual"),
            "baseline",
            (F.col("level") * F.col("factor")).alias("forecast"),
        )
    )


def daily_factors(
    totals: Mapping[int, float], complaints: Mapping[int, int]
) -> list[float]:
    """Predict each horizon day's revenue relative to an average day, using ridge regression on all earlier days.

    Inputs are keyed by negative day offsets. Older days are downweighted; unknown complaint counts are assumed average.
    """
    steps = pd.RangeIndex(min([0, *totals, *complaints]), HORIZON_DAYS)

    def compute_relative_deviation(values: Mapping[int, float]) -> pd.Series:
        series = pd.Series(values, dtype=float).reindex(steps)
        rolling_mean = series.rolling(HORIZON_DAYS, center=True, min_periods=7).mean()
        return (series / rolling_mean.where(rolling_mean > 0)).clip(0, _MAX_FACTOR) - 1

    target = compute_relative_deviation(totals)
    complaint_deviation = compute_relative_deviation(complaints)
    weekday_dummies = [steps % 7 == weekday for weekday in range(7)]
    lag_features = [
        complaint_deviation.shift(lag).fillna(0) for lag in range(1, COMPLAINT_LAGS + 1)
    ]
    features = np.column_stack(weekday_dummies + lag_features).astype(float)

    train_features = features[target.notna()]
    penalty = _RIDGE_DAYS * np.identity(features.shape[1])
    weighted = train_features.T * np.exp2(
        steps[target.notna()].to_numpy() / PATTERN_HALF_LIFE_DAYS
    )
    coefficients = np.linalg.solve(
        weighted @ train_features + penalty, weighted @ target.dropna().to_numpy()
    )
    return np.clip(1 + features[-HORIZON_DAYS:] @ coefficients, 0, _MAX_FACTOR).tolist()
