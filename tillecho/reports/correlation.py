"""Correlation between complaints and revenue, with robustness checks.

All reports use the daily totals from `reports.daily`; `days` is the output of `join_daily_totals`. Input size
depends on the date range rather than the data volume, so single-partition windows are safe here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillecho.folders import checkpoint
from tillecho.functions.constants import constant
from tillecho.functions.dates import calendar_day_window, week_start
from tillecho.functions.stats import correlation, pearson, ratio


def overall(days: DataFrame) -> DataFrame:
    """Return one row with `n_days` and the Pearson correlation across all days, or null if it is undefined."""
    return days.agg(*_correlation_aggregates())


def lagged_correlations(
    revenue: DataFrame, complaints: DataFrame, max_lag_days: int = 14
) -> DataFrame:
    """Compute the correlation at each lag. A positive lag means that complaints lead revenue."""
    lags = F.sequence(F.lit(-max_lag_days), F.lit(max_lag_days))
    by_lag = (
        complaints.withColumn("lag_days", F.explode(lags))
        .withColumn("day", F.date_add("day", "lag_days"))
        .join(revenue, "day")
        .groupBy("lag_days")
        .agg(*_correlation_aggregates())
    )
    return _fill_missing_keys(lags, "lag_days", by_lag, "n_days")


def rolling(days: DataFrame, window_days: int = 28, min_days: int = 7) -> DataFrame:
    """Compute the rolling correlation over a trailing window of calendar days."""
    trailing_window = calendar_day_window(1 - window_days, 0)
    n_days = F.count("*").over(trailing_window)
    return days.select(
        "day",
        n_days.alias("n_days"),
        ratio(F.sum("revenue").over(trailing_window), n_days).alias("mean_revenue"),
        F.avg("n_complaints").over(trailing_window).alias("mean_complaints"),
        F.when(
            n_days >= min_days, pearson("n_complaints", "revenue", trailing_window)
        ).alias("pearson_r"),
    )


def robust_correlations(days: DataFrame) -> DataFrame:
    """Compute correlation variants that control for outliers, weekday effects, trends and tweet volume."""
    metric_cols = ("n_complaints", "revenue")
    variants = {
        "rank": [_average_rank(name) for name in metric_cols],
        "weekday_adjusted": [_minus_weekday_mean(name) for name in metric_cols],
        "daily_change": [
            F.col(name) - F.max(name).over(calendar_day_window(-1, -1))
            for name in metric_cols
        ],
        "complaint_share": [ratio("n_complaints", "n_tweets"), F.col("revenue")],
    }
    pairs = [
        F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")).alias(name)
        for name, (x, y) in variants.items()
    ]
    by_variant = (
        days.select(*pairs)
        .unpivot([], list(variants), "variant", "pair")
        .groupBy("variant")
        .agg(F.count("pair.x").alias("n_days"), pearson("pair.x", "pair.y").alias("r"))
    )
    return _fill_missing_keys(F.lit(list(variants)), "variant", by_variant, "n_days")


def revenue_around_peaks(
    days: DataFrame, percentile: int = 90, max_offset_days: int = 7
) -> DataFrame:
    """Compute mean revenue by offset from peak days, on which complaints exceed the given percentile."""
    global_window = Window.partitionBy()
    offset_window = calendar_day_window(-max_offset_days, max_offset_days)
    # A day exceeds the percentile if and only if at least that share of all days has fewer complaints.
    n_days_below = F.rank().over(Window.orderBy("n_complaints")) - 1
    by_offset = (
        days.withColumn(
            "is_peak",
            n_days_below * 100 >= F.count("*").over(global_window) * percentile,
        )
        .withColumn(
            "usual",
            ratio(
                F.sum("revenue").over(global_window), F.count("*").over(global_window)
            ),
        )
        .withColumn(
            "peaks",
            F.collect_list(F.when(F.col("is_peak"), F.col("day"))).over(offset_window),
        )
        .withColumn("peak", F.explode("peaks"))
        .groupBy(F.datediff("day", "peak").alias("offset_days"))
        .agg(
            F.count("*").alias("n_peaks"),
            ratio(F.sum("revenue"), F.count("*")).alias("mean_revenue"),
            F.first("usual").alias("usual"),
        )
        .withColumn("revenue_ratio", ratio("mean_revenue", "usual"))
        .drop("usual")
    )
    return _fill_missing_keys(
        F.sequence(F.lit(-max_offset_days), F.lit(max_offset_days)),
        "offset_days",
        by_offset,
        "n_peaks",
    )


def brand_product_matrix(revenue: DataFrame, complaints: DataFrame) -> DataFrame:
    """Correlate daily complaints per `brand` with daily revenue per `sub_category`, on days present in both.

    Brand series are zero-filled and mean-centred. Days on which a sub-category has no sales then contribute
    nothing to the co-moment, so the matrix needs only one join on `day` with the sparse revenue rows.
    """
    revenue, complaints = checkpoint(revenue), checkpoint(complaints)
    # Safe to collect: the number of days is bounded by the date range.
    days = [
        day
        for (day,) in complaints.select("day")
        .intersect(revenue.select("day"))
        .collect()
    ]
    n_days = len(days)
    calendar = constant([day.isoformat() for day in days], "array<date>")
    is_shared_day = F.array_contains(calendar, F.col("day"))

    brand_series = (
        complaints.filter(is_shared_day & (F.col("n_complaints") > 0))
        .groupBy("brand")
        .agg(F.sum("n_complaints").alias("brand_total"))
        .withColumn("day", F.explode(calendar))
        .join(complaints, ["day", "brand"], "left")
        .withColumn(
            "x",
            F.coalesce("n_complaints", F.lit(0)) - ratio("brand_total", F.lit(n_days)),
        )
        .withColumn(
            "x_moment", F.sum(F.col("x") ** 2).over(Window.partitionBy("brand"))
        )
    )

    sub_category_window = Window.partitionBy("sub_category")
    y = F.col("revenue").cast("double")
    mean = ratio("group_total", F.lit(n_days))
    deviation = ratio(F.col("revenue") * n_days - F.col("group_total"), F.lit(n_days))
    n_days_without_sales = n_days - F.count("*").over(sub_category_window)
    sub_category_series = (
        revenue.filter(is_shared_day & F.col("sub_category").isNotNull())
        .withColumn("group_total", F.sum("revenue").over(sub_category_window))
        .withColumn(
            "y_moment",
            F.sum(deviation**2).over(sub_category_window)
            + n_days_without_sales * mean**2,
        )
    )
    return (
        brand_series.join(sub_category_series, "day")
        .groupBy("brand", "sub_category")
        .agg(
            F.lit(n_days).cast("bigint").alias("n_days"),
            F.first("brand_total").alias("n_complaints"),
            F.first("group_total").alias("revenue"),
            correlation(
                F.sum(F.col("x") * y), F.first("x_moment"), F.first("y_moment")
            ).alias("pearson_r"),
        )
    )


def weekly_bootstrap(
    days: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 50_000,
    min_weeks: int = 10,
) -> DataFrame:
    """Estimate a confidence interval for the correlation with a weekly block bootstrap (Künsch, 1989).

    Weeks start on Monday and are pre-aggregated, so a resample sums one row per sampled week. Each draw is
    a hash of the resample id and draw index, which keeps the interval deterministic even if a task is retried.
    """
    global_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    centred = days.select(
        (F.dense_rank().over(Window.orderBy(week_start(F.col("day")))) - 1).alias(
            "week"
        ),
        pearson("n_complaints", "revenue", global_window).alias("pearson_r"),
        *[
            (
                F.col(name).cast("double")
                - F.avg(F.col(name).cast("double")).over(global_window)
            ).alias(alias)
            for alias, name in (("x", "n_complaints"), ("y", "revenue"))
        ],
    )
    terms = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "yy": "y * y", "xy": "x * y"}
    weekly_sums = [F.sum(F.expr(term)).alias(name) for name, term in terms.items()]
    weeks = checkpoint(centred.groupBy("week", "pearson_r").agg(*weekly_sums))
    n_weeks, pearson_r = weeks.agg(F.count("*"), F.first("pearson_r")).first()
    can_bootstrap = n_weeks >= min_weeks and pearson_r is not None

    resamples = (
        days.sparkSession.range(n_resamples if can_bootstrap else 0)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(n_weeks))))
        .select(
            "id", F.pmod(F.xxhash64("id", "draw"), F.lit(max(n_weeks, 1))).alias("week")
        )
        # Safe to broadcast: four-digit years allow at most about half a million weeks.
        .join(F.broadcast(weeks), "week")
        .groupBy("id")
        .agg(*[F.sum(name).alias(name) for name in terms])
        .select(
            correlation(
                F.expr("xy - x * y / n"), _central_moment("x"), _central_moment("y")
            ).alias("r")
        )
    )
    tail_probability = (1 - confidence) / 2
    return resamples.agg(
        F.percentile("r", [tail_probability, 1 - tail_probability]).alias("bounds")
    ).select(
        F.lit(n_weeks).cast("bigint").alias("n_weeks"),
        F.lit(pearson_r).cast("double").alias("pearson_r"),
        F.get("bounds", 0).alias("lower_r"),
        F.get("bounds", 1).alias("upper_r"),
    )


def to_date(days: DataFrame) -> DataFrame:
    """Add `r_to_date`, the cumulative correlation up to and including each day."""
    return days.withColumn(
        "r_to_date", pearson("n_complaints", "revenue", Window.orderBy("day"))
    )


def _correlation_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_days"),
        pearson("n_complaints", "revenue").alias("pearson_r"),
    ]


def _fill_missing_keys(
    expected_keys: Column, key_col: str, results: DataFrame, count_col: str
) -> DataFrame:
    """Add a row for each expected key missing from `results`, with 0 in `count_col` and null for other metrics."""
    keys = results.sparkSession.range(1, numPartitions=1).select(
        F.explode(expected_keys).alias(key_col)
    )
    return keys.join(results, key_col, "left").fillna({count_col: 0})


def _average_rank(col_name: str) -> Column:
    rank_window = Window.orderBy(col_name)
    return (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2


def _minus_weekday_mean(col_name: str) -> Column:
    """Subtract the weekday mean. Division comes last so that a value equal to the mean gives exactly 0."""
    weekday_window = Window.partitionBy(F.weekday("day"))
    n = F.count("*").over(weekday_window)
    return ratio(F.col(col_name) * n - F.sum(col_name).over(weekday_window), n)


def _central_moment(col_name: str) -> Column:
    """Compute the sum of squared deviations from a resample's sums, or null if it is within rounding error of 0."""
    sum_of_squares = F.col(col_name * 2)
    moment = sum_of_squares - F.col(col_name) ** 2 / F.col("n")
    return F.when(moment > sum_of_squares * 1e-12, moment)
