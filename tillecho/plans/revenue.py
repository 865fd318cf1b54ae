"""Revenue and complaint analysis: daily time series, correlations, regressions and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.models.forecast import backtest
from tillecho.models.regression import estimate_complaint_effects, run_granger_tests
from tillecho.operators.frames import decimals_as_doubles
from tillecho.reports import correlation
from tillecho.reports.daily import (
    complaints_by_day,
    monthly_totals,
    revenue_by_day,
    join_daily_totals,
)
from tillecho.sources.tables import Tables


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and number of sales lines per day.

    Returns count against revenue, and copies count each time. Lines without a valid date are left out, and a
    day without lines has no row.
    """
    return decimals_as_doubles(revenue_by_day(Tables(spark, data_dir).order_lines))


def daily_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer tweets and complaints (tweets with a negative score) per UTC day.

    Duplicates are included. Tweets without a valid timestamp are excluded, and days without tweets have no row.
    """
    return complaints_by_day(Tables(spark, data_dir).scored_tweets)


def revenue_vs_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join daily revenue and daily complaints on the day.

    Days missing from either feed are dropped rather than zero-filled, since a feed outage does not imply
    zero customer activity.
    """
    return decimals_as_doubles(_load_daily_totals(spark, data_dir))


def monthly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics for both feeds, including revenue growth and complaints per order.

    Returns one row per month present in either feed, zero-filling the missing side. Growth is null unless the
    previous calendar month had positive revenue.
    """
    tables = Tables(spark, data_dir)
    return decimals_as_doubles(monthly_totals(tables.order_lines, tables.scored_tweets))


def complaint_revenue_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between daily complaints and daily revenue.

    Returns a single row covering the days in `revenue_vs_complaints`. The correlation is null if there is
    only one day or either series is constant.
    """
    return correlation.overall(_load_daily_totals(spark, data_dir))


def lagged_complaint_revenue_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-correlation of complaints and revenue at lags of up to two weeks.

    Returns one row for each `lag_days` from -14 to 14; a positive lag means complaints lead revenue. Lags are
    in calendar days, so a missing day drops a pair without shifting the series.
    """
    tables = Tables(spark, data_dir)
    return correlation.lagged_correlations(
        revenue_by_day(tables.order_lines), complaints_by_day(tables.scored_tweets)
    )


def rolling_complaint_revenue_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation over a trailing window of 28 calendar days.

    Returns one row per day present in both feeds, with the window's means. Missing days reduce the sample
    size, and the correlation is null for windows with fewer than seven days of data.
    """
    return correlation.rolling(_load_daily_totals(spark, data_dir))


def robust_complaint_revenue_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the correlation's robustness to outliers, weekly seasonality, trends and changes in tweet volume.

    Returns one row per `variant`: `rank` correlates ranks, `weekday_adjusted` uses deviations from the weekday
    mean, `daily_change` uses day-over-day differences, and `complaint_share` uses complaints per tweet.
    """
    return correlation.robust_correlations(_load_daily_totals(spark, data_dir))


def corr_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for the correlation with a weekly block bootstrap.

    Whole weeks are resampled because the daily series are autocorrelated. Returns a single, deterministic row.
    The bounds are null with fewer than ten weeks of data.
    """
    return correlation.weekly_bootstrap(_load_daily_totals(spark, data_dir))


def revenue_around_complaint_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue in the week before and after the top 10% of days by complaint count.

    Returns one row for each `offset_days` from -7 to 7. `revenue_ratio` is relative to the mean over all days
    present in both feeds, so a value below 1 after a peak suggests lost sales.
    """
    return correlation.revenue_around_peaks(_load_daily_totals(spark, data_dir))


def brand_product_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each brand's daily complaints with each product sub-category's daily revenue.

    Returns one row per brand and sub-category, computed over all days present in both feeds and zero-filling
    days without activity. With this many comparisons, some correlations will be strong by chance.
    """
    tables = Tables(spark, data_dir)
    revenue = revenue_by_day(tables.order_lines, "sub_category")
    complaints = complaints_by_day(tables.tweets_with_tagged_complaints, "brand")
    return decimals_as_doubles(correlation.brand_product_matrix(revenue, complaints))


def revenue_complaint_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily revenue on complaints at lags of zero to three days, controlling for weekends.

    Returns one row per `term` of an ordinary least-squares fit, with its coefficient and standard error. Both
    are null if the fit has no unique solution.
    """
    tables = Tables(spark, data_dir)
    return estimate_complaint_effects(
        revenue_by_day(tables.order_lines), complaints_by_day(tables.scored_tweets)
    )


def complaint_revenue_lead_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Granger causality tests between complaints and revenue, using three daily lags.

    Returns one row per direction. An `f_statistic` well above 1 suggests that one series leads the other,
    but does not establish causation.
    """
    tables = Tables(spark, data_dir)
    return run_granger_tests(
        revenue_by_day(tables.order_lines), complaints_by_day(tables.scored_tweets)
    )


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the revenue forecast on the last four weeks against actuals and a constant baseline.

    Returns one row per sub-category and day. `baseline` is the daily mean of the preceding eight weeks. No
    data from the four-week holdout period leaks into the forecast.
    """
    tables = Tables(spark, data_dir)
    lines = tables.order_lines.filter(F.col("sub_category").isNotNull())
    return backtest(
        revenue_by_day(lines, "sub_category"), complaints_by_day(tables.scored_tweets)
    )


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return join_daily_totals(tables.order_lines, tables.scored_tweets)
