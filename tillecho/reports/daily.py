"""Daily and monthly revenue and complaint totals.

The date is the only join key between the feeds. Each is aggregated to one row per day before the join, since
joining raw rows would multiply revenue by the number of tweets. Rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillecho.functions.dates import utc_date
from tillecho.functions.names import UNKNOWN_GENDER
from tillecho.functions.sentiment import is_complaint
from tillecho.functions.stats import ratio, total
from tillecho.operators.brands import UNKNOWN_BRAND
from tillecho.operators.facts import filter_dated_sales, filter_timestamped_tweets


def tweet_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for `n_tweets` and `n_complaints`."""
    return [
        F.count("*").alias("n_tweets"),
        F.count_if(is_complaint()).alias("n_complaints"),
    ]


def revenue_by_day(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `revenue` and `n_lines` by `day` and `group_cols`, pre-aggregating to avoid parsing every row's date."""
    by_raw_date = lines.groupBy("order_date", *group_cols).agg(
        F.sum("sales").alias("sales"), F.count("*").alias("n")
    )
    return (
        filter_dated_sales(by_raw_date)
        .groupBy("day", *group_cols)
        .agg(total("sales").alias("revenue"), F.sum("n").alias("n_lines"))
    )


def complaints_by_day(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `n_tweets` and `n_complaints` by UTC `day` and `group_cols`."""
    return (
        filter_timestamped_tweets(facts)
        .groupBy("day", *group_cols)
        .agg(*tweet_count_aggregates())
    )


def join_daily_totals(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Inner join the daily totals of both feeds. Missing days are never filled."""
    return revenue_by_day(lines).join(complaints_by_day(facts), "day")


def daily_dashboard(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the same totals as `join_daily_totals`, plus daily counts of rows with a known gender or brand."""
    sales = lines.groupBy(F.col("parsed_date").alias("day")).agg(
        total("sales").alias("revenue"),
        F.count("*").alias("n_lines"),
        F.count_if(F.col("gender_predicted") != UNKNOWN_GENDER).alias("n_gendered"),
    )
    n_branded = F.count_if(F.col("brand") != UNKNOWN_BRAND).alias("n_branded")
    return sales.join(
        filter_timestamped_tweets(facts)
        .groupBy("day")
        .agg(*tweet_count_aggregates(), n_branded),
        "day",
    )


def monthly_totals(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute totals for each month in either feed, with revenue growth over the previous calendar month."""
    month = F.trunc("day", "month").alias("month")
    sales = (
        filter_dated_sales(lines)
        .groupBy(month)
        .agg(
            total("sales").alias("revenue"),
            total("profit").alias("profit"),
            F.count_distinct("order_id").alias("n_orders"),
        )
    )
    months = sales.join(
        filter_timestamped_tweets(facts).groupBy(month).agg(*tweet_count_aggregates()),
        "month",
        "full",
    ).fillna(0)
    previous_month_window = Window.orderBy(
        F.year("month") * 12 + F.month("month")
    ).rangeBetween(-1, -1)
    previous_revenue = F.max("revenue").over(previous_month_window)
    return months.withColumns(
        {
            "revenue_growth": F.when(
                previous_revenue > 0, ratio("revenue", previous_revenue) - 1
            ),
            "complaints_per_order": ratio("n_complaints", "n_orders"),
        }
    )


def fact_counts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Count rows in both fact tables and sum revenue by day, category and label, including undated rows."""
    sales = lines.groupBy(
        F.lit("fact_sales").alias("fact_table"),
        F.col("parsed_date").alias("day"),
        "category",
        F.col("gender_predicted").alias("label"),
    ).agg(F.count("*").alias("n_rows"), total("sales").alias("revenue"))
    tweets = facts.groupBy(
        F.lit("fact_tweets").alias("fact_table"),
        utc_date(F.col("parsed_date")).alias("day"),
        "category",
        F.col("sentiment_label").alias("label"),
    ).agg(F.count("*").alias("n_rows"))
    return sales.unionByName(tweets, allowMissingColumns=True)
