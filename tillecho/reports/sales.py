"""Sales reports. Grouping keys are compared exactly, nulls form their own group, and rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillecho.functions.dates import order_day
from tillecho.functions.names import first_name, normalize_name
from tillecho.functions.stats import ratio, share_of_total, total
from tillecho.operators.facts import filter_dated_sales
from tillecho.operators.frames import with_columns_once
from tillecho.operators.gender import with_gender
from tillecho.operators.ranking import top_per_group


def totals_by_gender(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Aggregate customers, revenue and profit by category and predicted gender.

    Lines are pre-aggregated so that gender is looked up once per customer and category.
    """
    customers = lines.groupBy("category", "customer_name").agg(
        F.count("*").alias("n_lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )
    return (
        with_gender(customers, names)
        .groupBy("category", "gender_predicted")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("customer_name").alias("n_customers"),
            *_revenue_profit_aggregates(),
        )
        .withColumn("revenue_share", share_of_total("revenue", "category"))
    )


def rollup_totals(
    lines: DataFrame, levels: Sequence[str] = ("state", "category", "sub_category")
) -> DataFrame:
    """Roll up sales over `levels`. `depth` is the number of levels grouped by, with 0 for the grand total."""
    # A rollup of empty input has no rows; this placeholder keeps the grand total row without affecting its values.
    placeholder = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("is_line")
    )
    totals = (
        lines.withColumn("is_line", F.lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count_if("is_line").alias("n_lines"),
            F.count_distinct("order_id").alias("n_orders"),
            total("quantity").alias("units"),
            *_revenue_profit_aggregates(),
        )
        .filter((F.col("n_lines") > 0) | (F.col("depth") == 0))
    )
    metric_cols = [
        "n_lines",
        "n_orders",
        "units",
        "revenue",
        "profit",
        ratio("profit", "revenue").alias("margin"),
    ]
    return totals.select("depth", *levels, *metric_cols)


def margin_by_discount(lines: DataFrame) -> DataFrame:
    """Compute the margin and number of loss-making lines by sub-category and discount band."""
    return (
        lines.groupBy(
            "sub_category",
            _discount_band(F.col("discount").cast("double")).alias("band"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("profit") < 0).alias("n_loss_lines"),
            *_revenue_profit_aggregates(),
        )
        .withColumn("margin", ratio("profit", "revenue"))
    )


def top_customers(lines: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customers by revenue in each state."""
    customers = (
        lines.filter(F.col("state").isNotNull() & F.col("customer_name").isNotNull())
        .groupBy("state", "customer_name")
        .agg(
            total("sales").alias("revenue"),
            F.count_distinct("order_id").alias("n_orders"),
            F.max(order_day(F.col("order_date"))).alias("last_order"),
        )
    )
    top_by_state = top_per_group(
        customers, ["state"], [F.desc("revenue"), "customer_name"], k
    )
    return with_gender(top_by_state, names).select(
        "state",
        "place",
        "customer_name",
        "gender_predicted",
        "revenue",
        "n_orders",
        "last_order",
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the month of the first order.

    Lines are pre-aggregated to one row per customer and month, so window partitions stay small even for
    the most active customers.
    """
    cohort_window = Window.partitionBy("cohort")
    return (
        filter_dated_sales(lines.filter(F.col("customer_name").isNotNull()))
        .groupBy("customer_name", F.trunc("day", "month").alias("month"))
        .agg(F.sum("sales").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_name")))
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("n_customers"), total("sales").alias("revenue"))
        .withColumn(
            "retention", ratio("n_customers", F.max("n_customers").over(cohort_window))
        )
    )


def unlisted_names(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Return `first_name_totals` for names not in the dictionary, suggesting an entry with the same normalized form."""
    normalized_name = normalize_name(F.col("first_name"))
    suggestions = names.groupBy(normalized_name.alias("spelling")).agg(
        F.min("first_name").alias("suggestion")
    )
    return (
        first_name_totals(lines)
        .join(names, "first_name", "left_anti")
        .withColumn("spelling", normalized_name)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def first_name_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines, customers and revenue by first name, excluding null and empty names."""
    customers = lines.groupBy("customer_name").agg(
        F.count("*").alias("n"), F.sum("sales").alias("sales")
    )
    return (
        with_columns_once(customers, first_name=first_name(F.col("customer_name")))
        .filter(F.col("first_name") != "")
        .groupBy("first_name")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count("*").alias("n_customers"),
            total("sales").alias("revenue"),
        )
    )


def _discount_band(discount: Column) -> Column:
    return (
        F.when(discount.isNull() | ~discount.between(0, 1), "unknown")
        .when(discount == 0, "none")
        .when(discount <= 0.2, "low")
        .when(discount <= 0.5, "medium")
        .otherwise("high")
    )


def _revenue_profit_aggregates() -> list[Column]:
    return [total("sales").alias("revenue"), total("profit").alias("profit")]
