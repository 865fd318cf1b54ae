"""Sales and margin analysis by product, state and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillecho.operators.frames import decimals_as_doubles
from tillecho.reports import estimates, sales
from tillecho.sources.tables import Tables


def sales_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts, revenue and profit by product category and predicted gender.

    A customer is a distinct `customer_name`. `revenue_share` is each label's share of its category's revenue,
    including `Unknown`.
    """
    tables = Tables(spark, data_dir)
    return decimals_as_doubles(
        sales.totals_by_gender(tables.order_lines, tables.first_names)
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by state, category and sub-category, with the grand total at depth 0.

    `depth` distinguishes subtotal nulls from nulls in the data. The order count is a distinct count, so unlike
    the other measures it is not additive across levels.
    """
    return decimals_as_doubles(sales.rollup_totals(Tables(spark, data_dir).order_lines))


def discount_profit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product group's margin by discount band to show where it becomes unprofitable.

    `band` is `none`, `low` (up to 20%), `medium` (up to 50%), `high` (above 50%), or `unknown` for a null or
    out-of-range discount.
    """
    return decimals_as_doubles(
        sales.margin_by_discount(Tables(spark, data_dir).order_lines)
    )


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in each state.

    Each row includes the predicted gender, order count and last order date. Ties are broken by name, and
    lines without a state or name are excluded.
    """
    tables = Tables(spark, data_dir)
    return decimals_as_doubles(
        sales.top_customers(tables.order_lines, tables.first_names)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention as the share of each month's new customers who order in each later month.

    Returns one row per `cohort` and `months_later` with at least one order. A customer's cohort is the month
    of their first dated order line.
    """
    return decimals_as_doubles(
        sales.cohort_retention(Tables(spark, data_dir).order_lines)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of order value in each state.

    An order's value is the sum of its lines in that state. Each estimate is an actual order value, with a
    relative rank error of at most 1/10,000.
    """
    return estimates.order_value_quantiles(Tables(spark, data_dir).order_lines)
