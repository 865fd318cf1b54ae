"""Tests that approximate reports stay within their documented error bounds."""

import re

import numpy as np
import pytest

from tests.support import query_sql, to_sorted_tuples
from tillecho.plans.revenue import corr_bootstrap_interval
from tillecho.plans.sales import approx_order_value_quantiles
from tillecho.reports.estimates import complainer_summaries, complainers_by_period


def test_saturated_sketches_are_bounded_accurate_and_ignore_duplicates(spark):
    complaints_df = spark.range(400_000).selectExpr(
        "'B' AS brand",
        "-0.5 AS sentiment_score",
        "timestamp_seconds(id % 3 * 86400) AS parsed_date",
        "string(id % 250000) AS author_id",
    )
    summaries_df = complainer_summaries(complaints_df)
    assert summaries_df.selectExpr("max(length(authors))").first()[0] < 140_000
    estimates = to_sorted_tuples(
        complainers_by_period(summaries_df).select("approx_authors")
    )
    assert estimates[0][0] == pytest.approx(250_000, rel=0.05)
    with_duplicates_df = complainer_summaries(
        complaints_df.union(complaints_df.limit(999)).repartition(5)
    )
    assert (
        to_sorted_tuples(
            complainers_by_period(with_duplicates_df).select("approx_authors")
        )
        == estimates
    )


def test_order_value_quantiles(spark, data_dir):
    sql = """
        SELECT state, list(value ORDER BY value) FROM (
            SELECT state, sum(sales)::DOUBLE AS value FROM order_lines
            WHERE order_id IS NOT NULL AND sales IS NOT NULL GROUP BY state, order_id
        ) GROUP BY state"""
    values_by_state = dict(to_sorted_tuples(query_sql(data_dir, sql)))
    result = to_sorted_tuples(approx_order_value_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (state, len(orders)) for state, orders in values_by_state.items()
    }
    for state, n, *quantiles in result:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            within_tolerance = [
                v
                for rank, v in enumerate(values_by_state[state], 1)
                if abs(rank - probability * n) <= 0.002 * n + 1
            ]
            assert quantile in within_tolerance


def test_bootstrap_interval_is_null_with_fewer_than_ten_weeks(spark, awkward_dir):
    result = corr_bootstrap_interval(spark, awkward_dir).first()
    assert 0 < result.n_weeks < 10 and result.pearson_r is not None
    assert result[2:] == (None, None)
