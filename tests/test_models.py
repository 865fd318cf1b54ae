"""Tests that models are accurate on held-out data and that it does not leak into training.

The tweets and names defined here are synthetic.
"""

import datetime as dt
import random

import numpy as np
import pytest

from tests.support import (
    LEXICON,
    assert_same_rows,
    create_df,
    order_line,
    query_sql,
    read_table,
    records,
    run_reference_query,
    to_sorted_tuples,
    tweet,
    write_tables,
)
from tillecho.models.forecast import daily_factors
from tillecho.models.name_gender import predict_gender_from_suffix
from tillecho.plans.conversations import predict_responsible_account
from tillecho.plans.lookups import (
    guess_gender_unlisted_names,
    train_sentiment_classifier,
)
from tillecho.plans.revenue import (
    complaint_revenue_lead_test,
    forecast_daily_revenue,
    revenue_complaint_regression,
)
from tillecho.sinks.lake import VersionedTable

LABELS = {"Positive", "Neutral", "Negative"}


def read_reported_accuracy(spark, work_dir, table_name):
    return tuple(VersionedTable(f"{work_dir}/tables/{table_name}").read(spark).first())


def test_sentiment_classifier_on_held_out_labels(spark, sample_dir, tmp_path):
    tweets = read_table(sample_dir, "tweets")
    labels = read_table(sample_dir, "tweet_labels")
    result = to_sorted_tuples(train_sentiment_classifier(spark, sample_dir, tmp_path))
    assert sorted(row[0] for row in result) == sorted(
        {row["tweet_id"] for row in tweets if row["inbound"]}
    )
    assert all(
        label in LABELS and 1 / 3 <= confidence <= 1 for _, label, confidence in result
    )

    predictions = {tweet_id: label for tweet_id, label, _ in result}
    test_set = [
        row
        for row in labels
        if row["held_out"]
        and row["verdict"] in LABELS
        and row["tweet_id"] in predictions
    ]
    accuracy = np.mean(
        [predictions[row["tweet_id"]] == row["verdict"] for row in test_set]
    )
    assert accuracy >= 0.8
    assert read_reported_accuracy(
        spark, tmp_path, "sentiment_accuracy"
    ) == pytest.approx((len(test_set), accuracy))

    modified_dir = write_tables(
        tmp_path / "changed",
        tweets=[{**row, "text": row["text"] and row["text"].upper()} for row in tweets],
        tweet_labels=[
            {**row, "verdict": "Positive"} if row["held_out"] else row for row in labels
        ],
    )
    assert_same_rows(train_sentiment_classifier(spark, modified_dir), result)


@pytest.mark.parametrize(
    "held_out, expected", [(True, ("Neutral", 0.0)), (False, ("Positive", 1.0))]
)
def test_sentiment_classifier_with_single_label(spark, tmp_path, held_out, expected):
    labels = [{"tweet_id": 1, "verdict": "Positive", "held_out": held_out}]
    data_dir = write_tables(
        tmp_path, tweets=[tweet(1, None), tweet(2, "new words")], tweet_labels=labels
    )
    assert to_sorted_tuples(train_sentiment_classifier(spark, data_dir)) == [
        (1, *expected),
        (2, *expected),
    ]


def test_routing_of_recent_tweets(spark, sample_dir, tmp_path):
    tweet_days = {
        row["tweet_id"]: row["day"]
        for row in records(run_reference_query(sample_dir, "customer_tweets"))
        if row["day"]
    }
    last_day = max(tweet_days.values())
    recent_ids = {
        tweet_id for tweet_id, day in tweet_days.items() if (last_day - day).days < 56
    }
    sql = "SELECT in_response_to_tweet_id, min(author_id) FROM tweets WHERE NOT inbound GROUP BY ALL"
    accounts = dict(to_sorted_tuples(query_sql(sample_dir, sql)))

    result = to_sorted_tuples(predict_responsible_account(spark, sample_dir, tmp_path))
    assert sorted(row[0] for row in result) == sorted(recent_ids)
    evaluated = [
        (accounts[tweet_id] == account, probability)
        for tweet_id, account, probability in result
        if accounts.get(tweet_id)
    ]
    accuracy, confidence = np.mean(evaluated, axis=0)
    assert accuracy >= 0.75 and confidence == pytest.approx(accuracy, abs=0.1)
    assert read_reported_accuracy(spark, tmp_path, "routing_accuracy") == pytest.approx(
        (len(evaluated), accuracy)
    )

    tweets = read_table(sample_dir, "tweets")
    without_recent_replies = [
        row
        for row in tweets
        if row["inbound"] or row["in_response_to_tweet_id"] not in recent_ids
    ]
    assert (
        to_sorted_tuples(
            predict_responsible_account(
                spark, write_tables(tmp_path / "changed", tweets=without_recent_replies)
            )
        )
        == result
    )


def test_routing_without_training_tweets(spark, tmp_path):
    tweets = [
        tweet(1, "help"),
        tweet(1, "help"),
        tweet(2, None),
        tweet(3, parent=1, author="Desk", inbound=False),
    ]
    assert to_sorted_tuples(
        predict_responsible_account(spark, write_tables(tmp_path, tweets=tweets))
    ) == [
        (1, None, None),
        (2, None, None),
    ]


def test_gender_predictions_match_dictionary_labels(spark, sample_dir):
    result_df = guess_gender_unlisted_names(spark, sample_dir)
    grouped_lines = run_reference_query(sample_dir, "infer_gender").group_by(
        ["first_name", "gender_predicted"]
    )
    name_counts = [
        row
        for row in to_sorted_tuples(grouped_lines.aggregate([([], "count_all")]))
        if row[0]
    ]
    assert_same_rows(
        result_df.select("first_name", "dictionary_label", "n_lines"), name_counts
    )
    labeled_rows = [
        row for row in records(result_df) if row["dictionary_label"] != "Unknown"
    ]
    assert len(labeled_rows) >= 200
    assert (
        np.mean([row["model_label"] == row["dictionary_label"] for row in labeled_rows])
        >= 0.85
    )


def test_gender_prediction_excludes_dictionary_entries_for_same_name(spark):
    def predict(*entries):
        dictionary_df = create_df(
            spark,
            "first_names",
            [{"first_name": name, "name_class": label} for name, label in entries],
        )
        return to_sorted_tuples(
            predict_gender_from_suffix(
                spark.createDataFrame([("Luca",), ("LUCA",)], ["first_name"]),
                dictionary_df,
            )
        )

    excluded_entries = [("Luca", "male"), ("luca", "male"), ("Pat", "ambiguous")]
    assert predict(*excluded_entries) == [("LUCA", None), ("Luca", None)]
    assert predict(*excluded_entries, ("Bianca", "female")) == [
        ("LUCA", "Female"),
        ("Luca", "Female"),
    ]


def test_regression_on_constant_complaints_has_no_unique_fit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        tweets=[tweet(day, "bad", day * 86400) for day in range(30)],
        order_lines=[order_line(day, day, day**2) for day in range(30)],
        sentiment_lexicon=LEXICON,
    )
    assert {
        row[1:]
        for row in to_sorted_tuples(revenue_complaint_regression(spark, data_dir))
    } == {(None, None, 27)}


def test_forecast_rows_actuals_and_baseline(spark, data_dir):
    order_lines = records(run_reference_query(data_dir, "dated_lines"))
    order_lines = [
        row for row in order_lines if row["day"] and row["sub_category"] is not None
    ]
    horizon_start = max(row["day"] for row in order_lines) - dt.timedelta(days=27)

    def sum_sales(sub_category, offsets):
        matching_rows = [
            row
            for row in order_lines
            if row["sub_category"] == sub_category
            and (row["day"] - horizon_start).days in offsets
        ]
        return float(sum(row["sales"] or 0 for row in matching_rows))

    expected = [
        (
            sub_category,
            horizon_start + dt.timedelta(days=offset),
            sum_sales(sub_category, [offset]),
            sum_sales(sub_category, range(-56, 0)) / 56,
        )
        for sub_category in {
            row["sub_category"] for row in order_lines if row["day"] < horizon_start
        }
        for offset in range(28)
    ]
    result = to_sorted_tuples(forecast_daily_revenue(spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected)
    assert np.isfinite([row[4] for row in result]).all()


def test_forecast_beats_baseline_without_data_leakage(spark, sample_dir, tmp_path):
    result_df = forecast_daily_revenue(spark, sample_dir)
    actual, baseline, forecast = np.array(
        to_sorted_tuples(result_df.select("actual", "baseline", "forecast"))
    ).T
    assert np.mean((forecast - actual) ** 2) < np.mean((baseline - actual) ** 2)

    horizon_start = result_df.selectExpr("min(day)").first()[0]

    def override_horizon_rows(query_name, **overrides):
        rows = records(run_reference_query(sample_dir, query_name))
        return [
            {**row, **overrides} if row["day"] and row["day"] >= horizon_start else row
            for row in rows
        ]

    modified_dir = write_tables(
        tmp_path,
        order_lines=override_horizon_rows("dated_lines", sales=999),
        tweets=override_horizon_rows("customer_tweets", text="awful"),
        sentiment_lexicon=read_table(sample_dir, "sentiment_lexicon"),
    )
    assert to_sorted_tuples(
        forecast_daily_revenue(spark, modified_dir).drop("actual")
    ) == to_sorted_tuples(result_df.drop("actual"))


def test_forecast_uses_history_older_than_one_year():
    factors = daily_factors(
        {offset: 200 if offset % 7 == 0 else 100 for offset in range(-800, -400)}, {}
    )
    assert factors[0] > 1.5 * factors[1]
