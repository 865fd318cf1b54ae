"""Check reports against hand-calculated values. All tweets are synthetic test data."""

import datetime as dt

from tests.support import (
    LEXICON,
    assert_same_rows,
    order_line,
    to_sorted_tuples,
    tweet,
    write_tables,
)
from tillecho.plans.conversations import conversation_outcomes
from tillecho.plans.revenue import (
    lagged_complaint_revenue_corr,
    revenue_around_complaint_peaks,
)


def write_daily_tables(data_dir, complaint_counts, revenue=()):
    """Write tables with the given daily complaint counts and revenue, plus one neutral tweet per day."""
    texts = [
        (day, text)
        for day, count in enumerate(complaint_counts)
        for text in ["hello", *["bad"] * count]
    ]
    return write_tables(
        data_dir,
        tweets=[
            tweet(tweet_id, text, day * 86400)
            for tweet_id, (day, text) in enumerate(texts)
        ],
        order_lines=[
            order_line(day, day, amount) for day, amount in enumerate(revenue)
        ],
        sentiment_lexicon=LEXICON,
    )


def test_positive_lag_means_complaints_lead_revenue(spark, tmp_path):
    complaint_counts = [1, 5, 0, 2, 7, 3, 3, 0]
    data_dir = write_daily_tables(
        tmp_path,
        complaint_counts,
        [50, 90, *(100 - 10 * count for count in complaint_counts)],
    )
    stats_by_lag = {
        lag: tuple(stats)
        for lag, *stats in to_sorted_tuples(
            lagged_complaint_revenue_corr(spark, data_dir)
        )
    }
    assert_same_rows(
        [stats_by_lag[2], stats_by_lag[9], stats_by_lag[-8]],
        [(8, -1.0), (1, None), (0, None)],
    )
    assert stats_by_lag[-2][0] == 6 and stats_by_lag[-2][1] > -0.9


def test_peak_is_strictly_above_90th_percentile(spark, tmp_path):
    # The 90th percentile (ninth of ten sorted counts) is 3, so only the day with 4 is a peak. Mean revenue is 55.
    data_dir = write_daily_tables(
        tmp_path, [0, 3, 0, 4, 1, 1, 3, 0, 2, 2], range(10, 101, 10)
    )
    result_df = revenue_around_complaint_peaks(spark, data_dir).filter(
        "offset_days IN (-4, -3, 0, 6, 7)"
    )
    expected_in_range = [
        (-3, 1, 10.0, 10 / 55),
        (0, 1, 40.0, 40 / 55),
        (6, 1, 100.0, 100 / 55),
    ]
    assert_same_rows(
        result_df, [(-4, 0, None, None), *expected_in_range, (7, 0, None, None)]
    )


def test_outcome_uses_deepest_customer_tweet_with_highest_id_as_tiebreaker(
    spark, tmp_path
):
    tweets = [
        tweet(1, "bad"),
        tweet(2, "sorry", parent=1, author="Desk", inbound=False),
        tweet(9, "meh", parent=1),
    ]
    tweets += [
        tweet(3, "awful", 99, parent=2),
        tweet(4, "good", parent=2),
        tweet(5, "bad", parent=4, author="2"),
    ]
    data_dir = write_tables(
        tmp_path, tweets=[*tweets, tweet(20, "awful")], sentiment_lexicon=LEXICON
    )
    expected = [("Unknown", "Positive", 1, 6.0), ("Unknown", "Silent", 1, 1.0)]
    assert to_sorted_tuples(conversation_outcomes(spark, data_dir)) == expected
