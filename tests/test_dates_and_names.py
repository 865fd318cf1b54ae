import datetime as dt

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tillecho.functions.dates import (
    order_day,
    parse_tweet_timestamp,
    utc_date,
    utc_hour,
)
from tillecho.lookups.starter import starter_lexicon, starter_names


def test_parses_order_dates(spark):
    valid = {
        "3/7/2015": dt.date(2015, 3, 7),
        "03/07/2015": dt.date(2015, 3, 7),
        "2/29/2024": dt.date(2024, 2, 29),
        "10/10/1582": dt.date(1582, 10, 10),
        "1/1/0001": dt.date(1, 1, 1),
        "12/31/9999": dt.date(9999, 12, 31),
    }
    invalid = [
        None,
        "",
        "2/30/2015",
        "2/29/1500",
        "13/1/2015",
        "0/1/2015",
        "2015-03-07",
        "3/7/15",
        "1/1/0000",
    ]
    invalid += [
        " 3/7/2015",
        "3/7/2015 ",
        "3/7/2015\n",
        "3/7/2015 junk",
        "003/7/2015",
        "3/7/+12015",
        "٣/7/2015",
    ]
    cases = {**valid, **dict.fromkeys(invalid)}
    order_lines_df = create_df(
        spark, "order_lines", [{"order_date": text} for text in cases]
    )
    assert_same_rows(
        order_lines_df.select("order_date", order_day(F.col("order_date"))),
        list(cases.items()),
    )


def test_parses_tweet_timestamps(spark):
    valid = {
        "Wed Mar 01 23:30:00 -0500 2017": dt.datetime(2017, 3, 2, 4, 30),
        "Mon Mar 01 23:30:00 -0500 2017": dt.datetime(2017, 3, 2, 4, 30),
        "😀\n?xmAR 01 00:30:00 +0545 2017": dt.datetime(2017, 2, 28, 18, 45),
        "Wed MAY 01 00:00:00 +1800 2017": dt.datetime(2017, 4, 30, 6),
        "Wed sep 01 00:00:00 -0000 2017": dt.datetime(2017, 9, 1),
        "Wed Dec 31 23:59:59 +0000 1969": dt.datetime(1969, 12, 31, 23, 59, 59),
    }
    valid_text = "Wed Mar 01 23:30:00 -0500 2017"
    mutations = [
        ("Mar 01", "Feb 30"),
        ("Mar", "March"),
        ("Mar", "Mrz"),
        (" 01", " 1"),
        ("23:30", "24:00"),
        (":00", ":60"),
    ]
    mutations += [
        ("-0500", offset)
        for offset in ("+1801", "+0060", "+2400", "-05:00", "Z", " -0500")
    ]
    mutations += [("2017", year) for year in ("17", "0000", "2017 ", "2017\n")]
    cases = {
        **valid,
        **dict.fromkeys(
            [
                None,
                "",
                valid_text[4:],
                *[valid_text.replace(*mutation) for mutation in mutations],
            ]
        ),
    }
    timestamp = parse_tweet_timestamp(F.col("created_at"))
    tweets_df = create_df(spark, "tweets", [{"created_at": text} for text in cases])
    assert_same_rows(
        tweets_df.select(
            "created_at",
            timestamp.alias("time"),
            utc_date(timestamp).alias("day"),
            utc_hour(timestamp).alias("hour"),
        ),
        [(text, ts, ts and ts.date(), ts and ts.hour) for text, ts in cases.items()],
    )


def test_starter_tables_have_unique_keys(spark):
    for df, key in (
        (starter_names(spark), "first_name"),
        (starter_lexicon(spark), "word"),
    ):
        assert df.count() == df.select(key).distinct().count() > 100
