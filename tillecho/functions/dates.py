"""Date and time expressions for the order and tweet feeds, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Source datetime formats. Spark's parser is slightly too lenient, so values are also validated by regex.
ORDER_DATE_FORMAT = "M/d/yyyy"
TWEET_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"
_ORDER_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_TWEET_TIME_PATTERN = r"\A[A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} (?!0000)\d{4}\z"


def order_day(text: Column) -> Column:
    """Parse a date such as `3/7/2015` or `03/07/2015`, returning null for other formats and invalid dates."""
    return F.when(
        text.rlike(_ORDER_DATE_PATTERN), F.try_to_date(text, ORDER_DATE_FORMAT)
    )


def parse_tweet_timestamp(text: Column) -> Column:
    """The instant that `Wed Mar 01 23:30:00 -0500 2017` spells, else null. The weekday is ignored."""
    without_weekday = F.substr(text, F.lit(5))
    return F.when(
        without_weekday.rlike(_TWEET_TIME_PATTERN),
        F.try_to_timestamp(without_weekday, F.lit(TWEET_TIME_FORMAT)),
    )


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def calendar_day_window(
    start_offset: int, end_offset: int, date_col: str = "day"
) -> WindowSpec:
    """Build a range window between two day offsets from the current row. Days without rows still count."""
    return Window.orderBy(F.unix_date(date_col)).rangeBetween(start_offset, end_offset)
