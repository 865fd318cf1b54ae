"""Individual ingestion steps, each applied to a whole table so that its output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.feeds import SALES, TWEETS
from tillecho.functions.dates import order_day, parse_tweet_timestamp, utc_date
from tillecho.functions.names import first_name
from tillecho.lookups.brand_catalogue import default_brand_rules
from tillecho.models.pretrained import ModelLoader, ModelScorer, get_configured_scorer
from tillecho.operators.brands import BrandTagger
from tillecho.operators.facts import filter_customer_tweets, with_flat_brand_info
from tillecho.operators.gender import with_gender
from tillecho.operators.messages import decode, encode
from tillecho.sources.tables import Tables

_TAG_COLUMNS = ("tweet_id", "priority", "brand", "category")


def scan_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Windows-1252 sales CSV files into typed rows.

    Empty cells and invalid numbers become null without dropping the record. Strings are never
    trimmed.
    """
    return Tables(spark, data_dir).files(SALES).read(spark)


def scan_tweets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the UTF-8 tweet CSV files into typed rows.

    Quoted fields may span multiple lines. Empty cells and values that don't match the column type become null
    without dropping the record.
    """
    return Tables(spark, data_dir).files(TWEETS).read(spark)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each order line as the JSON message that would be published for it."""
    return encode(Tables(spark, data_dir).order_lines, SALES).select(
        F.col("payload").cast("string")
    )


def decode_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ten declared fields of each sales message, with nulls for malformed data."""
    return decode(Tables(spark, data_dir).topic(SALES).read(spark), SALES).select(
        "msg_offset", *SALES.declared
    )


def decode_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the four declared fields of each tweet message, with nulls for malformed data."""
    return decode(Tables(spark, data_dir).topic(TWEETS).read(spark), TWEETS).select(
        "msg_offset", *TWEETS.declared
    )


def filter_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded tweet messages sent by customers."""
    return filter_customer_tweets(decode_tweets(spark, data_dir))


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each order line, returning null for invalid dates."""
    lines = Tables(spark, data_dir).order_lines
    return lines.select(
        "row_id", "order_date", order_day(F.col("order_date")).alias("parsed_date")
    )


def parse_tweet_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp and UTC date of each tweet, returning null for invalid timestamps."""
    tweets = Tables(spark, data_dir).read("tweets")
    parsed = tweets.select(
        "tweet_id", parse_tweet_timestamp(F.col("created_at")).alias("parsed_date")
    )
    return parsed.withColumn("day", utc_date(F.col("parsed_date")))


def extract_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's raw customer name and the first name used as its lookup key."""
    lines = Tables(spark, data_dir).order_lines
    return lines.select(
        "row_id",
        "customer_name",
        first_name(F.col("customer_name")).alias("first_name"),
    )


def infer_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a gender label for each order line using the name dictionary."""
    tables = Tables(spark, data_dir)
    return with_gender(tables.order_lines, tables.first_names).select(
        "row_id", "first_name", "gender_predicted"
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tweet's sentiment score and label using the lexicon."""
    tables = Tables(spark, data_dir)
    return tables.scorer(tables.tweets).select(
        "tweet_id", "sentiment_score", "sentiment_label"
    )


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets by direction and sentiment label, with each group's minimum and maximum score."""
    tables = Tables(spark, data_dir)
    return (
        tables.scorer(tables.tweets)
        .groupBy("inbound", "sentiment_label")
        .agg(
            F.count("*").alias("n_tweets"),
            F.min("sentiment_score").alias("min_score"),
            F.max("sentiment_score").alias("max_score"),
        )
    )


def score_sentiment_pretrained(
    spark: SparkSession, data_dir: str, load_model: ModelLoader | None = None
) -> DataFrame:
    """Score and label customer tweets with the given pretrained model, defaulting to the configured one."""
    scorer = ModelScorer(load_model) if load_model else get_configured_scorer(spark)
    scored = scorer(filter_customer_tweets(Tables(spark, data_dir).tweets))
    return scored.select(
        "tweet_id", "sentiment_score", "sentiment_label", "model_failed"
    )


def tag_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each tweet with its first matching rule, brand and industry, using the stored rules."""
    tables = Tables(spark, data_dir)
    return tables.tagger(tables.tweets).select(*_TAG_COLUMNS)


def tag_brand_builtin_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each tweet with its first matching rule, brand and industry, using the built-in catalogue."""
    return BrandTagger(default_brand_rules(spark))(
        Tables(spark, data_dir).tweets
    ).select(*_TAG_COLUMNS)


def tag_brand_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets tagged by a fallback keyword group or the default instead of a brand rule."""
    tables = Tables(spark, data_dir)
    return (
        tables.tagger(tables.tweets)
        .filter(F.col("is_fallback") | F.col("priority").isNull())
        .select(*_TAG_COLUMNS)
    )


def split_brand_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer tweet's tag as a flattened `brand_info` pair and as separate columns."""
    tables = Tables(spark, data_dir)
    tagged = tables.tagger(filter_customer_tweets(tables.tweets))
    pairs = tagged.select(
        "tweet_id",
        F.array("brand", "category").alias("brand_info"),
        "brand",
        "category",
    )
    return with_flat_brand_info(pairs)
