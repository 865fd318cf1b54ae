"""Plans for reporting on support responses and customer conversation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillecho.folders import materialize
from tillecho.models import account_routing
from tillecho.models.text import report_accuracy
from tillecho.reports import conversations
from tillecho.sinks.lake import VersionedTable
from tillecho.sources.tables import Tables
from tillecho.workspace import Workspace


def conversation_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tweet to the root of its reply chain, so that each support case can be counted once.

    Returns one row per customer or support tweet, with `root_id`, its `depth` from the root, and the
    conversation's `n_tweets`. A reply whose parent is missing starts its own conversation. All three columns
    are null for reply cycles.
    """
    return conversations.find_conversation_roots(Tables(spark, data_dir).read("tweets"))


def conversation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize final customer sentiment per brand for conversations that start with a complaint.

    `outcome` is the label of the original author's deepest follow-up tweet, or `Silent` if there is none.
    Each row has the number of conversations and their mean length in tweets.
    """
    tables = Tables(spark, data_dir)
    return conversations.summarize_outcomes(tables.tweets, tables.scorer, tables.tagger)


def inherit_brand_in_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the brand of follow-up tweets that don't mention one from their ancestors in the reply chain.

    Returns one row per customer tweet tagged by a fallback rule or no rule. `source_tweet_id` is the nearest
    ancestor that mentions a brand, `hops` replies away. If there is none, both are null and the tweet keeps
    its own tag.
    """
    tables = Tables(spark, data_dir)
    return conversations.inherited_brands(tables.tweets, tables.tagger)


def complaint_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of answered complaints and support response times per brand.

    Response time is the seconds until the first direct support reply that doesn't predate the complaint. The
    median and 90th percentile are exact, and null for brands with no replies. Duplicates and tweets without a
    timestamp are ignored.
    """
    tables = Tables(spark, data_dir)
    return conversations.response_times(tables.tweet_facts, tables.read("tweets"))


def complaint_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's unanswered complaints at the end of each day.

    Returns one row per brand and day on which a complaint was created or first answered. Complaints that are
    never answered remain in `n_open` indefinitely.
    """
    tables = Tables(spark, data_dir)
    return conversations.daily_backlog(tables.tweet_facts, tables.read("tweets"))


def predict_responsible_account(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on historical replies and predict the support account for each tweet from the last 56 days.

    Accuracy on the recent tweets that were answered is logged and written to `routing_accuracy`.
    """
    tweets = Tables(spark, data_dir).read("tweets")
    workspace = Workspace.open(spark, work_dir)
    training_tweets, recent_tweets = account_routing.split_by_age(tweets)
    accounts = account_routing.get_responders(tweets)
    keyword_table = VersionedTable(workspace.model("account_cues"))
    keyword_table.replace(
        account_routing.learn_routing_keywords(
            training_tweets.join(accounts, "tweet_id")
        )
    )
    predictions = materialize(
        account_routing.route(recent_tweets, keyword_table.read(spark))
    )
    accuracy_table = VersionedTable(workspace.table("routing_accuracy"))
    report_accuracy(
        predictions.join(accounts, "tweet_id"),
        "predicted_account",
        "account",
        accuracy_table,
    )
    return predictions
