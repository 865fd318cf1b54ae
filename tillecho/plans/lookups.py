"""Quality checks and maintenance for the brand rules, lexicon and name dictionary that the fact tables depend on."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.functions.names import gender_label
from tillecho.models.name_gender import predict_gender_from_suffix
from tillecho.models.sentiment_classifier import classify, fit_classifier
from tillecho.models.text import report_accuracy
from tillecho.operators.brands import BrandTagger
from tillecho.operators.facts import filter_customer_tweets
from tillecho.operators.frames import cached, decimals_as_doubles
from tillecho.operators.rule_edits import apply_rule_edits, changed_tags, retag
from tillecho.operators.verdicts import get_labelled_texts
from tillecho.reports import lexicon, rules, sales
from tillecho.sinks.lake import VersionedTable
from tillecho.sources.tables import Tables
from tillecho.workspace import Workspace


def brand_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each brand rule matches and takes precedence, to find unused or shadowed rules.

    Returns one row per rule, computed over deduplicated customer tweets. `top_rival` is the priority of the
    rule that most often shadows this one.
    """
    tables = Tables(spark, data_dir)
    return rules.rule_coverage(tables.tweets, tables.tagger)


def untagged_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most-mentioned handles in tweets that match no brand rule, as candidates for new rules.

    Handles are lowercased, and all-digit handles are excluded because they belong to customers. `n_authors`
    distinguishes a company from a handle that one customer mentions repeatedly. Duplicates are counted once.
    """
    tables = Tables(spark, data_dir)
    return rules.unknown_handles(tables.tweets, tables.tagger)


def brand_tag_vs_responder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brand tags with the support accounts that replied. A tag spread over many accounts may be wrong.

    Returns one row per account and brand, with its share of that account's and that brand's tweets. Each
    answered customer tweet is counted once per account.
    """
    tables = Tables(spark, data_dir)
    return rules.tags_by_responder(tables.tweets, tables.tagger)


def retag_after_rule_edits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the pending rule edits, retag the stored tweets and return those whose tag changed.

    If the workspace has no tagged tweets yet, the table is first populated using the unedited rules. Readers
    see the old tags until the new table version is committed.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    tagged_table = VersionedTable(workspace.table("tagged_tweets"))
    rules_table = VersionedTable(workspace.table("brand_rules"))
    if tagged_table.current(spark) is None:
        tweets = tables.tagger(filter_customer_tweets(tables.tweets))
        tagged_table.replace(
            tweets.select("tweet_id", "created_at", "text", "brand", "category")
        )
    rules_table.replace(
        apply_rule_edits(tables.read("brand_rules"), tables.read("brand_rule_edits"))
    )
    tagged_table.replace(
        retag(tagged_table.read(spark), BrandTagger(rules_table.read(spark)))
    )
    return changed_tags(tagged_table.read(spark, with_hidden=True))


def lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of lexicon labels against manual labels.

    Returns one row per manual label (`verdict`) and lexicon label. Where the two match, `verdict_share` is the
    recall and `label_share` is the precision.
    """
    tables = Tables(spark, data_dir)
    return lexicon.label_confusion_matrix(
        _read_labelled_examples(tables), tables.scorer
    )


def unlisted_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate lexicon words that predict the manual label of tweets the lexicon scores as neutral.

    A word is included if it appears in at least three examples and its `lean` is at least 0.8 towards either
    positive or negative.
    """
    tables = Tables(spark, data_dir)
    return lexicon.missing_words(
        _read_labelled_examples(tables), tables.lexicon, tables.scorer
    )


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on manual labels, save it and use it to classify all customer tweets.

    Accuracy on the holdout set is logged and stored in `sentiment_accuracy`.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    with cached(tables.spread("tweets", _read_labelled_examples(tables))) as examples:
        model = fit_classifier(examples.filter(~F.col("held_out")))
        if model is not None:
            model_store = VersionedTable(workspace.model("sentiment"))
            model_store.publish(spark, model.save)
            model = PipelineModel.load(model_store.current_folder(spark))
        predictions = classify(examples.filter("held_out"), model)
        report_accuracy(
            predictions,
            "predicted_label",
            "verdict",
            VersionedTable(workspace.table("sentiment_accuracy")),
        )
    return (
        classify(
            filter_customer_tweets(tables.tweets).select("tweet_id", "text"), model
        )
        .drop("text")
        .distinct()
    )


def unlisted_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first names missing from the dictionary, with their revenue and a suggested match.

    `suggestion` is a dictionary name with the same ASCII letters, ignoring case, if one exists. Names that
    the dictionary marks as ambiguous do not count as missing.
    """
    tables = Tables(spark, data_dir)
    return decimals_as_doubles(
        sales.unlisted_names(tables.order_lines, tables.first_names)
    )


def guess_gender_unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer first name with its dictionary label and the gender predicted from its suffix.

    Predictions are out of sample, so comparing the two labels on names in the dictionary estimates the
    model's accuracy on the others.
    """
    tables = Tables(spark, data_dir)
    names = (
        sales.first_name_totals(tables.order_lines)
        .join(tables.first_names, "first_name", "left")
        .select(
            "first_name",
            "n_lines",
            gender_label(F.col("name_class")).alias("dictionary_label"),
        )
    )
    return predict_gender_from_suffix(names, tables.first_names)


def _read_labelled_examples(tables: Tables) -> DataFrame:
    return get_labelled_texts(tables.read("tweets"), tables.read("tweet_labels"))
