import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests.support import LEXICON, assert_same_rows, create_df, records
from tillecho.models.pretrained import MODEL_SETTING, ModelScorer, get_scorer_by_name
from tillecho.models.sentiment_classifier import fit_classifier
from tillecho.operators.sentiment import SentimentScorer
from tillecho.plans.records import score_sentiment_pretrained
from tillecho.session import setting
from tillecho.sources.tables import Tables

CASES = [
    ("good", 0.6, "Positive"),
    ("AWFUL!", -1.0, "Negative"),
    ("very bad", -0.9, "Negative"),
    ("very great", 1.0, "Positive"),
    ("not very great", -0.6, "Negative"),
    ("not good", -0.3, "Negative"),
    ("not... 42 good", -0.3, "Negative"),
    ("not very bad", 0.45, "Positive"),
    ("very not bad", 0.3, "Positive"),
    ("not slightly very bad", -0.9, "Negative"),
    ("not that good", 0.6, "Positive"),
    ("isn't good", -0.3, "Negative"),
    ("isn’t good", 0.6, "Positive"),
    ("'good'", 0.0, "Neutral"),
    ("good meh", 0.3, "Positive"),
    ("good, then bad", 0.0, "Neutral"),
    ("slightly good slightly good slightly good very bad", 0.0, "Neutral"),
    ('great\nbut "awful"', -0.1, "Negative"),
    ("filler " * 20_000 + "bad", -0.6, "Negative"),
    ("just asking", 0.0, "Neutral"),
    ("", 0.0, "Neutral"),
    (None, 0.0, "Neutral"),
]


def create_text_df(spark, values):
    return create_df(spark, "tweets", [{"text": value} for value in values]).select(
        "text"
    )


@pytest.mark.parametrize("max_inline_words", [100, 3], ids=["inline", "joined"])
def test_lexicon_scores_and_labels(spark, max_inline_words):
    scorer = SentimentScorer(
        create_df(spark, "sentiment_lexicon", LEXICON), max_inline_words
    )
    assert_same_rows(
        scorer(create_text_df(spark, [case[0] for case in CASES * 2])), CASES * 2
    )


def test_scores_match_when_lexicon_is_not_broadcast(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        join_scorer = SentimentScorer(
            tables.read("sentiment_lexicon"), max_inline_words=0
        )
        assert_same_rows(join_scorer(tables.tweets), tables.scorer(tables.tweets))


def test_inference_failure_affects_only_failing_row(spark):
    def load_model():
        return lambda batch: [float(text) for text in batch]

    cases = [
        ("0.5", 0.5, "Positive", False),
        ("no number", 0.0, "Neutral", True),
        ("-0.25", -0.25, "Negative", False),
        ("nan", 0.0, "Neutral", True),
        ("inf", 0.0, "Neutral", True),
        ("0", 0.0, "Neutral", False),
        (None, 0.0, "Neutral", False),
    ]
    df = create_text_df(spark, [case[0] for case in cases]).coalesce(1)
    assert_same_rows(ModelScorer(load_model, batch_size=4)(df), cases)


def test_model_load_error_fails_job(spark):
    def load_model():
        raise FileNotFoundError("no weights")

    with pytest.raises(Exception, match="no weights"):
        ModelScorer(load_model)(create_text_df(spark, ["good"])).collect()


def test_warns_and_falls_back_to_jvm_lexicon_scoring_without_model(
    spark, awkward_dir, caplog, capsys
):
    score_sentiment_pretrained(spark, awkward_dir).explain()
    assert "Python" not in capsys.readouterr().out and "names no model" in caplog.text


def test_loads_saved_spark_model_from_path(spark, tmp_path):
    training_df = spark.sql(
        "VALUES ('yay', 'Positive'), ('boo', 'Negative'), ('so', 'Neutral')"
    ).toDF("text", "verdict")
    fit_classifier(training_df).save(f"{tmp_path}/learned")
    length_transformer = SQLTransformer(
        statement="SELECT *, try_divide(1, length(text) - 2) AS prediction FROM __THIS__"
    )
    PipelineModel([length_transformer]).save(f"{tmp_path}/other")
    df = create_text_df(spark, ["yay", "boo", "so", None]).coalesce(1)
    labels_df = get_scorer_by_name(spark, f"{tmp_path}/learned")(df).select(
        "text", "sentiment_label"
    )
    assert_same_rows(labels_df, [*map(tuple, training_df.collect()), (None, "Neutral")])
    scores_df = get_scorer_by_name(spark, f"{tmp_path}/other")(df).select(
        "sentiment_score", "model_failed"
    )
    assert_same_rows(scores_df, [(1.0, False), (1.0, False), (0.0, True), (0.0, False)])


def test_pretrained_scores_cover_every_customer_tweet(spark, sample_dir):
    rows = records(score_sentiment_pretrained(spark, sample_dir))
    assert len(rows) == Tables(spark, sample_dir).tweets.filter("inbound").count()
    assert {row["sentiment_label"] for row in rows} == {
        "Positive",
        "Neutral",
        "Negative",
    }
    assert not any(row["model_failed"] for row in rows)


def test_model_is_configurable_via_spark_conf(spark, awkward_dir):
    # `dict()` returns a non-callable object, which simulates a model that fails on every input.
    spark.conf.set(MODEL_SETTING, "builtins:dict")
    try:
        rows = records(score_sentiment_pretrained(spark, awkward_dir))
    finally:
        spark.conf.unset(MODEL_SETTING)
    assert {row["sentiment_score"] for row in rows} == {0.0}
    assert any(row["model_failed"] for row in rows)
