"""CLI tests using synthetic CSV files that, like many real exports, contain extra columns."""

import datetime as dt
import json
import sys
from functools import partial
from types import SimpleNamespace

import pytest

from tests.support import to_sorted_tuples
from tillecho.cli import main
from tillecho.operators.brands import BrandTagger
from tillecho.operators.sentiment import SentimentScorer
from tillecho.sinks.facts import FactTable
from tillecho.sinks.lake import AppendTable, MarkedTable, VersionedTable
from tillecho.sinks.warehouse import Warehouse
from tillecho.sources.topics import FolderTopic

SALES_CSV = (
    "Row ID,Order ID,Order Date,Ship Mode,Customer Name,City,State,"
    "Category,Sub-Category,Sales,Quantity,Discount,Profit\r\n"
    '1,A-1,11/8/2016,"Post, €2",Maria Lopez,Springfield,Ohio,Furniture,Chairs,120.5,2,0.2,-4.25\r\n'
)
TWEETS_CSV = (
    "tweet_id,author_id,inbound,created_at,text,response_tweet_id,in_response_to_tweet_id\n"
    '1,100,True,Tue Oct 31 22:10:47 +0000 2017,"my iPad is\nawful 😡","2,3",\n'
    "2,Desk,False,Tue Oct 31 22:11:47 +0000 2017,sorry,,1\n"
)


@pytest.fixture
def files(tmp_path):
    (tmp_path / "sales.csv").write_bytes(SALES_CSV.encode("windows-1252"))
    (tmp_path / "tweets.csv").write_bytes(TWEETS_CSV.encode())
    return [
        f"--sales-files={tmp_path}/sales.csv",
        f"--tweets-files={tmp_path}/tweets.csv",
    ]


@pytest.fixture
def topics(tmp_path):
    return [
        f"--sales-topic={tmp_path}/s",
        f"--tweets-topic={tmp_path}/t",
        f"--checkpoints={tmp_path}/progress",
    ]


@pytest.mark.parametrize("into", ["lake", "object store", "warehouse"])
def test_publish_process_and_report(
    spark, tmp_path, files, topics, into, caplog, monkeypatch
):
    monkeypatch.setattr(
        "tillecho.cli.is_on_object_store", lambda path: into == "object store"
    )
    if into != "warehouse":
        facts_location = tmp_path
        scoring_args = ["--model=starter"]
        get_table = lambda name: AppendTable(f"{tmp_path}/{name}")
    else:
        warehouse = Warehouse.embedded(spark, str(tmp_path))
        facts_location = warehouse.url
        scoring_args = ["--lexicon=starter"]
        get_table = warehouse.table

    for _ in range(2):
        main(["publish", *files, *topics], spark)
        main(
            [
                "process",
                f"--facts={facts_location}",
                "--names=starter",
                *scoring_args,
                *topics,
            ],
            spark,
        )

    (message,) = FolderTopic(f"{tmp_path}/s").read(spark).collect()
    assert json.loads(message.payload)["Ship Mode"] == "Post, €2"
    sales = (
        get_table("fact_sales")
        .read(spark)
        .select("sales", "gender_predicted", "parsed_date")
    )
    assert to_sorted_tuples(sales) == [(120.5, "Female", dt.date(2016, 11, 8))]
    tweets = (
        get_table("fact_tweets")
        .read(spark)
        .select("text", "brand", "sentiment_label", "parsed_date")
    )
    assert to_sorted_tuples(tweets) == [
        (
            "my iPad is\nawful 😡",
            "Apple",
            "Negative",
            dt.datetime(2017, 10, 31, 22, 10, 47),
        )
    ]
    assert "fact_tweets: batch 0 read 2 rows" in caplog.text
    assert (tmp_path / "fact_sales" / "_stored").exists() == (into == "object store")

    output = facts_location if into == "warehouse" else f"{tmp_path}/reports"
    main(["dashboard", f"--facts={facts_location}", f"--output={output}"], spark)
    report = (
        get_table("report_months")
        if into == "warehouse"
        else VersionedTable(f"{output}/months")
    )
    months = report.read(spark).select("month", "revenue", "n_complaints")
    assert to_sorted_tuples(months) == [
        (dt.date(2016, 11, 1), 120.5, 0),
        (dt.date(2017, 10, 1), 0.0, 1),
    ]


def test_process_with_header_names_and_gender_guesser(
    spark, tmp_path, files, topics, monkeypatch
):
    # Stub the optional package. Its result intentionally differs from the starter dictionary's.
    detector = SimpleNamespace(
        names=["Maria", "Pat"], get_gender={"Maria": "mostly_male", "Pat": "andy"}.get
    )
    monkeypatch.setitem(
        sys.modules,
        "gender_guesser.detector",
        SimpleNamespace(Detector=lambda: detector),
    )
    warehouse = Warehouse.embedded(spark, tmp_path.as_uri())
    main(["publish", *files, *topics], spark)
    lookup_args = ["--names=gender-guesser", "--lexicon=starter"]
    main(
        [
            "process",
            f"--facts={warehouse.url}",
            "--header-names",
            *lookup_args,
            *topics,
        ],
        spark,
    )

    stored = warehouse.table("fact_sales").read(spark)
    assert to_sorted_tuples(
        stored.select("Order ID", "Sub-Category", "gender_predicted")
    ) == [("A-1", "Chairs", "Male")]
    assert (
        warehouse.table("fact_sales", {"order_id": "Order ID"})
        .read(spark)
        .first()
        .order_id
        == "A-1"
    )


def test_ingest_keeps_every_record_and_column(spark, tmp_path, files):
    main(
        [
            "ingest",
            *files,
            f"--checkpoints={tmp_path}/progress",
            f"--output={tmp_path}/lake",
        ],
        spark,
    )
    tweets = AppendTable(f"{tmp_path}/lake/raw_tweets").read(spark)
    tweets = tweets.select("file_name", "tweet_id", "other_cells.response_tweet_id")
    assert to_sorted_tuples(tweets) == [
        ("tweets.csv", 1, "2,3"),
        ("tweets.csv", 2, None),
    ]


@pytest.mark.parametrize("given", ["--names=starter", "--lexicon=starter"])
def test_process_does_not_default_to_starter_lookups(spark, tmp_path, topics, given):
    with pytest.raises(SystemExit):
        main(["process", f"--facts={tmp_path}", given, *topics], spark)


def test_compact_and_repair(spark, tmp_path, files, topics):
    options = [
        f"--facts={tmp_path}",
        "--names=starter",
        "--lexicon=starter",
        *topics[:2],
    ]
    main(["publish", *files, *topics], spark)
    for checkpoint_dir in ("lost", "new"):
        main(["process", *options, f"--checkpoints={tmp_path}/{checkpoint_dir}"], spark)
    table = FactTable(f"{tmp_path}/fact_tweets", "brand string")
    main(["compact", f"--facts={tmp_path}"], spark)
    assert (
        to_sorted_tuples(table.read(spark)) == [("Apple",)] * 2
        and len(table.read(spark).inputFiles()) == 1
    )
    main(["repair", *options], spark)
    assert to_sorted_tuples(table.read(spark)) == [("Apple",)]


def test_run_rejects_unsupported_plan_option(spark, awkward_dir):
    with pytest.raises(SystemExit, match="takes no every"):
        main(
            ["run", "daily_revenue", f"--data={awkward_dir}", "--every=1 minute"], spark
        )


def test_obsolete_lists_superseded_versions_without_deleting_them(
    spark, tmp_path, capsys
):
    table = VersionedTable(str(tmp_path))
    table.replace(spark.range(1))
    old_version_path = table.current_folder(spark)
    table.replace(spark.range(2))
    main(["obsolete", table.path], spark)
    assert capsys.readouterr().out.split() == [old_version_path]
    assert spark.read.parquet(old_version_path).count() == 1


def test_list_describes_every_plan(capsys):
    main(["list"])
    assert (
        "daily_revenue: Revenue and number of sales lines per day."
        in capsys.readouterr().out
    )


def test_object_store_facts_support_lookups_too_large_to_inline(
    spark, tmp_path, files, topics, monkeypatch
):
    monkeypatch.setattr("tillecho.cli.is_on_object_store", lambda path: True)
    monkeypatch.setattr(
        "tillecho.cli.BrandTagger", partial(BrandTagger, max_inline_rules=0)
    )
    monkeypatch.setattr(
        "tillecho.cli.SentimentScorer", partial(SentimentScorer, max_inline_words=0)
    )
    main(["publish", *files, *topics], spark)
    main(
        [
            "process",
            f"--facts={tmp_path}",
            "--names=starter",
            "--lexicon=starter",
            "--trace",
            *topics,
        ],
        spark,
    )
    table = MarkedTable(
        f"{tmp_path}/fact_tweets",
        "brand string, sentiment_label string, batch_id bigint",
    )
    assert to_sorted_tuples(table.read(spark)) == [("Apple", "Negative", 0)]
