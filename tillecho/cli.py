"""Load a sales feed and a tweet feed into fact tables, and report on them."""

from __future__ import annotations

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.feeds import FEEDS, Feed
from tillecho.folders import is_on_object_store
from tillecho.lookups.kinds import LEXICONS, NAME_DICTIONARIES, RULE_TABLES, LookupKind
from tillecho.models.pretrained import get_scorer_by_name
from tillecho.operators.brands import BrandTagger
from tillecho.operators.facts import FACT_SCHEMAS, Enricher
from tillecho.operators.sentiment import SentimentScorer
from tillecho.plans import available_plans
from tillecho.reports.dashboard import dashboard_tables
from tillecho.session import build_session
from tillecho.sinks.facts import TARGET_FILE_BYTES, FactTable
from tillecho.sinks.lake import MarkedTable, VersionedTable, find_obsolete_folders
from tillecho.sinks.loads import Load, Sink
from tillecho.sinks.repair import repair as repair_table
from tillecho.sinks.warehouse import Warehouse, WarehouseTable
from tillecho.sources.csv_files import CsvFolder
from tillecho.sources.topics import Topic, topic_from_address
from tillecho.streaming.ingest import raw_table, run_ingest
from tillecho.streaming.processor import expected_facts, run_processor
from tillecho.streaming.publisher import run_publisher
from tillecho.streaming.runner import Route

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or in a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillecho").setLevel(logging.INFO)
    if args.command == "list":
        _describe_plans(args.plan)
    else:
        args.action(spark or build_session(args.master, dict(args.conf)), args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the records of new CSV files to the topics."""
    run_publisher(
        spark,
        [_build_file_route(spark, args, feed, _topic(args, feed)) for feed in FEEDS],
        args.every,
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the records of new CSV files to raw_sales and raw_tweets, with all their columns."""
    routes = [
        _build_file_route(
            spark, args, feed, raw_table(f"{args.output}/raw_{feed.name}", feed)
        )
        for feed in FEEDS
    ]
    run_ingest(spark, routes, args.every)


def process(spark: SparkSession, args: Namespace) -> None:
    """Decode and enrich the topics' new messages, and append them to fact_sales and fact_tweets."""
    sales, tweets = (
        Route(
            _topic(args, feed),
            _open_fact_table(spark, args, feed),
            f"{args.checkpoints}/fact_{feed.name}",
        )
        for feed in FEEDS
    )
    run_processor(
        spark, sales, tweets, *_load_lookups(spark, args), args.every, args.trace
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the lake's fact tables into a few per month. `process` may keep running."""
    for table in _open_lake_tables(spark, args).values():
        table.compact(spark, args.file_mb << 20)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Make the lake's fact tables agree with their topics again. Let `process` catch up and end first."""
    tables = _open_lake_tables(spark, args)
    expected = expected_facts(
        {feed: _topic(args, feed).read(spark) for feed in FEEDS},
        *_load_lookups(spark, args),
    )
    for feed, table in tables.items():
        days = repair_table(
            table,
            expected[feed],
            VersionedTable(f"{args.facts}/repairs_of_{feed.name}"),
        )
        print(table.path)
        days.filter(F.col("n_missing") + F.col("n_surplus") > 0).orderBy("day").show()


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the dashboard's reports from the fact tables."""
    lines, facts = (_open_fact_table(spark, args, feed).read(spark) for feed in FEEDS)
    started = int(time.time())
    for name, report in dashboard_tables(lines, facts).items():
        if not args.output:
            print(name)
            report.orderBy(report.columns).show(truncate=60)
        elif args.output.startswith("jdbc:"):
            snapshot = report.withColumn(
                "computed_at", F.timestamp_seconds(F.lit(started))
            )
            Warehouse.configured(spark, args.output).table(f"report_{name}").write(
                snapshot, Load("dashboard", started)
            )
        else:
            VersionedTable(f"{args.output}/{name}").replace(report)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a plan on a folder of stored tables."""
    plan = available_plans()[args.plan]
    options = {
        name: value for name in ("work_dir", "every") if (value := getattr(args, name))
    }
    if unknown := options.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.plan} takes no {' or '.join(sorted(unknown))}")
    result = plan(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of lake tables that later writes have replaced. Nothing is deleted."""
    for table in args.tables:
        for folder in find_obsolete_folders(spark, table) + FactTable(
            table, schema=""
        ).obsolete(spark):
            print(folder)


def _describe_plans(chosen: str | None) -> None:
    plans = available_plans()
    if chosen:
        print(inspect.getdoc(plans[chosen]))
    else:
        for name, plan in sorted(plans.items()):
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _load_lookups(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Enricher, Enricher]:
    scorer = (
        get_scorer_by_name(spark, args.model)
        if args.model
        else SentimentScorer(LEXICONS.open(spark, args.lexicon))
    )
    return (
        NAME_DICTIONARIES.open(spark, args.names),
        scorer,
        BrandTagger(RULE_TABLES.open(spark, args.rules)),
    )


def _open_lake_tables(spark: SparkSession, args: Namespace) -> dict[Feed, FactTable]:
    tables = {feed: _open_fact_table(spark, args, feed) for feed in FEEDS}
    if not all(isinstance(table, FactTable) for table in tables.values()):
        raise SystemExit(
            f"{args.command} needs facts in a folder that is not on an object store"
        )
    return tables


def _topic(args: Namespace, feed: Feed) -> Topic:
    return topic_from_address(getattr(args, f"{feed.name}_topic"))


def _build_file_route(
    spark: SparkSession, args: Namespace, feed: Feed, sink: Sink
) -> Route:
    files = CsvFolder(getattr(args, f"{feed.name}_files"), feed)
    return Route(files, sink, f"{args.checkpoints}/{args.command}_{feed.name}")


def _open_fact_table(
    spark: SparkSession, args: Namespace, feed: Feed
) -> WarehouseTable | MarkedTable | FactTable:
    name = f"fact_{feed.name}"
    if args.facts.startswith("jdbc:"):
        headers = {field.name: field.key for field in feed.pick()}
        return Warehouse.configured(spark, args.facts).table(
            name, headers if args.header_names else None
        )
    if args.header_names:
        raise SystemExit("--header-names needs a JDBC URL in --facts")
    kind = MarkedTable if is_on_object_store(args.facts) else FactTable
    return kind(f"{args.facts}/{name}", FACT_SCHEMAS[feed])


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillecho", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_key_value, metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for add_options in option_groups:
            add_options(added)
        return added

    command(publish, _file_options, _topic_options, _progress_options)
    processing = command(
        process, _topic_options, _fact_options, _enrichment_options, _progress_options
    )
    processing.add_argument(
        "--trace",
        action="store_true",
        help="store each fact's message offset and batch number",
    )
    command(dashboard, _fact_options).add_argument(
        "--output", help="JDBC URL or folder; else reports are printed"
    )
    command(ingest, _file_options, _progress_options).add_argument(
        "--output", required=True, help="folder in the lake"
    )
    command(compact, _fact_options).add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20
    )
    command(repair, _topic_options, _fact_options, _enrichment_options)
    command(run, _plan_options, _interval_option)
    command(obsolete).add_argument(
        "tables", nargs="+", metavar="TABLE", help="folder of a lake table"
    )
    listing = commands.add_parser(
        "list", help="List the plans that `run` knows, or describe one in full."
    )
    listing.add_argument("plan", nargs="?", choices=available_plans(), metavar="PLAN")
    return parser


def _file_options(parser: ArgumentParser) -> None:
    for feed in FEEDS:
        parser.add_argument(
            f"--{feed.name}-files",
            required=True,
            help=f"{feed.encoding} CSV file or folder",
        )


def _topic_options(parser: ArgumentParser) -> None:
    for feed in FEEDS:
        parser.add_argument(
            f"--{feed.name}-topic",
            required=True,
            help="kafka://host:port/topic or a folder",
        )


def _fact_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--facts",
        required=True,
        help="JDBC URL of the warehouse, or a folder in the lake",
    )
    parser.add_argument(
        "--header-names",
        action="store_true",
        help="name warehouse columns as in the CSV headers",
    )


def _enrichment_options(parser: ArgumentParser) -> None:
    def table_help(kind: LookupKind) -> str:
        return f"a Parquet table, or {' or '.join(kind.built_in)}"

    parser.add_argument("--names", required=True, help=table_help(NAME_DICTIONARIES))
    parser.add_argument(
        "--rules", default="catalogue", help=f"{table_help(RULE_TABLES)} (the default)"
    )
    sentiment = parser.add_mutually_exclusive_group(required=True)
    sentiment.add_argument("--lexicon", help=table_help(LEXICONS))
    sentiment.add_argument(
        "--model",
        help="the folder of a saved Spark ML model, textblob or package.module:loader",
    )


def _progress_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints", required=True, help="shared folder for saved progress"
    )
    _interval_option(parser)


def _interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", metavar="INTERVAL", help="keep streaming, for example '10 seconds'"
    )


def _plan_options(parser: ArgumentParser) -> None:
    parser.add_argument("plan", choices=available_plans(), metavar="PLAN")
    parser.add_argument("--data", required=True, help="folder with the stored tables")
    parser.add_argument(
        "--work-dir", help="folder in which the plan keeps its tables and resumes"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; else a preview is printed",
    )


def _key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
