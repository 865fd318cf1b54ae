"""CSV reader tests using synthetic files, some of which are intentionally malformed."""

import gzip
import json
import random

import pytest

from tests.plain_csv import file_table_name, parse, read_stored_records
from tests.support import NOON, assert_same_rows, read_table, records, write_tables
from tillecho.feeds import SALES, TWEETS
from tillecho.plans.records import scan_sales_csv, scan_tweets_csv
from tillecho.session import setting
from tillecho.sources.csv_files import CsvFolder
from tillecho.sources.tables import Tables
from tillecho.sources.topics import FolderTopic
from tillecho.streaming.ingest import raw_table, run_ingest
from tillecho.streaming.publisher import publish_table_job
from tillecho.streaming.runner import Route, run

TWEET_HEADER = ",".join(field.key for field in TWEETS.fields)
SALES_HEADER = ",".join(field.key for field in SALES.fields)

TWEET_FILES = {
    "empty": "",
    "header only": TWEET_HEADER,
    "quotes": f'{TWEET_HEADER}\n1,a,True,t,"x, ""y""\n\nz",2\n2,"",FALSE,"""",back\\,\n3,a,true,t,"ends in \\",4',
    "stray quote": f'{TWEET_HEADER}\n1,a,True,t,24" wide,2\n2,a,True,t,"next",3\n',
    "after the quote": f'{TWEET_HEADER}\n1,"a"b"c,True,"\0","never closed,2\n',
    "spaces": f"{TWEET_HEADER}\n 1, a ,true , , \ttext ,2 \n#2,a,yes,t,😀,3.0\n",
    "ragged": f"{TWEET_HEADER}\n\n1,a\n\n\n2,a,1,t,x,3,surplus\n,,,,,\n99999999999999999999\n \n",
    "crlf": f'{TWEET_HEADER}\r\n1,a,True,t,"one\ntwo",2\r\n\r\n2,a,True,t,"last"\r\n3,a,True,t,short\r\n',
    "byte order mark": f"\ufeff{TWEET_HEADER}\n1,a,True,t,x,2\n",
    "long text": f'{TWEET_HEADER}\n1,a,True,t,"' + 'a ""b"",\n' * 15_000 + '",2\n',
    "crlf in a cell": f'{TWEET_HEADER}\r\n1,a,True,t,"one\r\ntwo\rthree",2\r\n',
    "mixed endings": f'{TWEET_HEADER}\n1,a,True,t,x,2\r\n\r\n2,a,True,t,"one\r\ntwo",3\n',
}


def source(spark, folder, kind, feed, content):
    if kind == "table":
        file = {
            "file_id": 1,
            "file_name": "a.csv",
            "landed_at": NOON,
            "content": content,
        }
        return Tables(
            spark, write_tables(folder, **{file_table_name(feed): [file]})
        ).files(feed)
    (folder / "a.csv").write_bytes(content)
    return CsvFolder(str(folder), feed)


def assert_matches_reference_parser(spark, folder, kind, feed, text):
    content = text.encode(feed.encoding)
    df = (
        source(spark, folder, kind, feed, content)
        .read(spark)
        .select(*[field.name for field in feed.fields])
    )
    assert_same_rows(df, [tuple(record.values()) for record in parse(content, feed)])


@pytest.fixture(params=["table", "folder"])
def kind(request):
    return request.param


@pytest.mark.parametrize("name", TWEET_FILES)
def test_tweet_files_match_reference_parser(spark, tmp_path, kind, name):
    assert_matches_reference_parser(spark, tmp_path, kind, TWEETS, TWEET_FILES[name])


def test_windows_1252_decoding_and_numeric_parsing(spark, tmp_path, kind):
    non_ascii_chars = bytes(range(0x80, 0x100)).decode("windows-1252", "ignore")
    numbers = [
        "1.5",
        "-.5",
        "+2",
        "1e3",
        "1e999",
        "2.0",
        "3000000000",
        "NaN",
        "inf",
        "1d",
        "0x1F",
        " 1",
        "9 €",
        "",
    ]
    lines = [f"{n},O,d,Zoë,s,s,c,s,{non_ascii_chars},{n},{n},{n},{n}" for n in numbers]
    assert_matches_reference_parser(
        spark, tmp_path, kind, SALES, "\r\n".join([SALES_HEADER, *lines])
    )


def test_unicode_noncharacter_does_not_corrupt_next_record(spark, tmp_path, kind):
    content = f'{TWEET_HEADER}\n1,a,True,t,"x\uffff9,y",2\n3,a,True,t,"z",4\n'.encode()
    df = source(spark, tmp_path, kind, TWEETS, content).read(spark)
    assert_same_rows(df.select("tweet_id", "text"), [(1, "x\uffff9,y"), (3, "z")])


def test_columns_are_resolved_by_header_name(spark, tmp_path, kind):
    assert_matches_reference_parser(
        spark,
        tmp_path,
        kind,
        TWEETS,
        "text,extra,inbound,tweet_id,a,b,c,created_at\nhello,x,true,5,,,,t\n",
    )


def test_raw_table_and_topic_preserve_per_file_columns(spark, tmp_path):
    header = "Row ID,Ship.Mode,Sales,tag,tag,tag.1,SALES,Sales"
    csv_source = source(
        spark, tmp_path, "folder", SALES, f"{SALES_HEADER}\n1,{'long' * 99}\n".encode()
    )
    raw = raw_table(f"{tmp_path}/_work/raw", SALES)
    topic = FolderTopic(f"{tmp_path}/_work/topic")
    for _ in range(2):
        run_ingest(spark, [Route(csv_source, raw, f"{tmp_path}/_work/ingest")])
        run(
            spark,
            publish_table_job(
                spark, Route(raw, topic, f"{tmp_path}/_work/publish"), SALES
            ),
        )
        (tmp_path / "b.csv").write_bytes(
            f"{header}\r\n2,€ 5,2.5,007,,c,d\r\n".encode(SALES.encoding)
        )

    extra_fields = {
        "Ship.Mode": "€ 5",
        "tag": "007",
        "tag.1": None,
        "tag.1.1": "c",
        "SALES": "d",
        "Sales.1": None,
    }
    assert {
        row["row_id"]: dict(row["other_cells"]) for row in records(raw.read(spark))
    } == {1: {}, 2: extra_fields}
    first_payload, second_payload = (
        json.loads(row.payload)
        for row in topic.read(spark).orderBy("msg_offset").collect()
    )
    assert ",".join(first_payload) == SALES_HEADER and second_payload == {
        "Row ID": 2,
        "Sales": 2.5,
        **extra_fields,
    }


def test_headers_are_parsed_per_file(spark, tmp_path):
    (tmp_path / "later").mkdir()
    (tmp_path / "a.csv").write_text("text,tweet_id\nfirst,1\n")
    (tmp_path / "later" / "a.csv").write_text("\n\ntweet_id,text\n2,second\n")
    df = CsvFolder(str(tmp_path), TWEETS).read(spark)
    assert_same_rows(df.select("tweet_id", "text"), [(1, "first"), (2, "second")])


@pytest.mark.parametrize("block_bytes", [17, 101, 1009])
def test_large_file_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, block_bytes
):
    rng = random.Random(block_bytes)

    def generate_cell():
        text = "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "a", "é😀"], k=rng.choice([0, 1, 3, 8, 60])
            )
        )
        return rng.choice(
            ['"' + text.replace('"', '""') + '"'] * 3 + ["plain", '24" wide', ""]
        )

    rows = [
        f"{n},{generate_cell()},True,{generate_cell()},{generate_cell()},{n}"
        for n in range(40)
    ]
    text = "".join(
        row + rng.choice(["\n", "\r\n", "\n\n"]) for row in [TWEET_HEADER, *rows]
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", block_bytes):
        assert_matches_reference_parser(spark, tmp_path, "folder", TWEETS, text)


def test_large_file_with_splits_starting_mid_record(spark, tmp_path):
    two_line_records = [f'{n},a,True,t,"first\nsecond ""{n}""",' for n in range(7000)]
    oversized_record = '7000,a,True,t,"' + "1,a,True,t,no record,\n" * 10_000 + '",'
    assert_matches_reference_parser(
        spark,
        tmp_path,
        "folder",
        TWEETS,
        "\n".join([TWEET_HEADER, *two_line_records, oversized_record, "7001"]),
    )


def test_incremental_ingest_reads_new_gzip_file(spark, tmp_path):
    content = TWEET_FILES["quotes"].encode()
    raw = raw_table(f"{tmp_path}/_work/raw", TWEETS)
    route = Route(
        source(spark, tmp_path, "folder", TWEETS, content),
        raw,
        f"{tmp_path}/_work/ingest",
    )
    run_ingest(spark, [route])
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    run_ingest(spark, [route])
    df = raw.read(spark).select([field.name for field in TWEETS.fields])
    assert_same_rows(
        df, [tuple(record.values()) for record in parse(content, TWEETS)] * 2
    )


def test_supports_headers_with_many_columns(spark, tmp_path, kind):
    assert_matches_reference_parser(
        spark,
        tmp_path,
        kind,
        TWEETS,
        ",".join(f"c{i}" for i in range(300)) + ",text\n" + '"x",' * 300 + "last\n",
    )


@pytest.mark.parametrize(
    "feed, scan",
    [(SALES, scan_sales_csv), (TWEETS, scan_tweets_csv)],
    ids=["sales", "tweets"],
)
def test_table_and_folder_sources_return_same_records(
    spark, data_dir, tmp_path, feed, scan
):
    expected = [
        tuple(record.values()) for record in read_stored_records(data_dir, feed)
    ]
    assert_same_rows(scan(spark, data_dir), expected)

    for file in read_table(data_dir, file_table_name(feed)):
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["content"])
    assert_same_rows(
        CsvFolder(str(tmp_path), feed).read(spark),
        [(f"{row[0]}.csv", *row[1:]) for row in expected],
    )
