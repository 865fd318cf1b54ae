import datetime as dt
import random
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from tests.support import NOON, assert_same_rows, to_sorted_tuples
from tillecho import folders
from tillecho.jvm import open_jdbc_connection
from tillecho.sinks.lake import (
    DELETED,
    AppendTable,
    KeyedTable,
    MarkedTable,
    StreamedTable,
    VersionedTable,
    find_obsolete_folders,
)
from tillecho.sinks.loads import Load
from tillecho.sinks.warehouse import SETTING_PREFIX, Warehouse, WarehouseTable
from tillecho.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    topic_from_address,
)
from tillecho.streaming.runner import Route, run


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse.embedded(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture(params=["lake", "object store", "warehouse"])
def table(request, tmp_path):
    if request.param == "object store":
        return MarkedTable(str(tmp_path / "table"), "id bigint")
    if request.param == "lake":
        return AppendTable(str(tmp_path / "table"))
    return request.getfixturevalue("warehouse").table(request.node.originalname)


def create_failing_df(spark):
    return spark.range(100, numPartitions=4).select(
        F.expr("IF(id = 99, raise_error('disk full'), id)").alias("id")
    )


def test_appends_are_idempotent(spark, table):
    for n_rows, load in [
        (3, Load("a", 1)),
        (2, Load("a", 11)),
        (3, Load("a", 1)),
        (1, Load("b", 1)),
    ]:
        table.write(spark.range(n_rows), load)
    assert to_sorted_tuples(table.read(spark)) == [(0,), (0,), (0,), (1,), (1,), (2,)]


def test_failed_load_commits_nothing_and_can_be_retried(spark, table):
    table.write(spark.range(1), Load("a", 0))
    with pytest.raises(Exception, match="disk full"):
        table.write(create_failing_df(spark), Load("a", 1))
    assert table.read(spark).count() == 1
    table.write(spark.range(100), Load("a", 1))
    assert table.read(spark).count() == 101


def test_uncommitted_write_is_ignored_and_obsolete_after_retry(
    spark, tmp_path, monkeypatch
):
    table = MarkedTable(str(tmp_path), "id bigint")
    with monkeypatch.context() as patch:
        patch.setattr(folders.Folder, "touch", lambda folder, name: None)
        table.write(spark.range(2), Load("a", 1))
    (uncommitted_dir,) = tmp_path.iterdir()
    assert table.read(spark).collect() == find_obsolete_folders(spark, table.path) == []
    table.write(spark.range(2), Load("a", 1))
    assert to_sorted_tuples(table.read(spark)) == [(0,), (1,)]
    assert find_obsolete_folders(spark, table.path) == [str(uncommitted_dir)]


def test_marker_commit_table_resumes_from_streamed_table_checkpoint(spark, tmp_path):
    source = AppendTable(f"{tmp_path}/source", "id bigint")
    for batch_id, table_cls in enumerate([StreamedTable, MarkedTable]):
        source.write(spark.range(batch_id, batch_id + 1), Load("a", batch_id))
        route = Route(
            source, table_cls(f"{tmp_path}/table", "id bigint"), f"{tmp_path}/progress"
        )
        run(spark, route.job(spark))
    assert to_sorted_tuples(route.sink.read(spark)) == [(0,), (1,)]


def test_warehouse_round_trip_preserves_values(spark, warehouse):
    schema = "text string, amount double, flag boolean, day date, at timestamp"
    rows = [
        ("😀 é 注文\n'x' " * 20_000, 104997.88, True, NOON.date(), NOON),
        ("", -0.1, False, None, None),
        (None,) * 5,
    ]
    input_df = spark.createDataFrame(rows, schema)
    target = warehouse.table("odd_values")
    target.write(
        input_df.withColumn("pair", F.array(F.lit("a"), F.lit("b"))), Load("test")
    )
    assert_same_rows(
        target.read(spark), input_df.withColumn("pair", F.lit('["a","b"]'))
    )


def test_rejected_warehouse_load_raises_and_is_not_recorded(spark, warehouse):
    target = warehouse.table("rejecting")
    target.write(spark.range(1), Load("a", 0))
    with pytest.raises(Exception, match="unknown_column"):
        target.write(spark.range(5).toDF("unknown_column"), Load("a", 1))
    target.write(spark.range(5), Load("a", 1))
    assert target.read(spark).count() == 6


def test_rows_staged_twice_by_task_retry_are_loaded_once(spark, warehouse, monkeypatch):
    original_save = WarehouseTable._save
    duplicated_tables = []

    def duplicate_first_staging_write(self, df, name, mode):
        original_save(self, df, name, mode)
        if name != self.name and not duplicated_tables:
            duplicated_tables.append(name)
            original_save(self, df, name, "append")

    monkeypatch.setattr(WarehouseTable, "_save", duplicate_first_staging_write)
    warehouse.table("retried").write(spark.range(10), Load("a"))
    assert duplicated_tables
    assert_same_rows(warehouse.table("retried").read(spark), spark.range(10))


def test_postgresql_keeps_arrays_and_replaces_nul_characters(spark):
    # Dummy URL; no connection is opened.
    table = Warehouse("jdbc:postgresql://db.example/shop").table("facts")
    df = spark.createDataFrame(
        [("a\0b", ["x", "y"]), (None, None)], "text string, pair array<string>"
    )
    assert_same_rows(table.storable(df), [("a\ufffdb", ["x", "y"]), (None, None)])


def test_embedded_database_rejects_remote_file_system(spark):
    with pytest.raises(RuntimeError, match=f"{SETTING_PREFIX}url"):
        Warehouse.embedded(spark, "hdfs://cluster.example/work")


def test_warehouse_settings(spark):
    # Dummy URL and credentials.
    settings = {
        "url": "jdbc:postgresql://db.example/shop",
        "user": "someone",
        "password": "hidden",
        "connections": "3",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(SETTING_PREFIX + key, value)
    configured = Warehouse.configured(session)
    assert configured == Warehouse(
        settings["url"], {"user": "someone", "password": "hidden"}, 3
    )
    assert "hidden" not in repr(configured.table("facts"))
    with pytest.raises(ValueError):
        configured.table("facts; DROP TABLE facts")


def test_versioned_table_reads_only_committed_versions(spark, tmp_path):
    table = VersionedTable(str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read(spark)
    with pytest.raises(Exception, match="disk full"):
        table.replace(create_failing_df(spark))
    assert table.read(spark).count() == 3
    table.replace(spark.range(5))
    assert (
        snapshot_df.count(),
        table.read(spark).count(),
        len(table.obsolete(spark)),
    ) == (3, 5, 1)


def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path):
    rng, table, expected = random.Random(1), KeyedTable(str(tmp_path), ["k"]), {}
    for batch_id in range(11):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, *range(9)], 4)
        ]
        for _ in range(rng.choice([1, 2])):
            table.write(
                spark.createDataFrame(changes, f"k int, v int, {DELETED} boolean"),
                Load("w", batch_id),
            )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert_same_rows(
            table.read(spark),
            [item for item in expected.items() if item[1] is not None],
        )

    assert len(list(tmp_path.glob("batches-*"))) - len(table.obsolete(spark)) <= 3
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write(table.read(spark), Load("other", 0))


def test_minor_compaction_skips_large_run_and_full_compaction_drops_tombstones(
    spark, tmp_path
):
    table = KeyedTable(str(tmp_path), ["id"])
    large_df = spark.range(100_000)
    table.write(large_df, Load("w", 0))
    for batch_id in range(1, 9):
        table.write(
            spark.range(-batch_id, 1 - batch_id, numPartitions=1), Load("w", batch_id)
        )
    assert len(list(tmp_path.glob(f"batches-{0:012d}-*"))) == 1

    table.write(large_df.withColumn(DELETED, F.lit(True)), Load("w", 9))
    assert spark.read.parquet(*table.read(spark).inputFiles()).count() == 8


@pytest.mark.parametrize(
    "store", [AppendTable, FolderTopic, lambda path: KeyedTable(path, ["id"])]
)
def test_rename_based_sinks_reject_object_stores(spark, store):
    with pytest.raises(ValueError, match="object store"):
        store("s3a://example-bucket/table").write(spark.range(1), Load("a"))


def test_appends_to_existing_table_without_altering_schema(spark, warehouse):
    with closing(open_jdbc_connection(spark, warehouse.url, {})) as connection:
        connection.createStatement().execute(
            "CREATE TABLE owned (parsed_date DATE, state VARCHAR(20), sales DOUBLE)"
        )
        connection.createStatement().execute(
            "INSERT INTO owned VALUES ('2020-01-01', 'old', 1)"
        )
    rows = [(NOON.date(), "new ", 2.5), (None, None, None)]
    input_df = spark.createDataFrame(
        [row[::-1] for row in rows], "sales double, state string, parsed_date date"
    )
    for batch_id in (0, 1, 1):
        warehouse.table("owned").write(input_df, Load("a", batch_id))
    stored_df = warehouse.table("owned").read(spark)
    assert_same_rows(stored_df, [(dt.date(2020, 1, 1), "old", 1.0), *rows, *rows])
    assert stored_df.rdd.getNumPartitions() == warehouse.connections


def test_folder_topic_offsets_increase_across_loads(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for index, (n_rows, load) in enumerate(
        [(50, Load("b")), (0, Load("b", 1)), (9, Load("b")), (50, Load("a"))]
    ):
        topic.write(
            spark.range(n_rows, numPartitions=3).select(
                F.lit(bytes([index])).alias("payload")
            ),
            load,
        )
    messages = topic.read(spark).orderBy("msg_offset").collect()
    assert [row.payload[0] for row in messages] == [0] * 50 + [3] * 50
    assert len({row.msg_offset for row in messages}) == 100


def test_kafka_addresses_options_and_offsets(spark):
    topic = topic_from_address("kafka://a.example:9092,b.example:9092/sales")
    assert topic == KafkaTopic("a.example:9092,b.example:9092", "sales")
    assert (
        topic.reader_options(spark).items()
        >= {"subscribe": "sales", "startingOffsets": "earliest"}.items()
    )
    assert topic.writer_options() == {
        "topic": "sales",
        "kafka.bootstrap.servers": topic.servers,
    }
    ssl_topic = topic_from_address(
        "kafka://a.example:9092/sales?kafka.security.protocol=SSL&minPartitions=3"
    )
    assert (
        ssl_topic.reader_options(spark).items()
        >= {"kafka.security.protocol": "SSL", "minPartitions": "3"}.items()
    )
    with pytest.raises(ValueError, match="needs servers and a topic"):
        topic_from_address("kafka://a.example:9092")

    schema = "offset long, partition int, timestamp timestamp, value binary"
    kafka_df = spark.createDataFrame(
        [(0, 0, NOON, b"a"), (0, 1, NOON, b"b"), (1, 0, NOON, None)], schema
    )
    messages = from_kafka_records(kafka_df).orderBy("msg_offset").collect()
    assert [row.payload for row in messages] == [b"a", b"b", None]
    assert len({row.msg_offset for row in messages}) == 3


def test_object_stores_are_detected_by_uri_scheme():
    assert folders.is_on_object_store("s3a://example-bucket/facts")
    assert not any(
        map(
            folders.is_on_object_store,
            ["hdfs://cluster.example/facts", "/data/s3a", "facts"],
        )
    )


def test_scratch_folder_is_created_under_checkpoint_root(spark):
    assert folders.create_scratch_folder(spark, "test").startswith(
        folders.get_checkpoint_root(spark)
    )


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_root(spark)
