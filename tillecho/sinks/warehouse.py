"""Append to relational database tables over JDBC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.jvm import get_java_class, open_jdbc_connection
from tillecho.operators.frames import cached
from tillecho.session import is_local_mode
from tillecho.sinks.loads import InputChangedError, Load

SETTING_PREFIX = "spark.tillecho.warehouse."

_SLICE, _N_SLICES = "load_slice", 1024
_ROWS_PER_INSERT = 10_000
_STAGING_ATTEMPTS = 3


class WarehouseNotConfiguredError(RuntimeError):
    """Raised when no database is configured and the executors cannot share an embedded one."""


@dataclass(frozen=True)
class Warehouse:
    """Database connection settings. `options` are Spark JDBC options, such as `user` and `password`.

    `connections` caps the number of tasks that connect concurrently, regardless of cluster size.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(
        cls, spark: SparkSession, url: str | None = None
    ) -> Warehouse | None:
        """Build a Warehouse from `url` and the `spark.tillecho.warehouse.*` settings. Return None if no URL is set."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        configured_url = options.pop("url", None)
        connections = int(options.pop("connections", cls.connections))
        url = url or configured_url
        return cls(url, options, connections) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Return a Derby database embedded in this JVM, for local development. Other processes cannot access it."""
        location = urlsplit(folder)
        if not is_local_mode(spark) or location.scheme not in ("", "file"):
            raise WarehouseNotConfiguredError(
                f"an embedded database needs a local session and folder; set {SETTING_PREFIX}url"
            )
        properties = get_java_class(spark, "java.lang.System").getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{location.path}/derby.log")
        return cls(f"jdbc:derby:{location.path}/database;create=true", connections=2)

    def table(
        self, name: str, stored_names: Mapping[str, str] | None = None
    ) -> WarehouseTable:
        return WarehouseTable(self, name, stored_names or {})


@dataclass(frozen=True)
class WarehouseTable:
    """A table that is appended to by column name, and created from the first load's schema if it is missing.

    Spark commits each task's rows separately, so a load is written to a staging table first. A single transaction
    then copies it to the target and records it in `<name>_loads`, so readers never see a partial load and replayed
    loads are skipped. Tables created here get an extra `load_slice` column, used as the partition column for
    parallel JDBC reads; the schema of an existing table is never altered.
    `stored_names` maps Spark column names to database column names.
    """

    warehouse: Warehouse
    name: str
    stored_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", self.name, re.ASCII):
            raise ValueError(f"not a plain table name: {self.name!r}")

    def write(self, df: DataFrame, load: Load) -> None:
        with self._connect(df.sparkSession) as connection:
            if self._is_recorded(connection, load):
                return
            with cached(self._sliced(self.storable(df))) as df:
                n_rows = df.count()
                self._save(df.limit(0), self.name, "ignore")
                if not any(
                    self._deliver(connection, df, n_rows, load)
                    for _ in range(_STAGING_ATTEMPTS)
                ):
                    raise RuntimeError(
                        f"load {load.id} did not reach {self.name} with its {n_rows} rows"
                    )

    def read(self, spark: SparkSession, split_by: str = "parsed_date") -> DataFrame:
        """Read all rows, partitioned by `load_slice` or else by the date or numeric column `split_by`, if present."""
        warehouse = self.warehouse
        with self._connect(spark) as connection:
            table_columns = self._columns(connection)
            partition_column, bounds = table_columns.get(_SLICE), [0, _N_SLICES]
            if not partition_column and (
                partition_column := table_columns.get(split_by.lower())
            ):
                name = _quote_identifier(connection, partition_column)
                bounds = [
                    _query_scalar(connection, f"SELECT {agg}({name}) FROM {self.name}")
                    for agg in ("MIN", "MAX")
                ]
        options = {
            "fetchsize": _ROWS_PER_INSERT,
            **warehouse.options,
            "url": warehouse.url,
            "dbtable": self.name,
        }
        if partition_column and None not in bounds:
            options |= {
                "partitionColumn": partition_column,
                "numPartitions": warehouse.connections,
            }
            options |= {"lowerBound": bounds[0], "upperBound": bounds[1]}
        df = spark.read.format("jdbc").options(**options).load()
        return df.drop(_SLICE).withColumnsRenamed(
            {db_name: name for name, db_name in self.stored_names.items()}
        )

    def storable(self, df: DataFrame) -> DataFrame:
        """Convert values that the database cannot store, and apply the `stored_names` column mapping.

        PostgreSQL rejects the NUL character, so a single tweet containing it would block a stream permanently; it is
        replaced with U+FFFD. Other databases lack array support, so arrays are serialized as JSON strings.
        """
        if self.warehouse.url.startswith("jdbc:postgresql:"):
            nul = F.lit("\0")
            replacement = F.lit("\N{REPLACEMENT CHARACTER}")
            converted = {
                name: F.replace(name, nul, replacement)
                for name, dtype in df.dtypes
                if dtype == "string"
            }
        else:
            converted = {
                name: F.to_json(name)
                for name, dtype in df.dtypes
                if dtype.startswith("array")
            }
        return df.withColumns(converted).withColumnsRenamed(dict(self.stored_names))

    def _deliver(
        self, connection: JavaObject, df: DataFrame, n_rows: int, load: Load
    ) -> bool:
        """Stage and commit a load. Roll back and return False on a row count mismatch, e.g. after a task retry."""
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        table_columns = self._columns(connection)
        columns = [
            name for name in df.columns if name != _SLICE or _SLICE in table_columns
        ]
        sources = ", ".join(_quote_identifier(connection, name) for name in columns)
        targets = ", ".join(
            _quote_identifier(connection, table_columns.get(name.lower(), name))
            for name in columns
        )
        try:
            self._save(df, staging_table, "error")
            with _transaction(connection):
                _execute(
                    connection,
                    f"INSERT INTO {self.name}_loads VALUES ('{_ledger_entry(load)}', {n_rows})",
                )
                insert_sql = f"INSERT INTO {self.name} ({targets}) SELECT {sources} FROM {staging_table}"
                row_count_matches = _execute(connection, insert_sql) == n_rows
                if row_count_matches:
                    connection.commit()
                return row_count_matches
        finally:
            with suppress(Py4JJavaError):
                _execute(connection, f"DROP TABLE {staging_table}")

    def _is_recorded(self, connection: JavaObject, load: Load) -> bool:
        ledger_table = f"{self.name}_loads"
        predicate = f"LIKE '{load.id}:%'" if load.content else f"= '{load.id}'"
        try:
            entry = _query_scalar(
                connection,
                f"SELECT load_id FROM {ledger_table} WHERE load_id {predicate}",
            )
        except Py4JJavaError:
            _execute(
                connection,
                f"CREATE TABLE {ledger_table} (load_id VARCHAR(140) PRIMARY KEY, n_rows BIGINT)",
            )
            return False
        if entry not in (None, _ledger_entry(load)):
            raise InputChangedError(
                f"{self.name} holds load {load.id} with other content; add rows as new files"
            )
        return entry is not None

    def _connect(self, spark: SparkSession) -> closing[JavaObject]:
        return closing(
            open_jdbc_connection(spark, self.warehouse.url, self.warehouse.options)
        )

    def _columns(self, connection: JavaObject) -> dict[str, str]:
        """Return the table's column names, keyed by lowercase name."""
        with closing(connection.createStatement()) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {self.name} WHERE 1 = 0"
            ).getMetaData()
            names = [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]
        return {name.lower(): name for name in names}

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per connection and add the `load_slice` column.

        Slice IDs depend on row order, so they are assigned after the shuffle to keep it deterministic on retry.
        """
        slice_id = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(_N_SLICES))
        return df.repartition(self.warehouse.connections).withColumn(_SLICE, slice_id)

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        options = {"batchsize": str(_ROWS_PER_INSERT), **self.warehouse.options}
        df.write.jdbc(self.warehouse.url, table, mode, options)


def _ledger_entry(load: Load) -> str:
    return f"{load.id}:{load.content}" if load.content else load.id


def _quote_identifier(connection: JavaObject, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return quote + name.replace(quote, quote * 2) + quote


def _query_scalar(connection: JavaObject, sql: str) -> str | None:
    with closing(connection.createStatement()) as statement:
        result = statement.executeQuery(sql)
        return result.getString(1) if result.next() else None


def _execute(connection: JavaObject, sql: str) -> int:
    with closing(connection.createStatement()) as statement:
        return statement.executeLargeUpdate(sql)


@contextmanager
def _transaction(connection: JavaObject) -> Iterator[None]:
    """Run the block in a transaction, rolling back uncommitted changes on exit."""
    connection.setAutoCommit(False)
    try:
        yield
    finally:
        connection.rollback()
        connection.setAutoCommit(True)
