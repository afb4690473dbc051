"""Table stores backed by Parquet or CSV directories, a catalog database or a JDBC database."""

from __future__ import annotations

import logging
import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType, StructType

from pulsemart.runtime import filesystem
from pulsemart.runtime.frames import create_small_dataframe
from pulsemart.sources.tables import parquet_relation

log = logging.getLogger(__name__)

_PENDING_TABLES = "pending_tables"


class TableStore(ABC):
    """A set of named tables that can be overwritten individually.

    Overwriting several tables is not atomic, so a store also tracks *pending* tables: those that
    belong to a load that has started but not completed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if needed."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Check whether the table exists."""

    def make_room(self, tables: Mapping[str, DataFrame]) -> None:
        """Prepare to overwrite the tables, leaving them unchanged on failure.

        Referencing tables must come first. This is a no-op unless the store enforces foreign keys.
        """

    def count(self, name: str) -> int:
        """Return the stored row count, or 0 if the table does not exist."""
        return self.read(name).count() if self.exists(name) else 0

    def pending(self) -> set[str]:
        """Return the names of tables that belong to incomplete loads."""
        if not self.exists(_PENDING_TABLES):
            return set()
        return {name for (name,) in self.read(_PENDING_TABLES).collect()}

    def set_pending(self, names: Collection[str]) -> None:
        """Overwrite the set of pending tables with ``names``."""
        self.replace(
            _PENDING_TABLES,
            create_small_dataframe(
                self.spark, [(name,) for name in names], "name string"
            ),
        )


class FolderStore(TableStore):
    """A store with one subdirectory per table. It only writes to directories created by a store."""

    file_format: str
    options: Mapping[str, str]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self.root = str(root)
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path of the table's directory."""
        if not name.isidentifier():
            raise ValueError(f"Not a table name: {name!r}")
        return filesystem.join(self.root, name)

    def claim(self, name: str) -> str:
        """Write an ownership marker for the table if it has none, and return the table's path.

        Raises:
            FileExistsError: if the path exists without a marker, e.g. because of a mistyped root.
        """
        path = self.path(name)
        marker_path = filesystem.join(self.root, "_claimed", name)
        if not filesystem.exists(self.spark, marker_path):
            if filesystem.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not made by this library and is left alone."
                )
            filesystem.write_text_file(self.spark, marker_path, "")
        return path

    def replace(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> None:
        writer = df.write.options(**self.options, partitionOverwriteMode="static")
        writer.save(self.claim(name), self.file_format, "overwrite", partition_by)
        self._schemas[name] = df.schema

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table without modifying its existing files."""
        df.write.save(self.claim(name), self.file_format, "append", **self.options)

    def read(self, name: str) -> DataFrame:
        """Read the table, using the schema cached by this instance's ``replace`` if available."""
        schema = self._schemas.get(name)
        return self.spark.read.load(
            self.path(name), self.file_format, schema, **self.options
        )

    def exists(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def pending(self) -> set[str]:
        return set(
            (
                filesystem.read_text_file(self.spark, self.path(f"_{_PENDING_TABLES}"))
                or ""
            ).split()
        )

    def set_pending(self, names: Collection[str]) -> None:
        filesystem.write_text_file(
            self.spark, self.path(f"_{_PENDING_TABLES}"), "\n".join(sorted(names))
        )


class ParquetStore(FolderStore):
    """A store of Parquet files, the standard backend for the star schema."""

    file_format = "parquet"
    options = {}

    def relation(self, name: str) -> str:
        """Return the table's SQL identifier."""
        return parquet_relation(self.path(name))


class CsvStore(FolderStore):
    """A store of UTF-8 CSV files with headers, for manual inspection and desktop tools.

    Strings round-trip unchanged, except that empty strings become null. Values may contain line
    breaks, so the files are not splittable; the number of records per file is capped instead.
    """

    file_format = "csv"
    options = {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "maxRecordsPerFile": "500000",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


class CatalogStore(TableStore):
    """Managed tables in a session catalog database. Overwrites preserve table definitions."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        super().__init__(spark)
        self.database = database
        location_clause = f" LOCATION {sql_string(str(location))}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location_clause}")

    def relation(self, name: str) -> str:
        """Return the table's SQL identifier."""
        return f"{self.database}.{name}"

    def replace(self, name: str, df: DataFrame) -> None:
        if self.exists(name):
            df.select(self.read(name).columns).write.insertInto(
                self.relation(name), True
            )
        else:
            df.write.saveAsTable(self.relation(name), "parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.relation(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.relation(name))


class JdbcStore(TableStore):
    """Tables in a relational database, truncated and reloaded to preserve their definitions.

    Args:
        spark: the Spark session.
        url: JDBC URL of the database.
        properties: additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: maximum number of concurrent database connections. Parallel reads require
            standard SQL's ``MOD`` and double-quoted identifiers, as in PostgreSQL.
        batch_size: rows per insert batch.
    """

    MAX_ATTEMPTS = 3

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 4,
        batch_size: int = 500,
    ) -> None:
        super().__init__(spark)
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.batch_size = batch_size

    def replace(self, name: str, df: DataFrame) -> None:
        """Truncate and reload the table, then verify its row count in the database.

        A task that fails just after committing is retried and inserts duplicate rows. The row count
        check detects this and triggers another reload.
        """
        df = self._fitted(name, df)
        expected_count = df.count()
        options = {**self.properties, "batchsize": str(self.batch_size)}
        num_partitions = max(
            1, min(self.connections, expected_count // self.batch_size)
        )
        for _ in range(self.MAX_ATTEMPTS):
            self.make_room({name: df})
            df.repartition(num_partitions).write.jdbc(self.url, name, "append", options)
            actual_count = self.count(name)
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", name, actual_count, expected_count
            )
        raise RuntimeError(
            f"{name} has the wrong row count after {self.MAX_ATTEMPTS} attempts."
        )

    def make_room(self, tables: Mapping[str, DataFrame]) -> None:
        """Check that the new data has all target columns, then empty the tables in one transaction.

        ``TRUNCATE`` is used where it can be rolled back and the database allows it. It is usually
        rejected for tables referenced by foreign keys, which fall back to ``DELETE``.
        """
        existing_tables = [name for name in tables if self.exists(name)]
        for name in existing_tables:
            self._fitted(name, tables[name])
        with self.transaction() as connection:
            statement = connection.createStatement()
            metadata = connection.getMetaData()
            for name in existing_tables:
                if metadata.supportsDataDefinitionAndDataManipulationTransactions():
                    savepoint = connection.setSavepoint()
                    try:
                        statement.executeUpdate(f"TRUNCATE TABLE {name}")
                    except Py4JJavaError:
                        connection.rollback(savepoint)
                statement.executeUpdate(f"DELETE FROM {name}")

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def foreign_keys(self, name: str) -> set[str]:
        """Return the names of the table's foreign keys from the database metadata."""
        with self.transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            result_set = metadata.getImportedKeys(None, None, stored_name)
            key_names = set()
            while result_set.next():
                key_names.add(result_set.getString("FK_NAME"))
        return key_names

    def read(self, name: str) -> DataFrame:
        """Read the table in parallel, partitioning on all integer columns to reduce skew."""
        df = self._table(name)
        num_partitions = self.connections
        partition_expr = " + ".join(
            f'ABS(MOD(COALESCE("{field.name}", 0), {num_partitions}))'
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        )
        if num_partitions == 1 or not partition_expr:
            return df
        predicates = [
            f"MOD({partition_expr}, {num_partitions}) = {index}"
            for index in range(num_partitions)
        ]
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=self.properties
        )

    def exists(self, name: str) -> bool:
        try:
            self._table(name)
        except Py4JJavaError as error:
            if not _sql_state(error).startswith("42"):
                raise
            return False
        return True

    def count(self, name: str) -> int:
        """Push the row count down to the database to avoid transferring rows."""
        if not self.exists(name):
            return 0
        (row_count,) = (
            self._reader()
            .option("query", f"SELECT COUNT(*) AS n FROM {name}")
            .load()
            .first()
        )
        return int(row_count)

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(self._table(name).columns) if self.exists(name) else df

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _table(self, name: str) -> DataFrame:
        return self._reader().option("dbtable", name).load()


@contextmanager
def in_memory_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of a temporary Derby database in the driver JVM, for local test loads."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield f"{url};create=true"
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            spark.read.jdbc(f"{url};drop=true", "anything")


def sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, for clauses that cannot be parameterized."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _sql_state(error: Py4JJavaError) -> str:
    """Return the first SQLSTATE in the error's cause chain. Class 42 covers missing tables."""
    cause = error.java_exception
    state = None
    while cause is not None and state is None:
        state = cause.getSQLState() if "getSQLState" in dir(cause) else None
        cause = cause.getCause()
    return state or ""
