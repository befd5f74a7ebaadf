"""Serving databases for dashboards, backed by a Spark catalog or any SQL database over JDBC.

Both replace a table's rows atomically. Spark's built-in overwrite modes clear the table first, so a
failed job leaves it empty or partially written.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import storage
from tillhouse.sources.tables import create_empty_df


class Database(Protocol):
    """A store of typed tables that supports atomic full overwrites."""

    def create_if_absent(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    def replace_rows(self, table: str, rows: DataFrame) -> None:
        """Atomically overwrite the table, matching columns by name. Existing rows are preserved on failure."""

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""


@dataclass(frozen=True)
class CatalogDatabase:
    """External Parquet tables in the session's catalog, with their files under `location`.

    Each load is written to a new folder, which then becomes the table location. Previous folders are retained for
    in-flight queries.
    """

    spark: SparkSession
    name: str
    location: str

    def create_if_absent(self, table: str, schema: StructType) -> None:
        """Create the database and an empty table if they do not exist."""
        empty_folder = self._folder(table, "empty")
        storage.make_folder(self.spark, empty_folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name()} LOCATION {_quote_sql_literal(self._folder())}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({schema.toDDL()}) "
            f"USING parquet LOCATION {_quote_sql_literal(empty_folder)}"
        )

    def replace_rows(self, table: str, rows: DataFrame) -> None:
        """Write the rows to a new folder, then switch the table location in a single catalog update."""
        folder = self._folder(table, f"load-{uuid.uuid4().hex}")
        rows.to(self.read(table).schema).write.parquet(folder)
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} SET LOCATION {_quote_sql_literal(folder)}"
        )
        self.spark.catalog.refreshTable(self._name(table))

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self._name(table))

    def _folder(self, *parts: str) -> str:
        # The catalog would resolve a relative path against its warehouse directory.
        return storage.qualify_path(self.spark, "/".join([self.location, *parts]))

    def _name(self, *table: str) -> str:
        return ".".join(
            "`" + part.replace("`", "``") + "`"
            for part in (*self.name.split("."), *table)
        )


@dataclass(frozen=True)
class JdbcDatabase:
    """Tables in a SQL database. `options` are Spark's JDBC options, such as `user`, `password` and `batchsize`.

    Executors load a staging table in parallel; a single transaction then replaces the target table's rows.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create_if_absent(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        column_types = ", ".join(
            f"{column.name} {column.dataType.simpleString()}" for column in schema
        )
        writer = create_empty_df(self.spark, schema).write.option(
            "createTableColumnTypes", column_types
        )
        writer.jdbc(self.url, table, "ignore", dict(self.options))

    def replace_rows(self, table: str, rows: DataFrame) -> None:
        """Stage the rows, then delete the old ones and insert the new ones in one transaction."""
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        expected_count = rows.count()
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        columns = ", ".join(dialect.quoteIdentifier(name) for name in rows.columns)
        rows.limit(0).write.jdbc(self.url, staging_table, "error", dict(self.options))
        try:
            rows.write.jdbc(self.url, staging_table, "append", dict(self.options))
            with self._transaction() as statement:
                statement.executeUpdate(f"DELETE FROM {table}")
                inserted_count = statement.executeUpdate(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
                # A task retried after committing writes duplicate rows to the staging table.
                if inserted_count != expected_count:
                    raise RuntimeError(
                        f"staged rows of {table} do not match the input; kept the old rows"
                    )
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.read.jdbc(self.url, table, properties=dict(self.options))

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def create_scratch_database(spark: SparkSession, location: str) -> CatalogDatabase:
    """Return a catalog database with a unique name."""
    return CatalogDatabase(spark, f"tillhouse_{uuid.uuid4().hex}", location)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
