"""Relational database tables accessed over JDBC.

Executors write rows to a staging table in parallel. A single SQL transaction then moves them into the
target, so readers never see partial results and a failure leaves the target unchanged. The JDBC driver
JAR must be on Spark's classpath, and the target tables must already exist.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from footfall.storage.schemas import TableSpec


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `options` are Spark JDBC data source options, such as `user` and `password`.

    Set `text_type`, e.g. `VARCHAR(4000)`, if Spark stages strings as a type the database cannot compare,
    such as CLOB. `connections` limits read and write parallelism.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str | None = None

    def table(self, spec: TableSpec) -> DatabaseTable:
        return DatabaseTable(self, spec)

    def read(self, table: str, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, dbtable=table, **self.options, **options)
            .load()
        )

    def read_in_ranges(
        self, table: str, partition_column: str, where: str
    ) -> DataFrame:
        """Read the rows matching `where` in parallel, range-partitioned on the integer `partition_column`."""
        bounds_query = f"(SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table} WHERE {where}) bounds"
        low, high = (int(bound or 0) for bound in self.read(bounds_query).first())
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return self.read(table, **partition_options).filter(where)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        jvm = self.spark.sparkContext._gateway.jvm
        scala_options = jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        connection = self._dialect().createConnectionFactory(jdbc_options).apply(-1)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def quote(self, column: str) -> str:
        """Quote a column name the way Spark does in the tables it creates."""
        return self._dialect().quoteIdentifier(column)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a staging table that is dropped on exit. Task retries may insert duplicate rows."""
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        options = {
            "url": self.url,
            "dbtable": staging_table,
            "numPartitions": self.connections,
            **self.options,
        }
        df.limit(0).write.save(format="jdbc", **options)
        try:
            df.write.save(format="jdbc", mode="append", **options)
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _dialect(self):
        return self.spark.sparkContext._gateway.jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        )


@dataclass(frozen=True)
class DatabaseTable:
    """The JDBC counterpart of `ParquetTable`, for tables without duplicate rows."""

    database: Database
    spec: TableSpec

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        df = self.database.read(self.spec.name)
        return self.spec.conform(
            df if partitions is None else df.filter(self._among(partitions))
        )

    def append(self, df: DataFrame) -> None:
        with self.database.staged(self.spec.conform(df)) as staging_table:
            self.database.execute(self._insert_from(staging_table))

    def replace(self, df: DataFrame, partitions: Iterable[int]) -> None:
        """Delete the rows in `partitions` (integer values such as task IDs) and insert `df`."""
        delete_sql = f"DELETE FROM {self.spec.name} WHERE {self._among(partitions)}"
        with self.database.staged(self.spec.conform(df)) as staging_table:
            self.database.execute(delete_sql, self._insert_from(staging_table))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
    ) -> None:
        """Upsert `df` on `keys`, preserving the existing values of the `keep` columns in matched rows.

        Uses the database's native upsert statement. MySQL and MariaDB require a unique index on `keys`.
        """
        with self.database.staged(self.spec.conform(df)) as staging_table:
            self.database.execute(*self.upsert_statements(staging_table, keys, keep))

    def upsert_statements(
        self, staging_table: str, keys: Sequence[str], keep: Sequence[str]
    ) -> list[str]:
        columns = self.spec.schema.names
        quote = self.database.quote
        update_columns = [name for name in columns if name not in (*keys, *keep)]
        if self.database.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
            assignments = ", ".join(
                f"{self.spec.name}.{name} = VALUES({name})" for name in update_columns
            )
            return [
                f"{self._insert_from(staging_table)} ON DUPLICATE KEY UPDATE {assignments}"
            ]

        source = f"(SELECT DISTINCT * FROM {staging_table})"
        setup_statements = []
        if self.database.url.startswith("jdbc:derby:"):
            # Derby cannot MERGE from a subquery, so duplicate staged rows must fail the write instead.
            source = staging_table
            setup_statements = [
                f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} ({', '.join(map(quote, keys))})"
            ]
        merge_condition = " AND ".join(f"t.{key} = s.{quote(key)}" for key in keys)
        assignments = ", ".join(f"{name} = s.{quote(name)}" for name in update_columns)
        values = ", ".join(f"s.{quote(name)}" for name in columns)
        return [
            *setup_statements,
            f"MERGE INTO {self.spec.name} t USING {source} s ON ({merge_condition}) "
            f"WHEN MATCHED THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})",
        ]

    def _insert_from(self, staging_table: str) -> str:
        def build_select_expr(column: StructField) -> str:
            source_column = f"s.{self.database.quote(column.name)}"
            text_type = self.database.text_type
            return (
                f"CAST({source_column} AS {text_type})"
                if text_type and column.dataType == StringType()
                else source_column
            )

        column_list = ", ".join(self.spec.schema.names)
        select_list = ", ".join(map(build_select_expr, self.spec.schema))
        return f"INSERT INTO {self.spec.name} ({column_list}) SELECT DISTINCT {select_list} FROM {staging_table} s"

    def _among(self, partitions: Iterable[int]) -> str:
        values = ", ".join(str(int(value)) for value in partitions)
        return f"{self.spec.partition_by} IN ({values})" if values else "1 = 0"
