"""Run a load's supporting SQL (counts, deletes, drops and renames) over JDBC, without a Spark job."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MYSQL_VENDORS = ("mysql", "mariadb")


@dataclass(frozen=True, repr=False)
class StatementExecutor:
    """Executes SQL from the Spark driver, opening a connection per call so that none times out during a long load."""

    spark: SparkSession
    options: Mapping[str, object]

    def run(self, *statements: str) -> None:
        """Run the statements in a single transaction, where the database supports it."""
        with self._connected() as connection:
            connection.setAutoCommit(False)
            try:
                jdbc_statement = connection.createStatement()
                jdbc_statement.setQueryTimeout(int(self.options.get("queryTimeout", 0)))
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def numbers(self, query: str) -> tuple[int, ...]:
        """Run a single-row query and return its values as integers."""
        with self._connected() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return tuple(
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            )

    def has_table(self, table: str) -> bool:
        """Return whether the table is readable. Connection errors are propagated."""
        with self._connected() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                ).close()
            except Py4JJavaError:
                return False
            return True

    @contextmanager
    def _connected(self) -> Iterator[JavaObject]:
        """Yield a connection from Spark's connection factory, which also finds JDBC drivers passed with `--jars`."""
        jvm = self.spark._jvm
        properties = {name: str(value) for name, value in self.options.items()}
        spark_sql = jvm.org.apache.spark.sql
        scala_map = jvm.PythonUtils.toScalaMap(properties | {"dbtable": "unused"})
        options = spark_sql.execution.datasources.jdbc.JDBCOptions(scala_map)
        connection = (
            spark_sql.jdbc.JdbcDialects.get(properties["url"])
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()


def quoted(vendor: str, name: str) -> str:
    """Quote a column name the same way as Spark's JDBC writer."""
    quote = "`" if vendor in MYSQL_VENDORS else '"'
    return quote + name.replace(quote, quote * 2) + quote


def renames(vendor: str, *name_pairs: tuple[str, str]) -> list[str]:
    """Build the statements that atomically rename tables within their schema.

    MySQL implicitly commits DDL, but can rename several tables in one statement. Other vendors use a transaction.
    """
    if vendor in MYSQL_VENDORS:
        return [
            "RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in name_pairs)
        ]
    ddl = {"sqlserver": "EXEC sp_rename '{}', '{}'", "derby": "RENAME TABLE {} TO {}"}
    return [
        ddl.get(vendor, "ALTER TABLE {} RENAME TO {}").format(
            old, new.rpartition(".")[2]
        )
        for old, new in name_pairs
    ]
