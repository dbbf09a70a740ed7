"""Table store for MySQL, SQL Server and other JDBC databases. The driver JAR must be on Spark's classpath."""

from __future__ import annotations

import logging
import math
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.types import IntegralType, StringType

from martkit.functions.numeric import is_finite
from martkit.functions.text import column
from martkit.sinks.statements import StatementExecutor, quoted, renames
from martkit.sinks.stores import (
    TableExistsError,
    TableStore,
    validate_table_name,
    create_scratch_store,
)
from martkit.workspace import runs_in_one_process, temporary_copy

log = logging.getLogger(__name__)

ROW_NUMBER = "martkit_row_number"

_PARTS_PER_STATEMENT = 1000
_MAX_STEM_LENGTH = 40


class LoadMismatchError(Exception):
    """Raised when a staging table still differs from its source after retries. The target table is unchanged."""


@dataclass(frozen=True, repr=False)
class Connection:
    """JDBC connection details. The repr shows only the vendor because the URL may also contain credentials."""

    url: str
    user: str | None = None
    password: str | None = None
    driver_class: str | None = None

    @classmethod
    def mysql(
        cls, host: str, database: str, user: str, password: str, port: int = 3306
    ) -> Connection:
        """Configure a MySQL connection. Without `rewriteBatchedStatements`, the driver sends batches row by row."""
        url = f"jdbc:mysql://{host}:{port}/{database}?rewriteBatchedStatements=true"
        return cls(url, user, password, "com.mysql.cj.jdbc.Driver")

    @classmethod
    def sql_server(
        cls, host: str, database: str, user: str, password: str, port: int = 1433
    ) -> Connection:
        """Configure a SQL Server connection using the standard JDBC driver."""
        url = f"jdbc:sqlserver://{host}:{port};databaseName={database}"
        return cls(url, user, password, "com.microsoft.sqlserver.jdbc.SQLServerDriver")

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> Connection | None:
        """Configure a connection from MARTKIT_JDBC_URL, _USER, _PASSWORD and _DRIVER. Return None if no URL is set."""
        url, *args = (
            environment.get(f"MARTKIT_JDBC_{name}")
            for name in ("URL", "USER", "PASSWORD", "DRIVER")
        )
        return cls(url, *args) if url else None

    @property
    def vendor(self) -> str:
        return self.url.removeprefix("jdbc:").split(":")[0].lower()

    @property
    def options(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.driver_class,
        }
        return {name: value for name, value in options.items() if value is not None}

    def __repr__(self) -> str:
        return f"Connection({self.vendor})"


@dataclass(frozen=True)
class LoadSettings:
    """Tuning options that limit database load without affecting the stored data.

    A load is validated and retried in chunks of at most `rows_per_part` rows, with up to `attempts` tries per chunk.
    """

    max_connections: int = 10
    rows_per_round_trip: int = 10_000
    isolation_level: str = "READ_COMMITTED"
    timeout_seconds: int = 0
    rows_per_part: int = 1_000_000
    attempts: int = 3

    @property
    def options(self) -> dict[str, object]:
        return {
            "numPartitions": self.max_connections,
            "batchsize": self.rows_per_round_trip,
            "fetchsize": self.rows_per_round_trip,
            "isolationLevel": self.isolation_level,
            "queryTimeout": self.timeout_seconds,
        }


# Preset for large loads: ten connections, large batches, no transactions, and a ten-minute statement timeout.
BULK_LOAD = LoadSettings(
    max_connections=10,
    rows_per_round_trip=50_000,
    isolation_level="NONE",
    timeout_seconds=600,
)


@dataclass(frozen=True)
class JdbcStore:
    """A JDBC-backed `TableStore`. NaN and infinity, which these databases do not support, are stored as null.

    Rows are loaded into a staging table, which is validated and then renamed to the target table. Until then, readers
    see the previous table, and a failed load leaves it unchanged.
    """

    spark: SparkSession
    connection: Connection
    settings: LoadSettings = field(default_factory=LoadSettings)

    def replace(self, table: str, rows: DataFrame) -> None:
        with self._staging_table(table, rows) as staging:
            if self.exists(table):
                old_table = _temp_table_name(table, "old")
                self._rename((table, old_table), (staging, table))
                self._statements.run(f"DROP TABLE {old_table}")
            else:
                self._rename((staging, table))

    def create(self, table: str, rows: DataFrame) -> None:
        # Fail fast before computing the rows. The rename still fails if the table is created concurrently.
        if self.exists(table):
            raise TableExistsError(table)
        with self._staging_table(table, rows) as staging:
            try:
                self._rename((staging, table))
            except Py4JJavaError:
                if self._statements.has_table(table):
                    raise TableExistsError(table) from None
                raise

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        return self._statements.has_table(validate_table_name(table))

    def read(self, table: str) -> DataFrame:
        """Read the table in parallel, using one connection per `rows_per_round_trip` rows, up to `max_connections`."""
        properties = {
            name: str(value)
            for name, value in self._options().items()
            if name != "numPartitions"
        }
        # Disable predicate pushdown for Derby, which stores strings as CLOBs and cannot compare them.
        properties["pushDownPredicate"] = str(self.connection.vendor != "derby")
        url = properties.pop("url")
        df = self.spark.read.jdbc(
            url, validate_table_name(table), properties=properties
        )
        round_trips = math.ceil(
            self.count(table)[0] / self.settings.rows_per_round_trip
        )
        filters = self._slices(df, min(round_trips, self.settings.max_connections))
        return (
            self.spark.read.jdbc(url, table, predicates=filters, properties=properties)
            if len(filters) > 1
            else df
        )

    def count(self, table: str, non_null_cols: Sequence[str] = ()) -> tuple[int, ...]:
        """Compute the row count and per-column non-null counts in the database, without fetching rows."""
        count_func = "COUNT_BIG" if self.connection.vendor == "sqlserver" else "COUNT"
        count_args = [
            "*",
            *(
                f"CASE WHEN {self._quoted(name)} IS NOT NULL THEN 1 END"
                for name in non_null_cols
            ),
        ]
        counts_sql = ", ".join(
            f"{count_func}({expr}) AS n{index}" for index, expr in enumerate(count_args)
        )
        return self._statements.numbers(
            f"SELECT {counts_sql} FROM {validate_table_name(table)}"
        )

    @contextmanager
    def _staging_table(self, table: str, rows: DataFrame) -> Iterator[str]:
        """Yield a staging table in the target's schema that holds every row exactly once. Drop it on failure.

        The rows are first materialized in the shared folder so that their computation uses the whole cluster rather
        than one task per connection. Each row also gets an ID, which is kept until the load is validated.
        """
        staging = _temp_table_name(validate_table_name(table), "new")
        sql_executor = self._statements
        float_cols = [
            name for name, dtype in rows.dtypes if dtype in ("float", "double")
        ]
        sanitized_df = rows.withColumns(
            {name: when(is_finite(column(name)), column(name)) for name in float_cols}
        )
        numbered_df = sanitized_df.select(
            "*", monotonically_increasing_id().alias(ROW_NUMBER)
        )
        with temporary_copy(numbered_df) as (source_df, expected):
            try:
                self._fill(staging, source_df, expected)
                # Dropping this column blocks inserts from zombie tasks that were marked lost but are still running.
                sql_executor.run(
                    f"ALTER TABLE {staging} DROP COLUMN {self._quoted(ROW_NUMBER)}"
                )
                if (actual := self.count(staging)[0]) != expected:
                    raise LoadMismatchError(
                        f"{table} would hold {actual} rows instead of {expected}"
                    )
                yield staging
            except BaseException:
                with suppress(Py4JJavaError, PySparkException):
                    sql_executor.run(f"DROP TABLE {staging}")
                raise

    def _fill(self, staging: str, df: DataFrame, expected: int) -> None:
        """Insert all rows, then delete and reload only the chunks left inconsistent by failed or retried tasks."""
        pending_df = df
        chunk = col(ROW_NUMBER) - col(ROW_NUMBER) % self.settings.rows_per_part
        for _ in range(self.settings.attempts):
            failure = None
            try:
                self._insert(staging, pending_df)
            except (Py4JJavaError, PySparkException) as error:
                if not self._statements.has_table(staging):
                    raise
                failure = error
            # A successful job inserts every row at least once, so a matching row count rules out duplicates.
            (actual,) = self.count(staging)
            bad_chunks = (
                self._wrong_parts(staging, df.groupBy(chunk).count())
                if failure or actual != expected
                else []
            )
            if not bad_chunks:
                return
            log.warning(
                "%s holds %d rows of %d; reloading %d of its parts",
                staging,
                actual,
                expected,
                len(bad_chunks),
            )
            id_lists = (
                ", ".join(map(str, batch))
                for batch in batched(bad_chunks, _PARTS_PER_STATEMENT)
            )
            self._statements.run(
                *(
                    f"DELETE FROM {staging} WHERE {self._part_sql()} IN ({ids})"
                    for ids in id_lists
                )
            )
            pending_df = df.filter(chunk.isin(bad_chunks))
        raise LoadMismatchError(
            f"{staging} still had {actual} rows instead of {expected}"
        ) from failure

    def _insert(self, staging: str, rows: DataFrame) -> None:
        rows.write.format("jdbc").options(**self._options(), dbtable=staging).save(
            mode="append"
        )

    def _wrong_parts(self, staging: str, sizes: DataFrame) -> list[int]:
        """Find chunks with missing or duplicate rows. Two partial attempts can add up to the expected row count."""
        subquery = f"SELECT {self._part_sql()} AS part_start, {self._quoted(ROW_NUMBER)} AS row_no FROM {staging}"
        counts_sql = "COUNT(*) AS n_rows, COUNT(DISTINCT row_no) AS n_distinct"
        query = f"SELECT part_start, {counts_sql} FROM ({subquery}) parts GROUP BY part_start"
        counts_df = (
            self.spark.read.format("jdbc")
            .options(**self.connection.options, query=query)
            .load()
        )
        joined_df = (
            counts_df.toDF("part", "rows", "distinct")
            .join(sizes.toDF("part", "size"), "part", "full")
            .fillna(0)
        )
        mismatched_df = joined_df.filter(
            (col("rows") != col("size")) | (col("distinct") != col("size"))
        )
        return sorted(int(row.part) for row in mismatched_df.collect())

    def _part_sql(self) -> str:
        row_number = self._quoted(ROW_NUMBER)
        return f"{row_number} - {{fn MOD({row_number}, {self.settings.rows_per_part})}}"

    def _rename(self, *name_pairs: tuple[str, str]) -> None:
        self._statements.run(*renames(self.connection.vendor, *name_pairs))

    def _slices(self, df: DataFrame, count: int) -> list[str]:
        """Build `count` partition predicates from integer values and string lengths. Each row matches exactly one."""
        terms = []
        for schema_field in df.schema:
            name = self._quoted(schema_field.name)
            if isinstance(schema_field.dataType, IntegralType):
                terms.append(f"COALESCE(ABS({{fn MOD({name}, {count})}}), 0)")
            elif isinstance(schema_field.dataType, StringType):
                terms.append(f"COALESCE({{fn LENGTH({name})}}, 0)")
        return (
            [
                f"{{fn MOD({' + '.join(terms)}, {count})}} = {index}"
                for index in range(count)
            ]
            if terms
            else []
        )

    def _quoted(self, name: str) -> str:
        return quoted(self.connection.vendor, name)

    @property
    def _statements(self) -> StatementExecutor:
        return StatementExecutor(self.spark, self._options())

    def _options(self) -> dict[str, object]:
        return {**self.connection.options, **self.settings.options}


def _temp_table_name(table: str, label: str) -> str:
    """Generate a unique table name in the same schema, within every database's identifier length limit."""
    schema, dot, name = table.rpartition(".")
    return f"{schema}{dot}{name[:_MAX_STEM_LENGTH]}_{label}_{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_database(
    spark: SparkSession, settings: LoadSettings = LoadSettings()
) -> Iterator[TableStore]:
    """Yield an empty in-memory database for a dry run, using Spark's bundled Derby, and drop it on exit.

    Embedded Derby runs in a single JVM that cluster executors cannot reach, so on a cluster this falls back
    to Parquet tables in the shared folder.
    """
    if not runs_in_one_process(spark):
        log.warning(
            "no database is configured; storing tables as Parquet in the shared folder"
        )
        yield create_scratch_store(spark)
        return
    url = f"jdbc:derby:memory:martkit_{uuid.uuid4().hex}"
    try:
        yield JdbcStore(spark, Connection(f"{url};create=true"), settings)
    finally:
        # Derby signals a successful drop by raising a connection error.
        with suppress(Py4JJavaError, PySparkException):
            spark.read.jdbc(f"{url};drop=true", "dropped")


@contextmanager
def open_database(
    spark: SparkSession,
    connection: Connection | None = None,
    settings: LoadSettings = LoadSettings(),
) -> Iterator[TableStore]:
    """Yield a store for `connection`, or a `scratch_database` if no connection is given."""
    if connection:
        yield JdbcStore(spark, connection, settings)
    else:
        with scratch_database(spark, settings) as store:
            yield store
