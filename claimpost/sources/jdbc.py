"""JDBC support for extracting source data and loading serving tables."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimpost.sources.databases import (
    DIALECTS,
    Dialect,
    Parameters,
    SqlDatabase,
    Statement,
    as_statement,
)
from claimpost.sources.identifiers import validate_table_name
from claimpost.sources.sql_text import (
    split_cte_and_subquery,
    stringify_parameters,
    substitute_parameters,
)


@dataclass(frozen=True)
class Database(SqlDatabase):
    """A JDBC database. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    Statements run at the ``isolation`` level so that snapshots never see partial updates.
    ``READ_COMMITTED`` is sufficient for databases with statement-level read consistency.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    isolation: str = "SERIALIZABLE"

    @property
    def dialect(self) -> Dialect:
        return DIALECTS.get(self.url.split(":")[1], Dialect())

    def spark_options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "numPartitions": str(self.max_connections),
            "queryTimeout": str(math.ceil(self.timeout_seconds)),
            "fetchsize": str(self.batch_rows),
            "batchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
            **self.options,
        }

    def query_options(self, sql: str, parameters: Parameters = None) -> dict[str, str]:
        """Return the Spark JDBC options for reading a query directly, without a snapshot.

        Spark's reader cannot bind parameters, so they are inlined as escaped string literals.
        """
        sql, _ = substitute_parameters(
            sql, stringify_parameters(parameters), self.literal
        )
        cte, subquery = split_cte_and_subquery(sql)
        return {**self.spark_options(), "prepareQuery": cte, "dbtable": subquery}

    def query(self, sql: str, parameters: Parameters = None) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.query_options(sql, parameters))
            .load()
        )

    def read_parts(self, table: str, predicates: Sequence[str]) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            table,
            predicates=list(predicates),
            properties=self.spark_options(),
        )

    def execute(self, *statements: Statement | str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                with self._prepared(
                    connection, as_statement(statement)
                ) as prepared_statement:
                    prepared_statement.executeUpdate()

    def numbers(self, sql: str) -> list[tuple[int, ...]]:
        with self._transaction() as connection, self._prepared(
            connection, Statement(sql)
        ) as query:
            result_set, rows = query.executeQuery(), []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(
                    tuple(result_set.getLong(index) for index in column_indexes)
                )
            return rows

    def literal(self, text: str | None) -> str:
        """Render ``text`` as an escaped SQL literal in the database's dialect."""
        if text is None:
            return "NULL"
        if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:", "jdbc:snowflake:")):
            text = text.replace("\\", "\\\\")
        prefix = "N" if self.url.startswith("jdbc:sqlserver:") else ""
        return prefix + "'" + text.replace("'", "''") + "'"

    def quoted(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        level = getattr(java.sql.Connection, f"TRANSACTION_{self.isolation}")
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setTransactionIsolation(level)
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    @contextmanager
    def _prepared(
        self, connection: JavaObject, statement: Statement
    ) -> Iterator[JavaObject]:
        with closing(connection.prepareStatement(statement.sql)) as prepared_statement:
            prepared_statement.setQueryTimeout(math.ceil(self.timeout_seconds))
            for index, value in enumerate(statement.values, 1):
                prepared_statement.setString(index, value)
            yield prepared_statement


class JdbcTable:
    """An existing database table. It is never dropped, preserving indexes, defaults and grants.

    Tasks write to a staging table, tagging each row with their partition and attempt IDs. A single
    transaction then copies one attempt per partition into the target table. Readers never see a
    partial load, a failed load changes nothing, and a task that commits twice adds no duplicates.
    """

    def __init__(self, database: Database, name: str):
        self.database = database
        self.name = validate_table_name(name)
        self.schema = self.read().schema

    def __str__(self) -> str:
        return self.name

    def read(self, partition_column: str | None = None) -> DataFrame:
        """Read the table. Spark pushes filters down and re-reads the table on each action.

        ``partition_column`` splits the read into ranges across connections; it should ideally be
        indexed and immutable. The outer ranges are unbounded, and the first includes nulls.
        """
        unpartitioned_df = self.database.query(f"SELECT * FROM {self.name}")
        if partition_column is None:
            return unpartitioned_df

        partition_field = {f.name.lower(): f for f in unpartitioned_df.schema}[
            partition_column.lower()
        ]
        column = self.database.quoted(partition_field.name)
        aggregates = (
            f"MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS filled"
        )
        low, high, non_null_count = self._first_row(aggregates)
        if low == high:
            return unpartitioned_df
        if isinstance(partition_field.dataType, StringType):
            predicates = _build_range_predicates(
                column, self._text_cuts(column, non_null_count)
            )
            return self.database.read_parts(self.name, predicates)
        bounds = {
            "partitionColumn": partition_field.name,
            "lowerBound": str(low),
            "upperBound": str(high),
        }
        reader = self.database.spark.read.format("jdbc").option("dbtable", self.name)
        return reader.options(**self.database.spark_options(), **bounds).load()

    def count(self) -> int:
        return self.database.numbers(f"SELECT COUNT(*) FROM {self.name}")[0][0]

    def replace(self, rows: DataFrame) -> None:
        # Unlike TRUNCATE, DELETE is transactional in every database.
        self._load(rows, f"DELETE FROM {self.name}")

    def append(self, rows: DataFrame) -> None:
        """Insert rows in batches. Missing columns use the table's defaults."""
        self._load(rows)

    def truncate(self) -> None:
        # Spark's own truncate option falls back to dropping the table in some dialects.
        self.database.execute(f"TRUNCATE TABLE {self.name}")

    def _load(self, rows: DataFrame, *pre_statements: str) -> None:
        column_names = self.schema.names[: len(rows.columns)]
        columns = ", ".join(map(self.database.quoted, column_names))
        task_columns = "CAST(0 AS DECIMAL(19)) AS load_part, CAST(0 AS DECIMAL(19)) AS load_attempt"
        staging_spec = f"{columns}, {task_columns}", f"SELECT * FROM {self.name}"
        with self.database.work_table("load", *staging_spec) as staging_table:
            self._stage(rows.toDF(*column_names), staging_table)
            insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
            inserts = [
                f"{insert_sql} WHERE load_attempt = {attempt}"
                for attempt in self._whole_attempts(staging_table)
            ]
            self.database.execute(*pre_statements, *inserts)

    def _stage(self, rows: DataFrame, staging_table: str) -> None:
        tagged_df = rows.coalesce(self.database.max_connections).withColumn(
            "_task", _running_task()
        )
        writer = tagged_df.select("*", "_task.*").drop("_task").write.format("jdbc")
        writer.options(**self.database.spark_options(), dbtable=staging_table).mode(
            "append"
        ).save()

    def _whole_attempts(self, staging_table: str) -> list[int]:
        """Return the attempt ID with the most rows per partition; any with fewer is incomplete."""
        attempts = self.database.numbers(
            f"SELECT load_part, COUNT(*), load_attempt FROM {staging_table}"
            " GROUP BY load_part, load_attempt"
        )
        return list(
            {partition: attempt for partition, _, attempt in sorted(attempts)}.values()
        )

    def _text_cuts(self, column: str, non_null_count: int) -> list[str]:
        """Return boundary literals that split a string column evenly, in its collation order."""
        base_clause = f"WHERE {column} IS NOT NULL ORDER BY {column}"
        num_partitions = self.database.max_connections
        offsets = [
            non_null_count * i // num_partitions for i in range(1, num_partitions)
        ]
        clauses = (
            f"{base_clause} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY"
            for offset in offsets
        )
        return [
            self.database.literal(self._first_row(column, clause)[0])
            for clause in clauses
        ]

    def _first_row(self, columns: str, clauses: str = "") -> Row:
        return self.database.query(
            f"SELECT {columns} FROM {self.name} {clauses}"
        ).first()


def _build_range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build predicates that partition all rows at ascending ``bounds``, with nulls in the first."""
    if not bounds:
        return ["1 = 1"]
    return [
        f"{column} IS NULL OR {column} < {bounds[0]}",
        *(f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)),
        f"{column} >= {bounds[-1]}",
    ]


def _running_task() -> Column:
    """Return a struct column of the partition ID and the application-unique task attempt ID."""

    @F.arrow_udf("load_part long, load_attempt long")
    def get_task_ids(rows: pa.Array) -> pa.Array:
        context = TaskContext.get()
        task_ids = {
            "load_part": context.partitionId(),
            "load_attempt": context.taskAttemptId(),
        }
        return pa.repeat(task_ids, len(rows))

    return get_task_ids.asNondeterministic()(F.lit(True))
