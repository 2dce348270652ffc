"""Client-agnostic support for relational databases.

In a parallel read, each connection would re-run the query against data that may have changed.
Instead, the result is materialized once in a work table with a row number column. Connections then
read equal row number ranges, regardless of data skew, and the table is dropped. The driver only
issues statements; tasks fetch the rows directly.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimpost.sources.identifiers import validate_table_name
from claimpost.sources.sql_text import (
    MAX_PARAMETER_LENGTH,
    split_cte_and_subquery,
    stringify_parameters,
    substitute_parameters,
)

# Default statement timeout and number of rows per batch.
TIMEOUT_SECONDS = 180
BATCH_ROWS = 10_000

Parameters = Mapping[str, object] | None

_ROW_NUMBER_COLUMN = "snapshot_row"


class Statement(NamedTuple):
    """A SQL statement and its positional bind values."""

    sql: str
    values: Sequence[str | None] = ()


class RangePartitioning(NamedTuple):
    """Range partitioning for a result too large to compute within one statement timeout.

    ``column`` is an integer column that the query selects only for partitioning; it is dropped from
    the output and should be indexed for range scans. Each value in ``cuts`` is the inclusive lower
    bound of a range.
    """

    column: str
    cuts: Sequence[int]

    def conditions(self) -> list[str]:
        """Return non-overlapping predicates that cover all rows, including nulls."""
        column = validate_table_name(self.column)
        bounds = sorted(set(map(int, self.cuts))) or [0]
        ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{column} IS NULL",
            f"{column} < {bounds[0]}",
            *ranges,
            f"{column} >= {bounds[-1]}",
        ]


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax for creating and populating work tables."""

    text_type: str = "VARCHAR"
    row_number: str = "ROW_NUMBER() OVER ()"
    create: str = (
        "CREATE TABLE {table} AS {prelude} SELECT {columns} FROM {relation} WHERE 1 = 0"
    )
    fill: str = "INSERT INTO {table} {prelude} SELECT {columns} FROM {relation}"

    def as_text(self, value: str) -> str:
        """Cast a parameter to a text type that is wide enough even if lengths are in bytes."""
        return f"CAST({value} AS {self.text_type}({4 * MAX_PARAMETER_LENGTH}))"


# Dialects that differ from the default, keyed by JDBC subprotocol.
DIALECTS = {
    "derby": Dialect(
        create="CREATE TABLE {table} AS SELECT {columns} FROM {relation} WITH NO DATA"
    ),
    "mariadb": Dialect(text_type="CHAR"),
    "mysql": Dialect(text_type="CHAR"),
    "sqlserver": Dialect(
        text_type="NVARCHAR",
        row_number="ROW_NUMBER() OVER (ORDER BY (SELECT NULL))",
        create="{prelude} SELECT {columns} INTO {table} FROM {relation} WHERE 1 = 0",
        fill="{prelude} INSERT INTO {table} SELECT {columns} FROM {relation}",
    ),
}


@dataclass(frozen=True)
class SqlDatabase(ABC):
    """Base class for a SQL database with connection, timeout and batch size limits.

    Work tables are created in ``work_schema``, or in the account's default schema if unset. Set
    ``read_only`` if the account cannot create tables; queries then use a single connection.
    """

    spark: SparkSession
    _: KW_ONLY
    max_connections: int = 8
    timeout_seconds: float = TIMEOUT_SECONDS
    batch_rows: int = BATCH_ROWS
    work_schema: str | None = None
    read_only: bool = False

    @property
    @abstractmethod
    def dialect(self) -> Dialect: ...

    @abstractmethod
    def execute(self, *statements: Statement | str) -> None:
        """Execute DDL or DML statements in one transaction, binding ``?`` placeholders."""

    @abstractmethod
    def numbers(self, sql: str) -> list[tuple[int, ...]]:
        """Run a query with a small integer result, such as counts, and return its rows."""

    @abstractmethod
    def query(self, sql: str, parameters: Parameters = None) -> DataFrame:
        """Read a query result over a single connection. Each action re-runs the query."""

    @abstractmethod
    def read_parts(self, table: str, predicates: Sequence[str]) -> DataFrame:
        """Read a table in parallel, with one partition per predicate."""

    @contextmanager
    def snapshot(
        self,
        sql: str,
        parameters: Parameters = None,
        partitioning: RangePartitioning | None = None,
    ) -> Iterator[DataFrame]:
        """Yield a snapshot of a query result, taken on entry and valid until the context exits.

        The query may start with ``WITH``. Parameters (``:name`` or ``@name``) are bound as strings,
        and result columns keep their original types.

        With ``partitioning``, each range is evaluated by a separate statement. The statements share
        one transaction, so they see the same data under snapshot or serializable isolation.
        """
        if self.read_only:
            if partitioning:
                raise ValueError(
                    "slices need a work table, which a read-only account cannot make"
                )
            yield self.query(sql, parameters)
            return
        values = stringify_parameters(parameters)
        as_text = self.dialect.as_text
        schema_sql, _ = substitute_parameters(sql, values, lambda _: as_text("NULL"))
        prepared_sql, bind_values = substitute_parameters(
            sql, values, lambda _: as_text("?")
        )
        columns = f"{self.dialect.row_number} AS {_ROW_NUMBER_COLUMN}, result_rows.*"
        with self.work_table("snapshot", columns, schema_sql) as table:
            index_sql = f"CREATE INDEX {table.rpartition('.')[2]}_rows ON {table} ({_ROW_NUMBER_COLUMN})"
            if partitioning:
                self.execute(index_sql)
                offset = f"(SELECT COALESCE(MAX({_ROW_NUMBER_COLUMN}), 0) FROM {table})"
                insert_sql = _render_sql_template(
                    self.dialect.fill, table, f"{offset} + {columns}", prepared_sql
                )
                self.execute(
                    *(
                        Statement(f"{insert_sql} WHERE {c}", bind_values)
                        for c in partitioning.conditions()
                    )
                )
            else:
                self.execute(
                    Statement(
                        _render_sql_template(
                            self.dialect.fill, table, columns, prepared_sql
                        ),
                        bind_values,
                    )
                )
                self.execute(index_sql)
            [(row_count,)] = self.numbers(f"SELECT COUNT(*) FROM {table}")
            num_partitions = max(min(self.max_connections, row_count), 1)
            bounds = pairwise(
                row_count * i // num_partitions for i in range(num_partitions + 1)
            )
            predicates = [
                f"{_ROW_NUMBER_COLUMN} > {low} AND {_ROW_NUMBER_COLUMN} <= {high}"
                for low, high in bounds
            ]
            df = self.read_parts(table, predicates).drop(_ROW_NUMBER_COLUMN)
            yield df.drop(partitioning.column) if partitioning else df

    @contextmanager
    def work_table(self, purpose: str, columns: str, sql: str) -> Iterator[str]:
        """Create an empty work table, yield its name and drop it on exit.

        The schema is derived by selecting ``columns`` from the query ``sql``.
        """
        name = f"claimpost_{purpose}_{uuid.uuid4().hex}"
        table = validate_table_name(
            f"{self.work_schema}.{name}" if self.work_schema else name
        )
        self.execute(_render_sql_template(self.dialect.create, table, columns, sql))
        try:
            yield table
        finally:
            self.execute(f"DROP TABLE {table}")


def as_statement(statement: Statement | str) -> Statement:
    return Statement(statement) if isinstance(statement, str) else statement


def _render_sql_template(template: str, table: str, columns: str, sql: str) -> str:
    cte, subquery = split_cte_and_subquery(sql)
    return template.format(table=table, prelude=cte, columns=columns, relation=subquery)
