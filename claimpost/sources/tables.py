"""Read input tables and open serving tables by location.

A location is a directory, a JDBC URL (``jdbc:...``) or a database in Spark's catalog
(``catalog:name``). In a directory, the input table ``claims`` is stored as ``claims.parquet``. Any
job that takes an input location also accepts a ``MappedSource``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Protocol, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimpost.schemas import INPUT_SCHEMAS, SchemaError, column_named, resolve_schema
from claimpost.sources.catalog import (
    CatalogTable,
    create_unique_database,
    get_or_create_serving_table,
)
from claimpost.sources.identifiers import validate_table_name
from claimpost.sources.jdbc import Database, JdbcTable
from claimpost.sources.parquet_table import ParquetTable

# Templates are written by hand, so exceeding this limit means the wrong table was supplied.
MAX_SETTINGS_ROWS = 5_000

_JDBC = "jdbc:"
_CATALOG = "catalog:"

# JDBC reads are partitioned by the first column. These overrides apply where that one is skewed.
_SPLIT_COLUMNS = {"coverages": "vin"}


@dataclass(frozen=True)
class TableMapping:
    """A table's name in the source claim system, plus any column names that differ there."""

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class MappedSource:
    """A location with a mapping from canonical table and column names to its source names."""

    location: str
    tables: Mapping[str, TableMapping]

    def __post_init__(self):
        for name, mapping in self.tables.items():
            if name not in INPUT_SCHEMAS:
                raise SchemaError(
                    f"the mapping names {name}, which is not an input table"
                )
            if unknown := set(mapping.columns) - set(INPUT_SCHEMAS[name].names):
                raise SchemaError(
                    f"{name} has no column(s) {', '.join(sorted(unknown))} to map"
                )

    @classmethod
    def from_file(cls, location: str, path: Path) -> Self:
        """Load JSON like ``{"claims": {"table": "Loss", "columns": {"claim_id": "LossID"}}}``."""
        tables = json.loads(path.read_text(encoding="utf-8"))
        return cls(
            location,
            {name: TableMapping(**mapping) for name, mapping in tables.items()},
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table with canonical column names. Mapped tables keep only declared columns."""
        if name not in self.tables:
            return read_raw_table(spark, self.location, name)
        mapping = self.tables[name]
        column_map = {
            column: mapping.columns.get(column, column)
            for column in INPUT_SCHEMAS[name].names
        }
        split_by = column_map[_SPLIT_COLUMNS.get(name, INPUT_SCHEMAS[name].names[0])]
        try:
            df = _read_source_table(spark, self.location, mapping.table, split_by)
        except (PySparkException, Py4JJavaError) as error:
            raise SchemaError(
                f"table {mapping.table}, mapped to {name}, cannot be read"
            ) from error
        available = {column.lower() for column in df.columns}
        if missing := [
            column for column in column_map.values() if column.lower() not in available
        ]:
            raise SchemaError(
                f"table {mapping.table} lacks the column(s) {', '.join(missing)}"
            )
        return df.select(
            *(
                column_named(source).alias(target)
                for target, source in column_map.items()
            )
        )


Location = str | MappedSource


class TargetTable(Protocol):
    """An existing target table. DataFrames written to it must have its leading columns in order."""

    schema: StructType

    def read(self) -> DataFrame: ...

    def count(self) -> int: ...

    def replace(self, df: DataFrame) -> object: ...

    def append(self, df: DataFrame) -> object: ...

    def truncate(self) -> None: ...


def is_database(location: str) -> bool:
    return location.startswith(_JDBC)


def is_folder(location: str) -> bool:
    return not location.startswith((_JDBC, _CATALOG))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read a table with the schema reported by its source. JDBC tables are read in parallel."""
    if isinstance(location, MappedSource):
        return location.read(spark, name)
    return _read_source_table(spark, str(location), name, _SPLIT_COLUMNS.get(name, ""))


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising an error if a column is missing."""
    raw_df = read_raw_table(spark, location, name)
    schema = resolve_schema(name, raw_df.schema)
    if not isinstance(location, MappedSource) and is_folder(str(location)):
        return spark.read.schema(schema).parquet(table_path(str(location), name))
    return raw_df.select(
        *(raw_df[f.name].cast(f.dataType).alias(f.name) for f in schema)
    )


def read_tables(
    spark: SparkSession, location: Location, *names: str
) -> list[DataFrame]:
    return [read_table(spark, location, name) for name in names]


def get_source_fingerprint(
    spark: SparkSession, location: Location, *names: str
) -> str | None:
    """Hash the tables' file metadata to detect changes without opening any files.

    Returns ``None`` unless the location is a plain directory. Call this before reading the tables.
    """
    if isinstance(location, MappedSource) or not is_folder(str(location)):
        return None
    paths = [table_path(str(location), name) for name in names]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def collect_settings_rows(df: DataFrame, name: str) -> list[Row]:
    """Collect a small configuration table, such as the templates, to the driver to build a plan."""
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"table {name} has more than {MAX_SETTINGS_ROWS} rows")
    return rows


def create_catalog_location(spark: SparkSession, prefix: str) -> str:
    """Create a catalog database in the shared directory as a job's default output location."""
    return _CATALOG + create_unique_database(spark, prefix)


def open_target(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType,
    *,
    in_place: bool = False,
) -> TargetTable:
    """Open a serving table, creating it with ``schema`` if needed unless it is a JDBC table.

    A catalog table written ``in_place`` must already exist and retains no previous version.
    """
    if is_folder(location):
        return ParquetTable.ensure(
            spark, f"{location}/{validate_table_name(name)}", schema
        )
    if is_database(location):
        return JdbcTable(Database(spark, location), name)
    if in_place:
        return _get_catalog_table(spark, location, name)
    return get_or_create_serving_table(
        spark, location.removeprefix(_CATALOG), name, schema
    )


def _read_source_table(
    spark: SparkSession, location: str, name: str, split_by: str
) -> DataFrame:
    if is_folder(location):
        return spark.read.parquet(table_path(location, name))
    if is_database(location):
        table = JdbcTable(Database(spark, location), name)
        columns = {column.lower(): column for column in table.schema.names}
        return table.read(columns.get(split_by.lower(), table.schema.names[0]))
    return _get_catalog_table(spark, location, name).read()


def _get_catalog_table(spark: SparkSession, location: str, name: str) -> CatalogTable:
    return CatalogTable(spark, f"{location.removeprefix(_CATALOG)}.{name}")
