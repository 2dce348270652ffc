"""Serving tables in the Spark catalog.

A plain external Parquet table is refreshed by publishing a new version: the data is written to a
new folder, then a single catalog statement updates the table location. The swap is atomic
regardless of file count or file system. Old files are left in place, so every reader, including
in-flight queries and other applications, sees either the old or the new version in full::

    claim_snapshot/                       initial table location
    claim_snapshot.versions/rows-<time>/  one version per refresh
"""

import re
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimpost.schemas import conform_to_schema
from claimpost.sources.files import Folder, NewFolder
from claimpost.sources.identifiers import validate_table_name
from claimpost.sources.parquet_table import RowCountCheck
from claimpost.sources.workspace import (
    make_unique_name,
    make_unique_path,
    write_and_count,
)

_VERSIONS_SUFFIX = ".versions"
_PREVIOUS_VERSION_FILE = "_previous.json"


class CatalogTable:
    """An existing catalog table that is written in place, as atomically as its format allows."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = validate_table_name(name)
        self.schema = self.read().schema

    def __str__(self) -> str:
        return self.name

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def count(self) -> int:
        return self.read().count()

    def replace(self, df: DataFrame) -> object:
        return self._padded(df).write.insertInto(self.name, overwrite=True)

    def append(self, df: DataFrame) -> None:
        self._padded(df).write.insertInto(self.name, overwrite=False)

    def truncate(self) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def _padded(self, df: DataFrame) -> DataFrame:
        missing_fields = self.schema.fields[len(df.columns) :]
        return df.select(
            "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
        )


class PublishedTable(CatalogTable):
    """An unpartitioned, unbucketed external Parquet table that is replaced atomically."""

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, schema: StructType, path: str
    ) -> Self:
        """Create an empty table at ``path``, which must not already exist."""
        name = validate_table_name(name)
        folder = NewFolder(spark, path)
        spark.catalog.createTable(name, folder.qualified_path, "parquet", schema)
        return cls(spark, name)

    @property
    def location(self) -> str:
        return _describe_table(self.spark, self.name)["Location"].rstrip("/")

    def replace(self, df: DataFrame, *, check: RowCountCheck | None = None) -> int:
        """Publish ``df`` as the new table version and return its row count.

        ``check`` is called with the row count before the swap and may raise to abort it.
        """
        return self._publish(df.toDF(*self.schema.names[: len(df.columns)]), check)

    def truncate(self) -> None:
        self._publish(self.read().limit(0))

    def roll_back(self) -> None:
        """Restore the version that the last refresh replaced."""
        previous = self._previous_location()
        if previous is None or not Folder(self.spark, previous).exists():
            raise FileNotFoundError(f"{self} has no earlier version")
        self._point_at(previous)

    def superseded_paths(self) -> list[str]:
        """Return paths of versions older than the previous one, for a retention job to delete."""
        versions = Folder(self.spark, _versions_path(self.location))
        previous = self._previous_location()
        if not (previous or "").startswith(f"{versions.path}/"):
            return []
        return [
            versions / name for name in versions.names() if versions / name < previous
        ]

    def _publish(self, df: DataFrame, check: RowCountCheck | None = None) -> int:
        current = self.location
        version = NewFolder(
            self.spark, f"{_versions_path(current)}/{make_unique_name('rows')}"
        )
        try:
            row_count = write_and_count(conform_to_schema(df, self.schema), version)
            if check:
                check(row_count)
            version.write_json(_PREVIOUS_VERSION_FILE, current)
        except Exception:
            version.remove()
            raise
        self._point_at(version.path)
        return row_count

    def _previous_location(self) -> str | None:
        current = Folder(self.spark, self.location)
        return (
            current.read_json(_PREVIOUS_VERSION_FILE)
            if current.contains(_PREVIOUS_VERSION_FILE)
            else None
        )

    def _point_at(self, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION :path", {"path": path})


def get_or_create_serving_table(
    spark: SparkSession, database: str, name: str, schema: StructType
) -> CatalogTable:
    """Return a serving table, creating it with ``schema`` if it does not exist.

    Tables that support atomic publishing are returned as a ``PublishedTable``.
    """
    full_name = validate_table_name(f"{database}.{name}")
    if not spark.catalog.tableExists(full_name):
        database_uri = spark.catalog.getDatabase(database).locationUri
        return PublishedTable.create(
            spark, full_name, schema, f"{database_uri}/{name.strip('`')}"
        )
    metadata = _describe_table(spark, full_name)
    is_flat = not metadata.keys() & {"# Partition Information", "Num Buckets"}
    is_external_parquet = (metadata["Type"], metadata.get("Provider")) == (
        "EXTERNAL",
        "parquet",
    )
    return (PublishedTable if is_flat and is_external_parquet else CatalogTable)(
        spark, full_name
    )


def create_unique_database(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named database in the shared folder and return its name."""
    name = re.sub(r"\W", "_", make_unique_name(purpose)).lower()
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :path",
        {"path": make_unique_path(spark, purpose)},
    )
    return name


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {row.col_name: row.data_type for row in rows}


def _versions_path(location: str) -> str:
    parent = location.rpartition("/")[0]
    return parent if parent.endswith(_VERSIONS_SUFFIX) else location + _VERSIONS_SUFFIX
