"""Plain Parquet tables that any tool can read directly from their directory.

Spark's overwrite mode deletes the old data before the new data is written. Here, new rows are
staged under ``_writes``, which readers ignore, and are moved into place only once they are complete
and validated. An interrupted commit is completed the next time the table is opened.

Replaced files are never deleted, because this run did not create them. They are archived in
``_replaced`` next to the table, where a retention policy can expire them. A table supports only one
writer at a time.
"""

from collections.abc import Callable, Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimpost.schemas import conform_to_schema
from claimpost.sources.files import Folder, NewFolder
from claimpost.sources.workspace import make_unique_name, write_and_count

RowCountCheck = Callable[[int], None]

_SCHEMA = "_schema.json"
# Commit markers: the data is fully staged, no old files remain to archive, the data is published.
_READY = "_READY"
_CLEARED = "_CLEARED"
_DONE = "_DONE"


class ParquetTable:
    """An existing Parquet table whose schema and partitioning are read from its files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no table at {path}")
        if self.folder.is_file():
            raise NotADirectoryError(
                f"{path} is a file, but a table to load must be a folder"
            )
        for last_write in self._writes()[-1:]:
            if last_write.contains(_READY) and not last_write.contains(_DONE):
                self._publish(last_write)
        self.schema, self.partition_by = self._definition()

    def __str__(self) -> str:
        return self.folder.path

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Open a table, creating an empty one if needed. An existing definition is preserved."""
        folder = Folder(spark, path)
        if not (
            folder.contains(_SCHEMA)
            or folder.contains("_writes")
            or _list_data_entries(folder)
        ):
            definition = {
                "schema": schema.toNullable().jsonValue(),
                "partition_by": partition_by,
            }
            folder.write_json(_SCHEMA, definition)
        return cls(spark, path)

    @classmethod
    def starting_with(cls, df: DataFrame, path: str) -> Self:
        """Open a table, seeding it with ``df`` if it has no data files yet."""
        table = cls.ensure(df.sparkSession, path, df.schema)
        if not _list_data_entries(table.folder):
            table.replace(df)
        return table

    def read(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.folder.path)
        return conform_to_schema(df, self.schema) if self.partition_by else df

    def count(self) -> int:
        return self.read().count()

    def replace(self, df: DataFrame, *, check: RowCountCheck | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        ``check`` receives the row count before the commit and may raise to abort the write.
        """
        return self._write(df, [_READY], check)

    def append(self, df: DataFrame, *, receipt: DataFrame | None = None) -> int:
        """Append ``df`` and return its row count. Any ``receipt`` is part of the same commit."""
        return self._write(df, [_CLEARED, _READY], receipt=receipt)

    def truncate(self) -> None:
        self._write(self.read().limit(0), [_READY])

    def receipts(self, schema: StructType) -> DataFrame:
        """Return the receipts of all committed appends."""
        writes_with_receipt = [
            write for write in self._writes() if write.contains("receipt")
        ]
        paths = [
            write / "receipt" for write in writes_with_receipt if write.contains(_DONE)
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        markers: Sequence[str],
        check: RowCountCheck | None = None,
        receipt: DataFrame | None = None,
    ) -> int:
        df = conform_to_schema(df, self.schema)
        write_id = (
            max(
                map(int, Folder(self.spark, self.folder / "_writes").names()), default=0
            )
            + 1
        )
        write_dir = NewFolder(self.spark, self.folder / f"_writes/{write_id:010d}")
        try:
            staging_dir = NewFolder(self.spark, write_dir / "rows")
            row_count = write_and_count(df, staging_dir, self.partition_by)
            if check:
                check(row_count)
            if receipt is not None:
                receipt.write.parquet(write_dir / "receipt")
        except Exception:
            write_dir.remove()
            raise
        for marker in markers:
            write_dir.write_text(marker)
        self._publish(write_dir)
        return row_count

    def _publish(self, write_dir: Folder) -> None:
        if not write_dir.contains(_CLEARED):
            parent, _, name = self.folder.path.rpartition("/")
            archive_dir = Folder(
                self.spark, f"{parent or '.'}/_replaced/{make_unique_name(name)}"
            )
            self.folder.move(_list_data_entries(self.folder), archive_dir)
            write_dir.write_text(_CLEARED)
        staging_dir = Folder(self.spark, write_dir / "rows")
        staging_dir.move(_list_data_entries(staging_dir), self.folder)
        write_dir.write_text(_DONE)

    def _writes(self) -> list[Folder]:
        writes_root = Folder(self.spark, self.folder / "_writes")
        return [Folder(self.spark, writes_root / name) for name in writes_root.names()]

    def _definition(self) -> tuple[StructType, list[str]]:
        if self.folder.contains(_SCHEMA):
            definition = self.folder.read_json(_SCHEMA)
            return StructType.fromJson(definition["schema"]), definition["partition_by"]
        partition_columns, folder = [], self.folder
        while partitions := [
            name for name in _list_data_entries(folder) if "=" in name
        ]:
            partition_columns.append(unquote(partitions[0].partition("=")[0]))
            folder = Folder(self.spark, folder / partitions[0])
        return self.spark.read.parquet(self.folder.path).schema, partition_columns


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the data read back from it."""
    table = ParquetTable.ensure(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()


def _list_data_entries(folder: Folder) -> list[str]:
    """List the files and partition directories that Parquet readers treat as data."""
    return [name for name in folder.names() if "=" in name or name[0] not in "._"]
