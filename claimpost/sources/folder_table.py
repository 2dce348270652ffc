"""Tables that support small, atomic, idempotent updates.

These tables are sinks for streaming and incremental jobs. Each write stores plain Parquet in a
numbered version folder and becomes visible once that folder contains a commit marker::

    claims/_definition.json
    claims/0000000001.0000000001.initial/
    claims/0000000002.0000000002.batch-0/
    claims/0000000003.0000000001.merged/

A write's optional label is an idempotency key: each label is committed only once, so replaying a
batch is safe. A compacted (``merged``) version supersedes the preceding versions, starting at the
second number in its name. Superseded versions are left in place for in-flight readers. A table
supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from claimpost.operators.joins import lookup_join
from claimpost.schemas import BOOLEAN, conform_to_schema
from claimpost.sources.files import Folder, NewFolder
from claimpost.sources.workspace import write_and_count

_DELETED_COLUMN = "_deleted"
_DEFINITION_FILE = "_definition.json"
_COMMIT_MARKER = "_COMMITTED"
_MERGED, _UNLABELLED = "merged", "rows"


@dataclass(frozen=True)
class Write:
    """The output folder and row count of a committed write."""

    folder: NewFolder
    row_count: int


class _Version(NamedTuple):
    number: int
    since: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.since:010d}.{self.label}"


class FolderTable:
    """An existing versioned table. In a keyed table, each key's rows come from its latest write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        if not self.folder.contains(_DEFINITION_FILE):
            raise FileNotFoundError(f"there is no table at {path}")
        definition = self.folder.read_json(_DEFINITION_FILE)
        self.schema = StructType.fromJson(definition["schema"])
        self.key: list[str] = definition["key"]
        self._stored = StructType([*self.schema, StructField(_DELETED_COLUMN, BOOLEAN)])

    def __str__(self) -> str:
        return self.folder.path

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        key: Sequence[str] = (),
    ) -> Self:
        """Open a table, creating an empty one if needed. Raise if the folder holds other data."""
        folder = Folder(spark, path)
        if not folder.contains(_DEFINITION_FILE):
            if any(name[0] not in "._" for name in folder.names()):
                raise FileExistsError(
                    f"{path} holds data that is not a table of updates"
                )
            folder.write_json(
                _DEFINITION_FILE,
                {"schema": schema.toNullable().jsonValue(), "key": key},
            )
        return cls(spark, path)

    @classmethod
    def starting_with(
        cls, df: DataFrame, path: str, *, key: Sequence[str] = ()
    ) -> Self:
        """Open or create a table, seeding it with ``df`` if it has no committed writes."""
        table = cls.ensure(df.sparkSession, path, df.schema, key=key)
        if not table._current():
            table.append(df, "initial")
        return table

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return (
            self._rows(self._current())
            .where(F.isnull(_DELETED_COLUMN))
            .drop(_DELETED_COLUMN)
        )

    def rows_of(self, write: Write) -> DataFrame:
        """Read the rows stored by a single write."""
        return self.spark.read.schema(self.schema).parquet(write.folder.path)

    def count(self) -> int:
        """Return the row count.

        Tables without a key are append-only, so their count is summed from the commit markers.
        """
        if self.key:
            return self.read().count()
        return sum(
            self.folder.read_json(f"{v.name}/{_COMMIT_MARKER}") for v in self._current()
        )

    def last_unlabelled_write(self) -> int:
        """Return the version number of the latest unlabelled write (e.g. by a batch job), or 0."""
        return max(
            (v.number for v in self._versions() if v.label == _UNLABELLED), default=0
        )

    def append(self, df: DataFrame, label: str | None = None) -> Write | None:
        """Append ``df`` as a new version. Return ``None`` if ``label`` is already committed."""
        return self._write(conform_to_schema(df, self.schema), label)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        delete: DataFrame | None = None,
    ) -> Write | None:
        """Atomically delete all rows whose key is in ``df`` or ``delete``, then insert ``df``.

        Key matching is null-safe. Only the changes are written, regardless of table size.
        """
        if not self.key:
            raise ValueError(f"table {self} has no key")
        changes_df = conform_to_schema(df, self._stored)
        if delete is not None:
            tombstones_df = delete.select(*self.key, F.lit(True).alias(_DELETED_COLUMN))
            changes_df = changes_df.union(
                conform_to_schema(tombstones_df, self._stored)
            )
        return self._write(changes_df, label)

    def compact(self, max_writes: int = 0) -> None:
        """Compact the writes since the last compaction if there are more than ``max_writes``.

        Compacted versions are never rewritten, so each row is written at most twice.
        """
        uncompacted = list(
            takewhile(lambda v: v.label != _MERGED, reversed(self._current()))
        )[::-1]
        if len(uncompacted) > max_writes:
            self._store(self._rows(uncompacted), _MERGED, uncompacted[0].number)

    def superseded_paths(self) -> list[str]:
        """Return the version paths a retention job may delete once their readers have finished.

        The latest superseded version is retained because its label may still be replayed.
        """
        current = self._current()
        superseded = [
            v for v in self._versions() if v not in current and self._is_committed(v)
        ]
        return [self.folder / version.name for version in superseded[:-1]]

    def _write(self, df: DataFrame, label: str | None) -> Write | None:
        if any(v.label == label and self._is_committed(v) for v in self._versions()):
            return None
        return self._store(df, label or _UNLABELLED)

    def _store(self, df: DataFrame, label: str, since: int | None = None) -> Write:
        number = max((version.number for version in self._versions()), default=0) + 1
        folder = NewFolder(
            self.spark, self.folder / _Version(number, since or number, label).name
        )
        try:
            row_count = write_and_count(df, folder)
        except Exception:
            folder.remove()
            raise
        folder.write_json(_COMMIT_MARKER, row_count)
        return Write(folder, row_count)

    def _versions(self) -> list[_Version]:
        name_parts = [
            name.split(".", 2) for name in self.folder.names() if name[0].isdigit()
        ]
        return [
            _Version(int(number), int(since), label)
            for number, since, label in name_parts
        ]

    def _is_committed(self, version: _Version) -> bool:
        return self.folder.contains(f"{version.name}/{_COMMIT_MARKER}")

    def _current(self) -> list[_Version]:
        """Return the committed versions not superseded by a compaction, oldest first."""
        current = []
        for version in reversed(self._versions()):
            if (
                not current or version.number < current[0].since
            ) and self._is_committed(version):
                current.insert(0, version)
        return current

    def _rows(self, versions: Sequence[_Version]) -> DataFrame:
        """Merge ``versions`` on read, dropping superseded rows but retaining tombstones."""
        df = self._scan(versions)
        if not (self.key and versions[1:]):
            return df.drop("_number")
        latest_df = (
            self._scan(versions[1:])
            .groupBy(*self.key)
            .agg(F.max("_number").alias("_newest"))
        )
        return (
            lookup_join(df, latest_df, self.key, null_safe=True)
            .where(F.isnull("_newest") | (F.col("_newest") == F.col("_number")))
            .drop("_number", "_newest")
        )

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        """Read all rows stored in ``versions``, adding a version number column."""
        paths = [self.folder / version.name for version in versions]
        version_col = F.regexp_extract(
            "_metadata.file_path", r".*/([0-9]{10})\.[0-9]{10}\.", 1
        )
        reader = self.spark.read.schema(self._stored).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths).withColumn("_number", version_col.cast("long"))
