"""File utilities for any file system accessible to the Spark session."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk, accessed through Hadoop's client."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._root).isFile()

    def contains(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        entries = self._files.listStatus(self._root) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def move(self, names: Sequence[str], target: "Folder") -> None:
        """Move entries into another folder, merging subfolders of the same name."""
        existing_names = set(target.names())
        if names:
            target.create()
        for name in names:
            if name in existing_names:
                subfolder = Folder(self._spark, self / name)
                subfolder.move(subfolder.names(), Folder(self._spark, target / name))
            else:
                self._rename(self / name, target / name)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}"
        self.write_text(temp_name, json.dumps(value))
        self._rename(self / temp_name, self / name)

    def write_text(self, name: str, text: str = "") -> None:
        """Create a text file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._hadoop_path(source), self._hadoop_path(target)):
            raise OSError(f"{source} could not be moved to {target}")


class NewFolder(Folder):
    """A folder created by the current run. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._root)


class TaskFolder:
    """A shared folder accessed from executor-side Python code through PyArrow file systems."""

    def __init__(self, uri: str):
        self._files, self._root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        self._known_folders: set[str] = set()

    def open(self, name: str) -> NativeFile:
        """Open a file for random-access reading."""
        return self._files.open_input_file(posixpath.join(self._root, name))

    def put(self, name: str, content: bytes) -> None:
        with self.writing(name) as stream:
            stream.write(content)

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Yield a stream to a hidden temporary file, renamed on success for an atomic write."""
        path = posixpath.join(self._root, name)
        folder = posixpath.dirname(path)
        if folder not in self._known_folders:
            self._files.create_dir(folder)
            self._known_folders.add(folder)
        temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}")
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._files.move(temp_path, path)
