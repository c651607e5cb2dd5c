"""Listings, marker files and renames on any file system Spark supports. Not used to read or write table data."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _matches(self, directory: str, pattern: str):
        fs, hadoop_path = self._locate(f"{escape_glob(directory)}/{pattern}")
        return fs.globStatus(hadoop_path) or []

    def qualified(self, path: str) -> str:
        """Return the path qualified with scheme and authority, so that equivalent paths compare equal."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory. The path must exist."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under `directory` that match `pattern`."""
        if not (matches := self._matches(directory, pattern)):
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        return sorted(
            self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def walk(self, directory: str, exclude: re.Pattern) -> Iterator[str]:
        """Lazily yield file paths relative to `directory`, recursively, skipping names that match `exclude`."""
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            if exclude.match(name := status.getPath().getName()):
                continue
            if status.isDirectory():
                yield from (
                    f"{name}/{subpath}"
                    for subpath in self.walk(f"{directory}/{name}", exclude)
                )
            else:
                yield name

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def ends_with(self, path: str, suffix: bytes) -> bool:
        """Return whether the file's content ends with `suffix`."""
        fs, hadoop_path = self._locate(path)
        if (size := fs.getFileStatus(hadoop_path).getLen()) < len(suffix):
            return False
        stream = fs.open(hadoop_path)
        try:
            stream.seek(size - len(suffix))
            return bytes(stream.readAllBytes()) == suffix
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file. See `create`."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically. Raises FileExistsError if it already exists."""
        directory, _, _ = path.rpartition("/")
        temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises FileExistsError rather than overwriting an existing target."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.exists(target_path.getParent()):
            fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named temporary directory under `parent` and delete it on exit.

        This is the only place where the library deletes files.
        """
        temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)
