"""Utilities for the file system Spark is configured to use (HDFS, an object store, local disk).

This module does not process row data. It lists and renames directories and reads and writes small files.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._conf)
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def new_folder(self, parent: str, prefix: str) -> str:
        """Reserve a unique path under `parent` for the caller to write to."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode("utf-8"))

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        self.move(self._draft(path, content), path)
        self._made.add(path)

    def replace_text(self, path: str, text: str) -> None:
        """Overwrite a file by writing a temporary file and renaming it into place. Fails if `path` is a directory."""
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(
            self._path(self._draft(path, text.encode("utf-8"))),
            self._path(path),
            options,
        )

    def discard(self, path: str) -> None:
        """Delete a path created by this instance's `new_folder` or `create_text`."""
        self._release(path)
        self._fs.delete(self._path(path), True)

    def discard_on_exit(self, directory: str) -> None:
        """Create a directory reserved by `new_folder` and mark it for deletion when the application exits."""
        self._release(directory)
        self._fs.mkdirs(self._path(directory))
        self._fs.deleteOnExit(self._path(directory))

    def _release(self, path: str) -> None:
        if path not in self._made:
            raise PermissionError(
                f"refusing to remove {path}: it was not made by this run"
            )
        self._made.remove(path)

    def _draft(self, path: str, content: bytes) -> str:
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path
