"""Lightweight metadata operations on any Hadoop-compatible file system. Not used for reading or writing datasets."""

import atexit
import shutil
import uuid

from pyspark.sql import SparkSession

# Persistent directories created by this run. Deletion is restricted to these directories and their contents.
_OWN_FOLDERS: set[str] = set()


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(path)
        self.uri: str = self._path.toString()

    def child(self, name: str) -> str:
        """Return the full URI of a child path."""
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._file_system.exists(self._new_path(self.child(name)))

    def names(self) -> list[str]:
        """List the names of the direct children, or return an empty list if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def make_own(self, name: str) -> None:
        """Create a subdirectory and register it as deletable by this run. No-op if it already exists."""
        if not self.has(name):
            self._file_system.mkdirs(self._new_path(self.child(name)))
            _OWN_FOLDERS.add(self.child(name))

    def remove_own(self, name: str) -> bool:
        """Delete a subdirectory created by :meth:`make_own`, or a path under one. Return False for any other path."""
        is_owned = (
            self.child(name.partition("/")[0]) in _OWN_FOLDERS and ".." not in name
        )
        return is_owned and (
            not self.has(name)
            or self._file_system.delete(self._new_path(self.child(name)), True)
        )

    def new_temporary_child(self, prefix: str) -> str:
        """Create a randomly named subdirectory that is deleted on application exit, and return its URI."""
        temp_dir = self._new_path(self.child(f"{prefix}-{uuid.uuid4().hex}"))
        self._file_system.mkdirs(temp_dir)
        if self.uri.startswith("file:"):
            # Hadoop deletes local files so slowly that deleteOnExit would delay shutdown and then time out.
            atexit.register(
                shutil.rmtree, temp_dir.toUri().getPath(), ignore_errors=True
            )
        else:
            self._file_system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._new_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = self._new_path(self.child(f"{name}.draft"))
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._new_path(self.child(name))):
            raise OSError(f"could not create {self.child(name)}")
