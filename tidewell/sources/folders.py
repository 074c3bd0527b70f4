"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from itertools import count

from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob characters in a path. Spark's readers, unlike its writers, treat them as wildcards."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", str(path))


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped by ``literal_pattern``."""
        return literal_pattern(self.path)

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def hidden_paths(self) -> list[str]:
        """Recursively list files and folders whose names start with ``_`` or ``.``, which Spark's readers skip."""
        paths = (
            [self.absolute()]
            if self._files.isFile(self._root) and self._root.getName()[0] in "_."
            else []
        )
        for depth in count():
            depth_glob = self.pattern + "/*" * depth
            if not self._files.globStatus(self._hadoop_path(depth_glob)):
                return paths
            hidden_statuses = (
                self._files.globStatus(self._hadoop_path(f"{depth_glob}/[_.]*")) or []
            )
            paths += [status.getPath().toString() for status in hidden_statuses]

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists under this folder."""
        return self._files.exists(self._below(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and track it so this instance can ``discard`` it later."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self._own.add(name)
        return name

    def discard(self, name: str) -> bool:
        """Delete an entry named by this instance's ``new_name``. For any other name, do nothing and return False."""
        return name in self._own and self._files.delete(self._below(name), True)

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small text file atomically. Return True on success, or False if the name already exists."""
        temp_name = self.new_name("_draft")
        stream = self._files.create(self._below(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = not self.has(name) and self._files.rename(
            self._below(temp_name), self._below(name)
        )
        if not published:
            self.discard(temp_name)
            if not self.has(name):
                raise OSError(f"Cannot write {self.path}/{name}")
        self._own.remove(temp_name)
        return published

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._below(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _below(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
