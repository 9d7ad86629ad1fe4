"""File system helpers for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from rillway.session import new_workspace_path


class Folder:
    """A directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._at("").getFileSystem(hadoop_conf)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, label: str) -> Iterator[Folder]:
        """Yield a temporary directory in the shared workspace and delete it on exit."""
        folder = cls(spark, new_workspace_path(spark, label))
        try:
            yield folder
        finally:
            folder._files.delete(folder._at(""), True)

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._at(""))

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` exists. Defaults to the directory itself."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists(subdir):
            return []
        # Fetch the listing from the JVM as one string, since a Py4J call per entry would be slow.
        statuses = self._files.listStatus(self._at(subdir))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def create(self, subdir: str = "") -> None:
        self._files.mkdirs(self._at(subdir))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small new file atomically."""
        temp_name = f"_{name}-{uuid.uuid4().hex}"
        with closing(self._files.create(self._at(temp_name))) as file:
            file.write(content)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry atomically. An existing destination is never overwritten."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"could not rename {name} to {self.path}/{new_name}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)

    def _at(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")
