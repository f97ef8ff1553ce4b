"""Helpers for directories and small control files on any file system that Spark is configured to access."""

import json
import uuid
from threading import Lock
from typing import Any

from pyspark.sql import SparkSession

# On some file systems, a rename overwrites the destination. This lock prevents that within one application.
_rename_lock = Lock()


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._path_class(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._locate(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory without overwriting the destination."""
        with _rename_lock:
            if not self.exists(new_name) and self._fs.rename(
                self._locate(name), self._locate(new_name)
            ):
                return
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        raise OSError(f"could not rename {self / name} to {self / new_name}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create_text(name, json.dumps(content, indent=1))

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, and therefore the only kind of ``Folder`` that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._locate(""), True)
        self._fs.cancelDeleteOnExit(self._locate(""))

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. The directory must already exist."""
        self._fs.deleteOnExit(self._locate(""))
