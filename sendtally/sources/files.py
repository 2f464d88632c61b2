"""Read and write small metadata files on the Hadoop file system that stores the tables."""

import json
import threading
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# HDFS rejects a rename onto an existing file. The local file system does not, so a lock is needed.
_PUBLISH_LOCK = threading.Lock()


class Folder:
    """A directory of write-once JSON documents or Parquet datasets. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self._fs.exists(self._root):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._root))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._to_path(self._root, name))

    def read(self, name: str) -> Any:
        """Read and parse the named JSON document."""
        stream = self._fs.open(self._to_path(self._root, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._root)

    def publish(self, name: str, document: Any) -> None:
        """Write a JSON document atomically. Raise FileExistsError if it already exists."""
        staging_path = self._draft(name)
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        self._reveal(staging_path, name)

    def publish_rows(self, name: str, rows: DataFrame) -> None:
        """Write a Parquet dataset atomically, like ``publish``. Readers never see partial output."""
        staging_path = self._draft("rows")
        rows.write.parquet(staging_path.toString())
        self._reveal(staging_path, name)

    def _draft(self, name: str):
        return self._to_path(self._root, f".{name}.{uuid.uuid4().hex}")

    def _reveal(self, staging_path, name: str) -> None:
        target_path = self._to_path(self._root, name)
        with _PUBLISH_LOCK:
            if self._fs.exists(target_path) or not self._fs.rename(
                staging_path, target_path
            ):
                raise FileExistsError(
                    f"{self.path}/{name} was already written by another run"
                )
