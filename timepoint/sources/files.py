"""File utilities built on the Hadoop FileSystem API, so that any path can be on HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from timepoint.errors import OutputConflictError


class StoragePath:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._name = str(path)
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self._name
        )
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._name

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._name.rstrip('/')}/{child}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def stamp(self) -> tuple[int, int]:
        """Return the file's modification time and size, for change detection."""
        status = self._fs.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise OutputConflictError(
                f"{self} was written by another job in the meantime"
            )

    def remove(self) -> None:
        """Delete this directory recursively. Intended only for temporary directories created by the current job."""
        self._fs.delete(self._path, True)
