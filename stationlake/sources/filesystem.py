"""Helpers for small metadata files on the cluster's configured Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or URI that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._handle)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically by renaming a temporary file. Return False if the path already exists."""
        if self.exists():
            return False
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._system.rename(
            temp_file._handle, self._handle
        )

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._handle)

    def folder_until_exit(self) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_subfolder()
        self._system.deleteOnExit(temp_dir._handle)
        return temp_dir

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self._new_subfolder()
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._handle, True)

    def _new_subfolder(self) -> "Location":
        subdir = self / f"stationlake-{uuid.uuid4().hex}"
        subdir.make_folder()
        return subdir


def discard_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint directory that this application created for an RDD. The RDD must not be read again."""
    if path := rdd.getCheckpointFile():
        checkpoint_dir = Location(spark, path)
        checkpoint_dir._system.delete(checkpoint_dir._handle, True)
