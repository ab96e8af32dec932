"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def fingerprint(self) -> str:
        """Return a hash of the paths, sizes and modification times of all files under this location."""
        files = self._fs.listFiles(self._path, True)
        digest = 0
        while files.hasNext():
            status = files.next()
            entry = f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
            digest ^= int(hashlib.sha256(entry.encode()).hexdigest(), 16)
        return f"{digest:064x}"

    def can_move_to(self, target: Location) -> bool:
        """Return whether a folder at this location can be atomically renamed to a path under ``target``."""
        return self._fs.getScheme() in ("file", "hdfs") and self._fs.getUri().equals(
            target._fs.getUri()
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path} was written by another job")

    def new_folder(self, prefix: str) -> UniqueFolder:
        return UniqueFolder(self, prefix)


class UniqueFolder(Location):
    """A uniquely named folder that the current run owns and can safely delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def move_to(self, target: UniqueFolder) -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def discard_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
