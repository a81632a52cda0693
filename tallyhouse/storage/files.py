"""File operations missing from Spark's DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Options for all file streams: process a backlog in bounded micro-batches, and never skip a file because of its age.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30), "maxFileAge": "36500d"}
# Folders created by this run. Only these may be deleted.
_OWNED_FOLDERS: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a DataFrame. The list stays in the JVM, which already holds it."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()

    @property
    def escaped_uri(self) -> str:
        """The percent-encoded URI, as it appears in the ``_metadata`` column of a scan."""
        return self._new_path(self.uri).toUri().toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def find(self, pattern: str) -> list[str]:
        """Recursively find the URIs of files whose name matches a glob. Only matches are fetched from the JVM."""
        uris, prefix = [], ""
        while self._matches(f"{prefix}*"):
            uris += [
                status.getPath().toString()
                for status in self._matches(prefix + pattern)
                if status.isFile()
            ]
            prefix += "*/"
        return uris

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def bytes_in(self, name: str) -> int:
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        temp_path = self._child(f"{name}.draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def _matches(self, pattern: str):
        return (
            self._system.globStatus(
                self._new_path(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )


class UniqueFolder(Folder):
    """A uniquely named folder under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")
        _OWNED_FOLDERS.add(self.uri)


class TemporaryFolder(UniqueFolder):
    """A temporary folder that is deleted when the application exits, unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "tallyhouse")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
        _OWNED_FOLDERS.discard(self.uri)


def remove_if_owned(spark: SparkSession, uri: str) -> bool:
    """Delete ``uri`` if it is a :class:`UniqueFolder` from this run or its direct subfolder; otherwise return False."""
    if _OWNED_FOLDERS.isdisjoint({uri, uri.rpartition("/")[0]}):
        return False
    folder = Folder(spark, uri)
    return folder._system.delete(folder._path, True)
