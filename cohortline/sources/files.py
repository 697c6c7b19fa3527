"""File metadata operations using the Hadoop API, which supports local paths, HDFS and object stores."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Wrapper around the Hadoop file system for ``location``. Handles only metadata and single-line I/O."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if ``path`` is not a directory."""
        if not self.is_folder(path):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        ]

    def read_line(self, path: str) -> str:
        java_io = self._jvm.java.io
        with closing(
            java_io.BufferedReader(
                java_io.InputStreamReader(self._system.open(self._path(path)))
            )
        ) as reader:
            return reader.readLine()

    def create(self, path: str, line: str) -> None:
        """Atomically create a single-line file. Raises ``FileExistsError`` if it already exists.

        Object stores never expose a partial file either, but cannot prevent a race between concurrent writers.
        """
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(line.encode())
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
