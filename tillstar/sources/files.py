"""Small-file access through the Hadoop FileSystem API, so that paths resolve the same way as in Spark."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Join path segments; works for plain paths and for URIs."""
    return "/".join((str(folder).rstrip("/"), *segments))


class Files:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str, max_bytes: int = 2**31 - 1) -> str:
        """Read up to ``max_bytes`` from the start of a file as UTF-8 text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readNBytes(max_bytes)).decode(
                "utf-8-sig", errors="replace"
            )
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new file; fails if it exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename a file unless the target exists. Return whether the rename succeeded."""
        return not self.exists(target) and self._system.rename(
            self._path(source), self._path(target)
        )

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
        folder = join(parent, f"temporary-{uuid4().hex}")
        self._system.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)
