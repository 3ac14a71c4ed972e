"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark resolves it."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self, pattern: str) -> Sequence[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return _LazyListing(self._files.globStatus((self / pattern)._path) or [])

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write a small text file, overwriting an existing one only if `replace` is set."""
        stream = self._files.create(self._path, replace)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename the file to `target`, so that it appears there atomically."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, if the file system supports it."""
        self._files.setTimes(self._path, epoch_millis, -1)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._files.delete(self._path, True)


class _LazyListing(Sequence):
    """A directory listing that fetches names from the JVM on demand."""

    def __init__(self, statuses: Sequence) -> None:
        self._statuses = statuses

    def __len__(self) -> int:
        return len(self._statuses)

    def __getitem__(self, index: int) -> str:
        return self._statuses[index].getPath().getName()

    def __iter__(self) -> Iterator[str]:
        return map(self.__getitem__, range(len(self)))


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
