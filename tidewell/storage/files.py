"""Hadoop file system operations that the DataFrame API does not provide.

PySpark has no public API for them, so this is the only module that calls the JVM directly.
"""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._system.getUri().getScheme() == "file"

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute URI, which libraries can resolve without the Hadoop configuration."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._sorted_entries()]

    def last_child(self) -> str | None:
        """Return the entry name that sorts last, without fetching the others from the JVM."""
        entries = self._sorted_entries()
        return entries[-1].getPath().getName() if entries else None

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._system.createNewFile(self._path)

    def create_atomically(self, text: str, draft: "Location") -> None:
        """Create a small file atomically by writing it to `draft` and renaming it to this path."""
        stream = self._system.create(draft._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._system.mkdirs(self._path.getParent())
        if self.exists() or not self._system.rename(draft._path, self._path):
            raise FileExistsError(self.path)

    def remove(self) -> None:
        """Delete this path recursively."""
        self._system.delete(self._path, True)

    def _sorted_entries(self):
        return self._system.globStatus(self._path_class(self._path, "*")) or []
