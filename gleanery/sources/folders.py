"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any file system the session can read.
"""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local or distributed file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify relative paths: unlike writers, the catalog resolves them against the warehouse.
        is_absolute = self._path.isAbsolute()
        self.path = (
            path if is_absolute else self._system.makeQualified(self._path).toString()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether a Spark write to this directory has committed."""
        return (self / "_SUCCESS").exists()

    def size(self) -> int:
        """Return the total size in bytes of this path, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob such as ``day={1,2}/*``."""
        statuses = self._system.globStatus((self / pattern)._path) or ()
        return [status.getPath().toString() for status in statuses]

    def numbers(self, partition_key: str) -> list[int]:
        """Return the integer values of the ``<partition_key>=n`` subdirectories, ascending."""
        parts = (name.partition("=") for name in self.names())
        return sorted(
            int(n) for key, _, n in parts if key == partition_key and n.isdecimal()
        )

    def next_version(self) -> "Folder":
        """Return the ``version=n`` subdirectory after the highest existing one, not yet created."""
        return self / f"version={max(self.numbers('version'), default=0) + 1}"

    def newest_version(self) -> "Folder | None":
        """Return the latest committed ``version=n`` subdirectory, if any."""
        versions = (
            self / f"version={version}" for version in reversed(self.numbers("version"))
        )
        return next(filter(Folder.is_complete, versions), None)

    def head(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of the file at this path."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._system.setTimes((self / name)._path, epoch_millis, -1)


class OwnedFolder(Folder):
    """A temporary directory created by this process. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
