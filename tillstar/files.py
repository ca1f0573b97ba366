"""File and directory operations on any file system accessible to the Spark session."""

from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def resolve_uri_on_executor(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `SharedPath.uri` to a PyArrow file system and path, for executor code that cannot call the JVM."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


class SharedPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, HADOOP_PATH_CLASS)(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        # Fetch all paths as one string to avoid a JVM round trip per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{listing[1:-1]}".split(f",{self.uri()}/")[1:]

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: "SharedPath") -> None:
        """Rename this file or directory. Fails if `target` already exists."""
        if self._system.exists(target._path) or not self._system.rename(
            self._path, target._path
        ):
            raise OSError(f"could not rename {self.uri()} to {target.uri()}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
