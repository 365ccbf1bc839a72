"""File operations missing from the DataFrame API, for any file system Spark supports."""

import uuid
from contextlib import closing
from functools import cache, cached_property
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import SparkSession


def location_of(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format used by ``Folder.qualified``."""
    return unquote(uri).replace(":///", ":/", 1)


@cache
def _java_class(jvm, name: str):
    """Look up a Java class. Cached because a lookup takes as many JVM calls as most file operations."""
    return getattr(jvm, name)


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location}/{name}")

    @cached_property
    def qualified(self) -> str:
        """The fully qualified path."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return the folder's Arrow file system and path for use in Python tasks."""
        file_system, path = self._resolve()
        uri = file_system.makeQualified(path).toUri().toASCIIString()
        return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        if not len(entries):
            return []
        # Fetch the array as a single string, "{folder/a,folder/b}", to avoid one JVM call per element.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(entries)
        return sorted(
            f",{listing[1:-1]}".split(f",{entries[0].getParent().toString()}/")[1:]
        )

    def last_number(self) -> int:
        """Find the highest sequentially numbered entry (1, 2, 3, ...) by exponential search, without a listing."""
        number, step = 0, 1
        while step:
            found = (self / str(number + step)).exists()
            number, step = (number + step, step * 2) if found else (number, step // 2)
        return number

    def parquet_files(self) -> dict[str, int]:
        """Map each Parquet file in the folder and its partitions to its size. The location may be a glob pattern."""
        file_system, pattern = (self / "{*.parquet,*=*/*.parquet}")._resolve()
        return {
            status.getPath().toString(): status.getLen()
            for status in file_system.globStatus(pattern)
        }

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def create_file(self, name: str, text: str = "") -> None:
        """Create a file in the folder, failing if it already exists."""
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the file at this location as text."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def _java(self, class_name: str):
        return _java_class(self.spark._jvm, class_name)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on application exit. Only temporary folders are ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.location}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)
