"""Small-file access through the Hadoop FileSystem API, supporting any path that Spark can use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)


class Location:
    """A file or folder on a local disk, on HDFS or in an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds_files(self) -> bool:
        return self.exists() and self._fs.listStatusIterator(self._path).hasNext()

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> Iterator[str]:
        """Return the names of the files and folders directly inside this folder."""
        return (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def folder_names(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        statuses = self._fs.listStatus(self._path) if self.exists() else ()
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def full_name(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def hidden_files(self) -> Iterator[str]:
        """Yield the relative paths of non-empty files under this folder that Spark ignores.

        Spark ignores a file if its name, or a parent folder's name, starts with `_` or `.` or
        marks an incomplete copy. The listing is filtered in the JVM, one level at a time.
        """
        root = self.full_name()
        level_glob = re.sub(r"[][\\*?{}]", r"\\\g<0>", root)
        while self._matching(f"{level_glob}/*"):
            for status in self._matching(f"{level_glob}/{{[_.]*,*._COPYING_}}"):
                files = self._fs.listFiles(status.getPath(), True)
                while files.hasNext():
                    if (file := files.next()).getLen():
                        yield file.getPath().toString().removeprefix(f"{root}/")
            level_glob += "/*"

    def move_to(self, target: Location) -> None:
        """Move this file or folder to `target`, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_whole(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. It must not exist yet."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def new_folder(self) -> ManagedFolder:
        """Create an empty subfolder with a unique name."""
        return ManagedFolder(self)

    def _matching(self, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(pattern))
            or ()
        )


class ManagedFolder(Location):
    """A folder created by this process. The library can delete only these folders."""

    NAME = re.compile("[0-9a-f]{32}")

    def __init__(self, parent: Location) -> None:
        self.name = uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def relative_file_path(root: Location) -> Column:
    """Return each row's file path relative to `root`, or the file name if `root` is that file."""
    fs_prefix_pattern = "^[^/]*(?://[^/]*)?"
    depth = re.sub(fs_prefix_pattern, "", root.full_name()).count("/")
    # This runs for every row of a large file, where a regex would cost more than the scan.
    path = col("_metadata.file_path")
    slash_count = when(path.contains("://"), depth + 3).otherwise(depth + 1)
    prefix = call_function("substring_index", path, lit("/"), slash_count)
    suffix = substr(path, length(prefix) + 2)
    relative_path = when(prefix == path, substring_index(path, "/", -1)).otherwise(
        suffix
    )
    # Spark reports paths as URIs, where a plus sign is literal and must not decode to a space.
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))
