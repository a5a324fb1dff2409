"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system.

No data is ever deleted. Replaced data is archived in a hidden ``_superseded`` directory, and its
retention policy is left to the owner.
"""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

SUPERSEDED_DIR = "_superseded"

_STAGING_DIR = "_drafts"


def new_staging_name() -> str:
    """Return a unique relative path for staged output, hidden from readers of the directory."""
    return f"{_STAGING_DIR}/{uuid.uuid4().hex}"


def parse_partition_value(name: str) -> str:
    """Parse the value from a ``column=value/...`` partition path. Null is returned as an empty string."""
    return unquote(name.split("/")[0].partition("=")[2]).replace(
        "__HIVE_DEFAULT_PARTITION__", ""
    )


class Folder:
    """A directory on HDFS, an object store or a local disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._path_class(self._root, name)

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system's scheme if the path has none."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str = ".") -> bool:
        """Return whether the entry exists. Checks the directory itself by default."""
        return self._files.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._root)

    def visible(self, name: str = ".") -> list[str]:
        """List the entry names in ``name`` (this directory by default), excluding those Spark treats as hidden."""
        entries = self._files.listStatus(self._path(name)) if self.has(name) else []
        return [
            basename
            for entry in entries
            if not (basename := entry.getPath().getName()).startswith(("_", "."))
        ]

    def touch(self, name: str) -> None:
        """Create an empty file unless it exists."""
        self._files.createNewFile(self._path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target exists or the rename fails."""
        target = self._path(new_name)
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def supersede(self, name: str, staging_name: str) -> None:
        """Archive an existing entry in ``_superseded`` and move the staged output, if any, into its place."""
        if self.has(name):
            self.move(name, f"{SUPERSEDED_DIR}/{uuid.uuid4().hex}/{name}")
        if self.has(staging_name):
            self.move(staging_name, name)

    def discard_draft(self, staging_name: str) -> None:
        """Delete the empty directories left at this run's ``new_staging_name`` path after its contents have moved."""
        self._files.delete(self._path(staging_name), True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing it to a staging path and renaming it."""
        staging_name = new_staging_name()
        stream = self._files.create(self._path(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_name, name)
