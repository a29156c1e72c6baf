"""Hadoop file system helpers for operations that Spark's readers do not cover."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

# UUID-based folder names generated by the current process.
_OWN_NAMES: set[str] = set()


class _LazyFileNames(Sequence):
    """File names from a listing, fetched lazily from the JVM."""

    def __init__(self, statuses: Sequence) -> None:
        self._statuses = statuses

    def __len__(self) -> int:
        return len(self._statuses)

    def __getitem__(self, index: int) -> str:
        return self._statuses[index].getPath().getName()


class Folder:
    """A folder whose contents are accessed by relative path.

    Deletion is restricted to folders that the current process named with ``new_name`` and their
    contents.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def address(self, name: str) -> str:
        """Return the fully qualified URI of a file or folder, valid in any session."""
        return self._files.makeQualified(self._to_path(self / name)).toString()

    def names(self, pattern: str) -> Sequence[str]:
        """Return the sorted base names of all paths matching a glob pattern."""
        return _LazyFileNames(
            self._files.globStatus(self._to_path(self / pattern)) or []
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        statuses = self._files.globStatus(self._to_path(self / "*")) or []
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    @staticmethod
    def new_name(prefix: str) -> str:
        """Generate a unique folder name and register it as owned by the current process."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _OWN_NAMES.add(name)
        return name

    def remove_if_own(self, name: str) -> bool:
        """Recursively delete a folder if the current process owns it or one of its parents."""
        segments = name.split("/")
        if _OWN_NAMES.isdisjoint(segments) or ".." in segments:
            return False
        return self._files.delete(self._to_path(self / name), True)

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time, which streaming sources use to order files."""
        self._files.setTimes(self._to_path(self / name), mtime_ms, -1)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._to_path(self / name))) as stream:
            return stream.readAllBytes().decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = f"_drafts/{uuid.uuid4().hex}"
        with closing(
            self._files.create(self._to_path(self / temp_path), False)
        ) as stream:
            stream.write(text.encode())
        self.move(temp_path, name)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. Raise ``FileExistsError`` if ``target`` already exists."""
        destination = self._to_path(self / target)
        if self._files.exists(destination):
            raise FileExistsError(self / target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._to_path(self / source), destination):
            raise OSError(f"could not move {self / source} to {self / target}")
