"""File utilities that work on any file system Spark is configured for."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder accessible from every node of the cluster."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self.on_hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self.on_hadoop()
        return fs.isDirectory(path)

    def size(self) -> int:
        """Return the total size of the file or folder in bytes, or 0 if it does not exist."""
        fs, path = self.on_hadoop()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self.on_hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_json(self) -> Any:
        fs, path = self.on_hadoop()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a JSON file atomically. Fails if the file already exists."""
        fs, path = self.on_hadoop()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"another job has already written {self.path}")

    def new_child(self, prefix: str) -> Location:
        """Return a uniquely named child location, so that runs do not collide."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    def on_hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for this location."""
        sc = self.spark.sparkContext
        # Using the fully qualified class name takes one JVM call instead of one per package.
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class TemporaryFolder:
    """A new folder that is deleted by ``remove`` or when the Spark application exits."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent.new_child(prefix)
        self._system, self._path = self.location.on_hadoop()
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def keep(self) -> None:
        """Cancel deletion on application exit. ``remove`` can still delete the folder."""
        self._system.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


@dataclass(frozen=True)
class Journal:
    """A log of versioned JSON files for atomic updates. The latest entry is the current state."""

    folder: Location

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its entry, or ``(0, {})`` if the journal is empty."""
        # Versions are contiguous, so an exponential search finds the latest in a few probes.
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._entry(mid).exists():
                low = mid
            else:
                high = mid
        return low, self._entry(low).read_json() if low else {}

    def add(self, version: int, entry: dict) -> None:
        """Write the entry for ``version``. Fails if a concurrent job has already written it."""
        self._entry(version).create_json(entry)

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"
