"""Versioned output folders with atomic commits. Previous versions are never deleted.

Each write goes to the next numbered sub-folder and commits by adding a small JSON marker. Readers
use the highest committed version, so a failed job leaves the previous version current and a rerun
does not affect active readers. Only one writer per folder is supported at a time.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from creditloom.sources import files


@dataclass(frozen=True)
class Version:
    """A committed version's path and the metadata from its commit marker."""

    path: str
    details: dict[str, Any]


class VersionedFolder:
    """A folder of numbered versions of one output."""

    def __init__(self, spark: SparkSession, folder: str, marker: str = "_version.json"):
        self.spark = spark
        self.folder = folder
        self._marker = marker
        self._last_written: int | None = None

    def next_path(self) -> str:
        """Return the next version's path, numbered after all existing ones, committed or not."""
        return self._path(max(self._candidates(), default=0) + 1)

    def finish(self, path: str, metadata: dict[str, Any]) -> None:
        """Commit the version at ``path``, making it the current one."""
        files.write_json(self.spark, f"{path}/{self._marker}", metadata)
        self._last_written = int(path.rpartition("/")[2])

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for version in sorted(self._candidates(), reverse=True):
            marker_path = f"{self._path(version)}/{self._marker}"
            if files.exists(self.spark, marker_path):
                return Version(
                    self._path(version), files.read_json(self.spark, marker_path)
                )
        return None

    def details(self, version_name: str) -> dict[str, Any]:
        """Read the commit metadata from the sub-folder ``version_name``."""
        return files.read_json(
            self.spark, f"{self.folder}/{version_name}/{self._marker}"
        )

    def _candidates(self) -> list[int]:
        """Return candidate numbers for the latest version.

        Uses this instance's last commit if no next version exists, so that a long-running stream
        avoids listing thousands of sub-folders.
        """
        last_written = self._last_written
        if last_written and not files.exists(self.spark, self._path(last_written + 1)):
            return [last_written]
        return [
            int(name)
            for name in files.list_names(self.spark, self.folder)
            if name.isdecimal()
        ]

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:06d}"
