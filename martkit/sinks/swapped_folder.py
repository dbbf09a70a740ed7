"""Replace folders by staging a complete new version and swapping it into place."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_REPLACED_PREFIX = "replaced-"


class SwappableFolder:
    """A folder whose new versions are staged in the hidden sibling `.<name>.versions`, then renamed into place.

    The previous version is archived there and never deleted: `roll_back` restores it, and `replaced_versions` lists
    the versions a retention job may remove. If a job is interrupted between the two renames, `current` falls back to
    the previous version. Requires a single writer and a file system with atomic folder renames.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._target = self._files.makeQualified(self._path(folder))
        self._versions = self._path(
            f"{self._target.getParent()}/.{self._target.getName()}.versions"
        )

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` to create and populate a staging folder, then swap that folder into place."""
        staging_path = self._path(self._versions, f"staged-{uuid.uuid4().hex}")
        try:
            write_fn(staging_path.toString())
            self._swap_in(staging_path, self._next_replaced())
        except BaseException:
            self._files.delete(staging_path, True)
            raise

    def current(self) -> str:
        """Return the folder's path, or its latest backup if a swap is in progress or was interrupted."""
        backups = [] if self._files.exists(self._target) else self.replaced_versions()
        return backups[-1] if backups else self._folder

    def replaced_versions(self) -> list[str]:
        """Return the paths of previous versions, oldest first."""
        statuses = (
            self._files.listStatus(self._versions)
            if self._files.exists(self._versions)
            else ()
        )
        paths = (status.getPath() for status in statuses)
        return sorted(
            path.toString()
            for path in paths
            if path.getName().startswith(_REPLACED_PREFIX)
        )

    def roll_back(self) -> None:
        """Restore the previous version. The rolled-back version is kept in the versions folder."""
        backups = self.replaced_versions()
        if not backups:
            raise FileNotFoundError(f"{self._folder} has no earlier version")
        self._swap_in(
            self._path(backups[-1]),
            self._path(self._versions, f"withdrawn-{uuid.uuid4().hex}"),
        )

    def _next_replaced(self) -> JavaObject:
        version_numbers = (
            int(path.rpartition(_REPLACED_PREFIX)[2])
            for path in self.replaced_versions()
        )
        return self._path(
            self._versions,
            f"{_REPLACED_PREFIX}{max(version_numbers, default=0) + 1:08}",
        )

    def _swap_in(self, version_path: JavaObject, backup_path: JavaObject) -> None:
        if self._files.exists(self._target):
            self._rename(self._target, backup_path)
        try:
            self._rename(version_path, self._target)
        except Exception:
            if self._files.exists(backup_path):
                self._rename(backup_path, self._target)
            raise

    def _rename(self, source: JavaObject, destination: JavaObject) -> None:
        # Renaming onto an existing folder would nest the source inside it.
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise OSError(f"could not rename {source} to {destination}")
