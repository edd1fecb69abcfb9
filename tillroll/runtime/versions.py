"""Versioned folders whose contents are replaced atomically."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillroll.runtime import storage

COMPLETE_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions, where readers see the latest committed one.

    A version is committed by writing its marker file last. No rename is needed, so commits are
    also atomic on object stores. Older versions are retained for active readers and for rollback.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or None if there is none."""
        return next(self._newest_first(), None)

    def complete(self) -> list[str]:
        """Return the folders of all committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def require_current(self) -> str:
        folder = self.current()
        if folder is None:
            raise FileNotFoundError(f"nothing has been stored in {self.path} yet")
        return folder

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block succeeds."""
        folder = self._folder(max(self._numbers(), default=0) + 1)
        yield folder
        storage.write_text(self.spark, f"{folder}/{COMPLETE_MARKER}", "")

    def _newest_first(self) -> Iterator[str]:
        for version in sorted(self._numbers(), reverse=True):
            if storage.exists(self.spark, f"{self._folder(version)}/{COMPLETE_MARKER}"):
                yield self._folder(version)

    def _numbers(self) -> list[int]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, storage.list_names(self.spark, self.path)
        )
        return [int(match[1]) for match in matches if match]

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"
