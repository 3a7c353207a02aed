"""Atomic commits of numbered output directories."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tagflow.files import HadoopPath


class CommitLog:
    """A directory of numbered commits, each written to a hidden staging directory and then renamed.

    Readers skip names that start with an underscore, so they never see a partial write. Like
    Spark's own streaming checkpoints, this requires a file system with atomic renames. Commits
    are never overwritten, and an instance can delete only the commits that it wrote.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str):
        self._folder = HadoopPath(spark, location)
        self._location = location.rstrip("/")
        self._prefix = prefix
        self._releases: dict[int, Callable[[], None]] = {}

    def numbers(self) -> list[int]:
        matches = (
            re.fullmatch(rf"{self._prefix}(\d+)", name) for name in self._folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def location(self, commit_id: int) -> str:
        return f"{self._location}/{self._name(commit_id)}"

    def write(self, commit_id: int, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new staging path, then commit its output as ``commit_id``."""
        staging_name = f"_pending-{uuid.uuid4().hex}"
        self._releases[commit_id] = self._folder.commit(
            staging_name,
            self._name(commit_id),
            lambda: write_fn(f"{self._location}/{staging_name}"),
        )

    def release(self, commit_id: int) -> bool:
        """Delete a commit if this instance wrote it, and return whether it was deleted."""
        if delete_fn := self._releases.pop(commit_id, None):
            delete_fn()
        return delete_fn is not None

    def _name(self, commit_id: int) -> str:
        return f"{self._prefix}{commit_id:06d}"
