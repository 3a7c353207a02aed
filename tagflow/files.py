"""File system operations used by the jobs, for any file system Spark can access."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of the direct children, or return an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def make(self, name: str) -> None:
        """Create a subdirectory, failing if it already exists."""
        if self.has(name) or not self._system.mkdirs(self._child(name)):
            raise OSError(f"cannot create {name} in {self._path}")

    def make_temporary(self, name: str) -> Callable[[], None]:
        """Create a subdirectory that is deleted on application exit. Return a callback to delete it early."""
        self.make(name)
        temp_dir = self._child(name)
        self._system.deleteOnExit(temp_dir)

        def cleanup() -> None:
            self._system.delete(temp_dir, True)
            self._system.cancelDeleteOnExit(temp_dir)

        return cleanup

    def commit(
        self, staging_name: str, name: str, write_fn: Callable[[], None]
    ) -> Callable[[], None]:
        """Call ``write_fn`` to create the staging directory, then rename it. Return a rollback callback."""
        if self.has(staging_name):
            raise FileExistsError(f"{staging_name} already exists in {self._path}")
        try:
            write_fn()
            self.rename(staging_name, name)
        finally:
            self._system.delete(self._child(staging_name), True)
        return lambda: self._system.delete(self._child(name), True)

    def rename(self, old: str, new: str) -> None:
        """Rename an entry, failing if the target already exists."""
        if self.has(new) or not self._system.rename(self._child(old), self._child(new)):
            raise OSError(
                f"cannot commit {new} in {self._path}; is another job writing there?"
            )

    def _child(self, name: str):
        return self._to_path(self._path, name)
