"""File metadata operations via the Hadoop FileSystem API, which works on any file system Spark can read."""

from functools import partial

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")


class FileSystemClient:
    """Hadoop FileSystem wrapper for listing, sizing and renaming files. It never reads or deletes them."""

    def __init__(self, spark: SparkSession):
        self._java_class = partial(getattr, spark._jvm)
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def absolute(self, location: str) -> str:
        """Return ``location`` as a fully qualified URI."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at ``location``."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def all_names(self, directory: str) -> list[str]:
        """List the sorted names in ``directory`` (empty if missing), fetched in bulk to avoid a JVM call per entry."""
        fs, path = self._resolve(directory)
        if not fs.exists(path):
            return []
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        joined_paths = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            child.rpartition("/")[2] for child in joined_paths.split("\0") if child
        )

    def names(self, directory: str) -> list[str]:
        """List the sorted names in ``directory`` (empty if missing), excluding those Spark treats as hidden."""
        return [
            name
            for name in self.all_names(directory)
            if not name.startswith(HIDDEN_PREFIXES)
        ]

    def size(self, location: str) -> int:
        """Return the total size in bytes of all files at or below ``location``, or 0 if it is missing."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def touch(self, location: str) -> None:
        """Create an empty file if it does not already exist."""
        fs, path = self._resolve(location)
        fs.createNewFile(path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        fs, path = self._resolve(target)
        if fs.exists(path):
            raise FileExistsError(target)
        fs.mkdirs(path.getParent())
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not move {source} to {target}")
