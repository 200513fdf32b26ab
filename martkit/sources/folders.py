"""File system operations that DataFrame readers and writers do not provide.

Only folders created by this process can be deleted. Data written by earlier runs or other
applications is left to its owner's retention policy.
"""

from uuid import uuid4

from pyspark.sql import SparkSession

_created_folders: set[str] = set()


class Folder:
    """A folder on any Hadoop-compatible file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri}")

    def create_new(self) -> None:
        """Create the folder and register it as owned by this process. Fails if it exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()
        _created_folders.add(self.uri)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def last(self, pattern: str) -> str | None:
        """Return the alphabetically last name in the folder that matches a glob pattern."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """Return the names in the folder that match a glob pattern, in alphabetical order."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(match.getPath().getName() for match in matches)

    def rename(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist. Ownership tracking carries over."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")
        if not _created_folders.isdisjoint([self.uri, self.uri.rpartition("/")[0]]):
            _created_folders.discard(self.uri)
            _created_folders.add(target.uri)

    def remove_if_own(self) -> bool:
        """Delete the folder if this process created it, and return whether it was deleted."""
        if self.uri not in _created_folders:
            return False
        self._files.delete(self._path, True)
        _created_folders.discard(self.uri)
        return True


class UniqueFolder(Folder):
    """A uniquely named folder, created under ``parent`` on initialization."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}{uuid4().hex}")
        self.create_new()


class TemporaryFolder(UniqueFolder):
    """A new folder that is deleted by ``remove`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "scratch_")
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        if self.remove_if_own():
            self._files.cancelDeleteOnExit(self._path)
