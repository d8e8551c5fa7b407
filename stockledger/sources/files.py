"""Small-file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class ClusterStorageFolder:
    """A folder on cluster storage. All file names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.folder).getFileSystem(hadoop_conf)

    def location(self, name: str) -> str:
        """Return the full path of ``name``, for use with Spark readers and writers."""
        return f"{self.folder}/{name}"

    def matching(self, pattern: str) -> list[str]:
        """List the relative paths matching a glob pattern, in ascending order."""
        return [self._name(status, pattern) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path matching a glob pattern, if any."""
        statuses = self._glob(pattern)
        return self._name(statuses[len(statuses) - 1], pattern) if statuses else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. If it already exists, return False and change nothing."""
        target_path = self._path(name)
        temp_path = self._new_path(target_path.getParent(), f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        return False

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named subfolder."""
        return OwnFolder(self, prefix)

    def _path(self, name: str):
        return self._new_path(self.location(name))

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    @staticmethod
    def _name(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])


class OwnFolder:
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    def __init__(self, parent: ClusterStorageFolder, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        self.location = parent.location(self.name)
        self._parent = parent

    def remove(self) -> None:
        self._parent._files.delete(self._parent._path(self.name), True)
