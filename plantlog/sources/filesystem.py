"""Basic metadata operations for any file system Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, without URL encoding."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        temp_path = SharedPath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.qualified())


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory owned by this run. No other kind of directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/plantlog-{label}-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
