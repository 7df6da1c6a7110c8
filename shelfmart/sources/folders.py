"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. Names are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in later jobs."""
        return self._files.makeQualified(self._resolve("")).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted matching paths, or an empty list if the directory doesn't exist."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def size(self) -> int:
        """Return the total bytes of all files under the directory, or 0 if it doesn't exist."""
        root = self._resolve("")
        return (
            self._files.getContentSummary(root).getLength()
            if self._files.exists(root)
            else 0
        )

    def make_folder(self, name: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._files.mkdirs(self._resolve(name))

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._resolve(name))

    def make_marker(self, name: str, text: str) -> None:
        """Atomically create a small marker file, raising `FileExistsError` if it exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as file:
            file.write(text.encode())
        if self.has(name) or not self._files.rename(temp_path, self._resolve(name)):
            raise FileExistsError(
                f"Another job has written {self.path}/{name} meanwhile."
            )

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time, raising `OSError` if the file system ignores it."""
        self._files.setTimes(self._resolve(name), mtime_ms, -1)
        if (
            self._files.getFileStatus(self._resolve(name)).getModificationTime()
            != mtime_ms
        ):
            raise OSError(
                f"The store of {self.path} doesn't let the times of files be set."
            )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._resolve(name))) as file:
            return file.readAllBytes().decode()

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self.make_folder(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._resolve(name), True)
