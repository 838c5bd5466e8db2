"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Unlike the default codec, zstd also compresses hexadecimal hashes and dictionary indices.
PARQUET_CODEC = "zstd"


class Folder:
    """A directory on shared storage. This class reads and writes only small files; Spark writes the rest."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)

    def _path(self, name: str):
        return self._hadoop_path(self._root, name) if name else self._root

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of this directory or an entry in it. A full URI is returned unchanged."""
        return self._path(name).toString()

    def names(self, pattern: str) -> list[str]:
        """List the file names matching a glob pattern such as ``data/part-*``, in alphabetical order."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._path(pattern))
        ]

    def count(self, pattern: str) -> int:
        """Count the entries :meth:`names` would return, without fetching them from the JVM."""
        return len(self._fs.globStatus(self._path(pattern)))

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        entries = self._fs.globStatus(self._path(pattern))
        return entries[-1].getPath().getName() if len(entries) else None

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._path(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Readers see either the old or the new content, even after a crash."""
        temp_path = self._pending(text)
        target_path = self._path(name)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(temp_path, target_path):
            # Fall back to FileContext on file systems such as HDFS, where a plain rename does not overwrite.
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(temp_path, target_path, options)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory. The destination must not exist."""
        target_path = self._path(new_name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(name), target_path
        ):
            raise OSError(f"cannot move {self.uri(name)} to {self.uri(new_name)}")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write bytes to a small file, overwriting any existing content."""
        stream = self._fs.create(self._path(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def claim(self, name: str, text: str) -> bool:
        """Atomically create a file with the given text if it does not exist. Return whether it was created."""
        temp_path = self._pending(text)
        target_path = self._path(name)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False

    def _pending(self, text: str):
        name = f".pending-{uuid4().hex}"
        self.write_bytes(name, text.encode())
        return self._path(name)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its URI, and delete it on exit."""
        temp_dir = self._path(f"work-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)
