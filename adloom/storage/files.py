"""Hadoop file system operations that the DataFrame API doesn't provide."""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Matches the string form of a Hadoop FileStatus. Directories have no length field.
_FILE_STATUS_PATTERN = re.compile(
    r"path=(.*); isDirectory=\w+(?:; length=(\d+))?.*; modification_time=(\d+)"
)


def as_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper for the file system of `path`. It can list, create and rename, but never deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._to_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._to_sequence = getattr(jvm, "scala.Predef").genericWrapArray
        self._read = getattr(jvm, "org.apache.commons.io.IOUtils").toString
        self._system = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        # Fetching one joined string from the JVM is much faster than one status object per entry.
        paths = self._to_paths(self._system.listStatus(self._path(directory)))
        listing = self._to_sequence(paths).mkString("\n")
        return sorted(path.rsplit("/", 1)[-1] for path in listing.split("\n") if path)

    def stamps(self, path: str) -> dict[str, str]:
        """Map the full path of each data file at or under `path` to a `size@mtime` fingerprint."""
        statuses = self._system.listStatus(self._path(path))
        entries = _FILE_STATUS_PATTERN.findall(
            self._to_sequence(statuses).mkString("\n")
        )
        # Wrapper statuses, such as those from viewfs, omit their values from the string form.
        if any(entry_path == "null" for entry_path, _, _ in entries):
            entries = [
                (
                    s.getPath().toString(),
                    s.isFile() and str(s.getLen()),
                    s.getModificationTime(),
                )
                for s in statuses
            ]
        fingerprints = {}
        for entry_path, size, mtime in entries:
            if not entry_path.rsplit("/", 1)[-1].startswith(("_", ".")):
                fingerprints |= (
                    {entry_path: f"{size}@{mtime}"} if size else self.stamps(entry_path)
                )
        return fingerprints

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def rename(self, source: str, target: str) -> None:
        paths = self._path(source), self._path(target)
        try:
            renamed = not self.exists(target) and self._system.rename(*paths)
        except Py4JJavaError as error:
            raise OSError(f"cannot rename {source} to {target}") from error
        if not renamed:
            raise OSError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._read(stream, "UTF-8")
        finally:
            stream.close()

    def read_start(self, path: str, n_bytes: int) -> bytes:
        """Read the first `n_bytes` of a file, or the whole file if it is shorter."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
