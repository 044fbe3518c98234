"""File operations for table storage on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so the text is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", text)


class HadoopFolder:
    """Hadoop FileSystem wrapper for a directory. Lists and adds files; only deletes ``draft`` directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute(self) -> str:
        """Return the fully qualified path."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def local_path(self) -> str | None:
        """Return the local OS path, or None if the directory is on a remote file system."""
        uri = self._hadoop_path(self.absolute()).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def numbered(self, pattern: str) -> list[tuple[int, ...]]:
        """Return the integers matched by the ``*`` wildcards as a sorted list with one tuple per path."""
        statuses = (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        path_regex = re.compile(re.escape(pattern).replace(r"\*", r"(-?\d+)") + "$")
        matches = (
            path_regex.search(status.getPath().toString()) for status in statuses
        )
        return sorted(tuple(map(int, match.groups())) for match in matches if match)

    def highest(self, pattern: str) -> int:
        """Return the largest integer matched by the last ``*`` wildcard, or 0 if no path matches."""
        return max((numbers[-1] for numbers in self.numbered(pattern)), default=0)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subdirectory, which is deleted on exit unless renamed."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._hadoop_path(self / name), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a subdirectory. Fails if the target exists, which detects concurrent writers."""
        new_path = self._hadoop_path(self / new_name)
        self._files.mkdirs(new_path.getParent())
        if self.has(new_name) or not self._files.rename(
            self._hadoop_path(self / name), new_path
        ):
            raise FileExistsError(self / new_name)

    def write_marker(self, name: str, content: str = "") -> None:
        """Create a marker file. Fails if the file exists, which detects concurrent writers."""
        with closing(
            self._files.create(self._hadoop_path(self / name), False)
        ) as stream:
            stream.write(content.encode())

    def read_marker(self, name: str) -> str:
        """Return the content of a file created by ``write_marker``."""
        with closing(self._files.open(self._hadoop_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()
