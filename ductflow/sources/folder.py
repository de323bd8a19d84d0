"""File system operations that Spark's readers and writers do not provide."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._io = getattr(spark._jvm, "org.apache.commons.io.IOUtils")

    def children(self, relative_path: str = ".") -> list[str]:
        """List a subfolder's non-hidden entries, sorted by name; empty if it does not exist."""
        folder = self._resolve(relative_path)
        if not self._files.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._resolve(relative_path))

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._resolve(relative_path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Atomically create a text file, failing if it already exists."""
        temp_path = _make_temp_path(relative_path)
        stream = self._files.create(self._resolve(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path, relative_path)

    def claim(self, relative_path: str, text: str) -> None:
        """Create an immutable marker file, or verify that the existing one matches ``text``."""
        if not self.exists(relative_path):
            self.publish_text(relative_path, text)
        elif (existing_text := self.read_text(relative_path)) != text:
            raise ValueError(
                f"{self.path} was started with {existing_text} and cannot take {text}"
            )

    def size(self, relative_path: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(self._resolve(relative_path)).getLength()

    def make_once(self, relative_path: str, write_fn: Callable[[str], None]) -> str:
        """Atomically create a subfolder with ``write_fn`` unless it exists, and return its path."""
        if not self.exists(relative_path):
            temp_path = _make_temp_path(relative_path)
            write_fn(f"{self.path}/{temp_path}")
            self.publish(temp_path, relative_path)
        return f"{self.path}/{relative_path}"

    def publish(self, temp_path: str, relative_path: str) -> None:
        """Rename a staged file or subfolder to its final path, failing if the target exists."""
        target = self._resolve(relative_path)
        if self._files.exists(target) or not self._files.rename(
            self._resolve(temp_path), target
        ):
            raise FileExistsError(f"another writer published {target.toString()} first")

    def _resolve(self, relative_path: str):
        return self._new_path(self._root, relative_path)


def _make_temp_path(relative_path: str) -> str:
    return posixpath.join(
        posixpath.dirname(relative_path), f"_draft-{uuid.uuid4().hex}"
    )
