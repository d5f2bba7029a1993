"""Directory operations on any file system that Spark is configured to access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Self

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[*?\[\]{}\\]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop file system. Handles only paths and marker files; table I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path:
            raise ValueError("a location is required")
        self.spark = spark
        self.path = path.rstrip("/")
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._parse(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, relative_path: str):
        return self._parse(self.join(relative_path))

    def join(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}" if relative_path else self.path

    def location(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, relative_path: str = "") -> bool:
        return self._files.exists(self._at(relative_path))

    def require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")

    def pattern(self, relative_glob: str = "") -> str:
        """Build a glob pattern rooted at this directory, escaping the directory's own path."""
        return escape_glob(self.path) + (f"/{relative_glob}" if relative_glob else "")

    def matches(self, pattern: str) -> list[str]:
        """List the paths matching ``pattern``, relative to this directory."""
        statuses = self._files.globStatus(self._parse(self.pattern(pattern))) or ()
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def names(self, relative_path: str = "", pattern: str = "*") -> list[str]:
        """Return the matching names directly under ``relative_path``, or an empty list if it does not exist."""
        return [
            path.rpartition("/")[2]
            for path in self.matches(f"{relative_path}/{pattern}".lstrip("/"))
        ]

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._parse(self.pattern(pattern))))

    def notes(self, key: str) -> list[str]:
        """Return the values recorded in marker file names for ``key``."""
        return [
            name.removeprefix(f"_{key}.") for name in self.names(pattern=f"_{key}.*")
        ]

    def note(self, key: str, value: str) -> None:
        """Record a short metadata value in the name of an empty marker file, which readers ignore."""
        self.touch(f"_{key}.{value}")

    def read_text(self, relative_path: str) -> str:
        with closing(self._files.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, relative_path: str, text: str) -> None:
        with closing(self._files.create(self._at(relative_path), True)) as stream:
            stream.write(text.encode())

    def make(self, relative_path: str = "") -> None:
        self._files.mkdirs(self._at(relative_path))

    def touch(self, relative_path: str) -> None:
        self._files.createNewFile(self._at(relative_path))

    def move(self, source: str, target: str) -> None:
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {self.join(source)} to {self.join(target)}")


class WorkFolder(Folder):
    """A new, uniquely named working directory. This is the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.make()

    def remove(self, relative_path: str = "") -> None:
        self._files.delete(self._at(relative_path), True)

    @contextmanager
    def removed_on_failure(self) -> Iterator[Self]:
        try:
            yield self
        except Exception:
            self.remove()
            raise

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._at(""))
