"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import copy
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PARALLEL_MOVES = 32


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> "Location":
        # Reuse the Path class and file system; resolving them again costs a dozen JVM calls.
        child_location = copy.copy(self)
        child_location._path = self._path_class(f"{self.uri}/{child}")
        child_location.uri = child_location._path.toString()
        return child_location

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one is nested under the other."""
        self_uri, other_uri = (
            f"{location.uri.rstrip('/')}/" for location in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted on application exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def free_temporary_folder(self) -> None:
        """Delete a directory created by `make_temporary_folder` early. No-op for other paths."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    @contextmanager
    def passing_folder(self) -> Iterator["Location"]:
        """Create a new temporary directory and delete it when the context exits."""
        self.make_temporary_folder()
        try:
            yield self
        finally:
            self.free_temporary_folder()

    def move_to(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def move_files(self, pattern: str, target: "Location") -> None:
        """Move matching files to `target`, preserving their relative paths.

        Moves run in parallel because object stores implement each move as a copy.
        """
        rel_paths = self.glob(pattern)
        parent_dirs = {rel_path.rpartition("/")[0] for rel_path in rel_paths}
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    lambda parent_dir: (target / parent_dir).make_folder(), parent_dirs
                )
            )
            list(
                pool.map(
                    lambda rel_path: (self / rel_path).move_to(target / rel_path),
                    rel_paths,
                )
            )

    def unused_sibling(self) -> "Location":
        """Return a unique hidden sibling path for staging files on the same file system."""
        parent_dir, name = self.uri.rsplit("/", 1)
        return Location(self._spark, f"{parent_dir}/_{name}-{uuid.uuid4().hex}")

    def touch(self) -> None:
        self._fs.create(self._path, True).close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        parent_dir, name = self.uri.rsplit("/", 1)
        temp_file = Location(self._spark, f"{parent_dir}/_draft-{name}")
        stream = self._fs.create(temp_file._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
