"""File system operations that Spark's readers and writers do not provide."""

import gzip
import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Hadoop URI schemes for object stores, where a directory rename is a non-atomic per-file copy.
_OBJECT_STORE_SCHEMES = frozenset(
    "cos cosn gs obs oss s3 s3a s3n swift wasb wasbs".split()
)
_MAX_PARALLEL_CALLS = 16


def parallel_for_each[T](func: Callable[[T], object], items: Iterable[T]) -> None:
    """Call ``func`` on each item in a thread pool. Intended for small storage or catalog calls."""
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        list(pool.map(func, items))


def require_atomic_renames(location: str) -> None:
    """Reject object stores, where concurrent :meth:`Folder.claim` calls could both succeed."""
    scheme, separator, _ = location.partition("://")
    if separator and scheme.lower() in _OBJECT_STORE_SCHEMES:
        raise ValueError(
            f"{location} cannot hold a table: {scheme} renames folders in many steps"
        )


class Folder:
    """A directory on any Hadoop file system. Methods take paths relative to it.

    Text files with a ``.gz`` suffix are gzip-compressed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._hadoop.Path
        path = self._new_path(location)
        self._fs = path.getFileSystem(self._conf)
        self.location = self._fs.makeQualified(path).toString()
        self.is_local = self.location.startswith("file:")
        if self.is_local:
            # Skip checksums: a file and its checksum sidecar cannot be replaced atomically.
            uri = self._fs.getUri()
            self._fs = self._hadoop.RawLocalFileSystem()
            self._fs.initialize(uri, self._conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(name))

    def make(self, name: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._fs.open(self._path(name))) as stream:
            content = bytes(stream.readAllBytes())
        return (gzip.decompress(content) if name.endswith(".gz") else content).decode()

    def create(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self._write(name, _encode_text(text, name))

    def put(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small text file, so readers never see a partial one."""
        with self.draft() as staging_path:
            self._write(staging_path, _encode_text(text, name))
            self.publish_file(staging_path, name)

    def decided_once(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return the value stored in ``<name>.json``, computing and persisting it on first use."""
        filename = f"{name}.json"
        if not self.exists(filename):
            self.put(filename, json.dumps(compute_value()))
        return json.loads(self.read(filename))

    def stamp(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._path(name), epoch_millis, -1)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique staging path that is hidden from Spark's readers.

        Anything left at that path is deleted on exit.
        """
        name = f"_draft-{uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._path(name), True)

    def publish_file(self, staging_path: str, name: str) -> None:
        """Atomically rename a staged file to ``name``, replacing any existing file."""
        source = self._path(staging_path)
        target = self._path(name)
        self._fs.mkdirs(target.getParent())
        if self.is_local and self._fs.rename(source, target):
            return
        # Other file systems only overwrite on rename through the FileContext API.
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._conf
        )
        file_context.rename(source, target, options)

    def claim(self, staging_path: str, name: str) -> bool:
        """Rename a staged directory to ``name`` unless it exists. Return True on success.

        Exactly one of several concurrent writers succeeds. In a race, Hadoop moves the losing
        writer's staging directory *into* the target directory, where it stays hidden.
        """
        if self.exists(name):
            return False
        if not self._fs.rename(self._path(staging_path), self._path(name)):
            if self.exists(name):
                return False
            raise OSError(f"cannot rename {self / staging_path} to {self / name}")
        return not self.exists(f"{name}/{staging_path}")

    def _write(self, name: str, content: bytes) -> None:
        with closing(self._fs.create(self._path(name), False)) as stream:
            stream.write(content)

    def _path(self, name: str):
        if ".." in name.split("/"):
            raise ValueError(f"{name} leads outside {self.location}")
        return self._new_path(self / name)


def _encode_text(text: str, name: str) -> bytes:
    return gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
