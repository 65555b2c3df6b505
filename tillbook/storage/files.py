"""File system operations used to publish results."""

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Return a file or directory name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Folder:
    """A directory on a Hadoop file system. All entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._hadoop_class("Path")
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(self._settings)
        self.location: str = self._fs.makeQualified(root).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._path(name))

    def is_folder(self) -> bool:
        """Return whether the location is an existing directory."""
        return self._fs.isDirectory(self._path("."))

    def make(self, name: str = ".") -> None:
        """Create a subdirectory, or this directory by default."""
        self._fs.mkdirs(self._path(name))

    def entries(self, name: str = ".") -> list[str]:
        """The sorted names in a subfolder, without hidden ones; none if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def hidden_files(self, ignored: re.Pattern) -> list[str]:
        """Recursively list the URIs of files that Spark skips because a path component is hidden.

        Paths with a component matching ``ignored`` are excluded. The location may be a single file.
        """
        root = self._new_path(self.location)
        if not self._fs.exists(root):
            return []

        def walk_files(status) -> Iterator[str]:
            if status.isFile():
                yield status.getPath().toUri().toString()
            else:
                for child_status in self._fs.listStatus(status.getPath()):
                    yield from walk_files(child_status)

        def is_hidden(path_parts: list[str]) -> bool:
            is_skipped = any(re.match(r"\.|_[^=]*$", part) for part in path_parts)
            return is_skipped and not any(map(ignored.fullmatch, path_parts))

        root_uri = root.toUri().toString()
        if self._fs.getFileStatus(root).isFile():
            return [root_uri] if is_hidden([root.getName()]) else []
        uris: set[str] = set()
        glob_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location)
        while len(self._fs.globStatus(self._new_path(f"{glob_prefix}/*"))):
            for status in self._fs.globStatus(self._new_path(f"{glob_prefix}/[._]*")):
                uris.update(walk_files(status))
            glob_prefix += "/*"
        return sorted(
            uri for uri in uris if is_hidden(uri.removeprefix(root_uri).split("/"))
        )

    def partitions(self, name: str) -> dict[str, str]:
        """Map each partition value to its subdirectory, for a table partitioned by one column."""
        return {
            unquote(entry.partition("=")[2]): f"{name}/{entry}"
            for entry in self.entries(name)
        }

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._path(name)).getLen()

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes, *, replace: bool = False) -> None:
        """Write a small file atomically."""
        parent, _, _ = name.rpartition("/")
        temp_name = f"{parent}/{unique_name('_draft')}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if replace or not self._linked(temp_name, name):
            self.move(temp_name, name, replace=replace)

    def move(self, source: str, target: str, *, replace: bool = False) -> None:
        """Rename an entry. ``replace`` allows overwriting a file, but never a directory."""
        source_path = self._path(source)
        target_path = self._path(target)
        if not self._fs.exists(target_path):
            if not self._fs.rename(source_path, target_path):
                error_cls = FileExistsError if self._fs.exists(target_path) else OSError
                raise error_cls(
                    f"{self.child(target)}, so {self.child(source)} was not moved there"
                )
        elif replace and self._fs.getFileStatus(target_path).isFile():
            rename_enum = self._hadoop_class("Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop_class("FileContext").getFileContext(
                source_path.toUri(), self._settings
            )
            file_context.rename(source_path, target_path, options)
        else:
            raise FileExistsError(self.child(target))

    def move_only_files(self, targets: Mapping[str, str]) -> None:
        """Move the single file in each subdirectory to its target in parallel, overwriting it."""

        def move_single_file(subdir: str) -> None:
            (file_name,) = self.entries(subdir)
            self.move(f"{subdir}/{file_name}", targets[subdir], replace=True)

        with ThreadPoolExecutor() as pool:
            list(pool.map(move_single_file, targets))

    def new_folder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = unique_name(prefix)
        self.make(name)
        self._fs.deleteOnExit(self._path(name))
        return name

    @contextmanager
    def new_temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        name = unique_name(prefix)
        self.make(name)
        try:
            yield name
        finally:
            self._fs.delete(self._path(name), True)

    def _linked(self, temp_name: str, name: str) -> bool:
        """Try to publish a local temporary file via a hard link, and return whether it succeeded.

        Unlike a rename, a hard link never overwrites an existing file.
        """
        if self._fs.getUri().getScheme() != "file":
            return False
        try:
            os.link(
                *(self._path(entry).toUri().getPath() for entry in (temp_name, name))
            )
        except FileExistsError:
            raise
        except OSError:
            return False
        self._fs.delete(self._path(temp_name), False)
        return True

    def _path(self, name: str):
        return self._new_path(self.child(name))

    def _hadoop_class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")
