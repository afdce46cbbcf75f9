"""Path and file utilities for any Hadoop-compatible file system (local, HDFS, S3, ...)."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

_GLOB_CHAR_PATTERN = re.compile(r"[\\{}\[\]*?]")
# Path separators, characters Hadoop rejects, prefixes that hide a file from Spark, and ambiguous percent escapes.
_UNSAFE_NAME_PATTERN = re.compile(r"[/\\:\x00-\x1f]|^[._]|%(?=[0-5][0-9A-F])")
_MAX_NAME_BYTES = 200


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path)


def sanitize_path_segment(text: str, ascii_only: bool = False) -> str:
    """Encode user input as a single non-hidden path segment that is safe from path traversal.

    File systems limit names to 255 bytes, so names over `_MAX_NAME_BYTES` are truncated and given a hash suffix.
    """
    name = (
        _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", text)
        or "%20"
    )
    if ascii_only:
        name = re.sub("%(?=[89A-F][0-9A-F])", "%25", name)
        name = "".join(char if char.isascii() else quote(char) for char in name)
    encoded = name.encode()
    if len(encoded) <= _MAX_NAME_BYTES:
        return name
    digest = hashlib.sha256(encoded).hexdigest()[:16]
    return f"{encoded[:_MAX_NAME_BYTES].decode(errors='ignore')}-{digest}"


class FileEntry(NamedTuple):
    path: str
    size: int
    modified_millis: int


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._temporary = []

    @cached_property
    def ascii_only(self) -> bool:
        """Whether names must be ASCII. A JVM without a UTF-8 locale cannot create or list non-ASCII local files."""
        encoding = self._jvm.System.getProperty("sun.jnu.encoding", "UTF-8")
        return self._fs.getUri().getScheme() == "file" and encoding != "UTF-8"

    def child(self, folder: str, *names: str) -> str:
        """Join user-supplied names onto `folder`, sanitizing each as a path segment."""
        return "/".join(
            [
                folder.rstrip("/"),
                *(sanitize_path_segment(name, self.ascii_only) for name in names),
            ]
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def walk(self, folder: str) -> Iterator[FileEntry]:
        """Recursively yield every file with its qualified path, including the hidden files that Spark skips."""
        for entry in self._fs.listStatus(self._path(folder)):
            path = entry.getPath().toString()
            if entry.isDirectory():
                yield from self.walk(path)
            else:
                yield FileEntry(path, entry.getLen(), entry.getModificationTime())

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def subfolders(self, folder: str) -> list[str]:
        entries = self._fs.listStatus(self._path(folder))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the Spark application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._temporary.append(self._path(path))
        self._fs.deleteOnExit(self._temporary[-1])
        return path

    def hold_temporary_folders(self) -> None:
        """Cancel delete-on-exit for the temporary folders. `release_temporary_folders` can still delete them."""
        for path in self._temporary:
            self._fs.cancelDeleteOnExit(path)

    def release_temporary_folders(self) -> None:
        """Immediately delete the folders that this instance created with `make_temporary_folder`."""
        while self._temporary:
            path = self._temporary.pop()
            self._fs.delete(path, True)
            self._fs.cancelDeleteOnExit(path)

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def read_bytes(self, path: str, max_bytes: int = 2**31 - 1) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def parquet_columns(self, path: str) -> set[str]:
        """Read the column names from a Parquet file's footer."""
        converter = self._java_class(
            "org.apache.parquet.format.converter.ParquetMetadataConverter"
        )
        reader = self._java_class("org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(
            self._fs.getConf(), self._path(path), converter.SKIP_ROW_GROUPS
        )
        schema = footer.getFileMetaData().getSchema()
        return {schema.getFieldName(index) for index in range(schema.getFieldCount())}

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        conf = self._fs.getConf()
        target_path = self._path(target)
        file_util = self._java_class("org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs,
            self._path(source),
            target_path.getFileSystem(conf),
            target_path,
            False,
            False,
            conf,
        )

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file exists."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. Fails if `target` exists."""
        self.make_folder(target.rpartition("/")[0])
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot move {source} to {target}")

    def publish(self, staging_path: str, target: str) -> None:
        """Atomically rename a fully written staging file to `target`, overwriting any existing file."""
        if not self.exists(target):
            self.move(staging_path, target)
            return
        if not self._fs.getFileStatus(self._path(target)).isFile():
            raise IsADirectoryError(target)
        rename_option = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context_class = self._java_class("org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._path(staging_path), self._path(target), options)

    def _java_class(self, name: str):
        return getattr(self._jvm, name)
