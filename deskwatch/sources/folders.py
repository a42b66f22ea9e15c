"""List a folder as a DataFrame and open its files on executors by their literal names.

Spark's built-in file scan skips empty files and names that start with ``_`` or ``.``, and fails on
names that contain a colon or invalid UTF-8. All of these occur in files users export and email.
"""

import errno
import os
import stat
import sys
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote, unquote_to_bytes
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.filesystem import exists, qualify_path
from deskwatch.functions.text import percent_encode
from deskwatch.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "file_name string, length long"
_NAMES_PER_PAGE = 50_000
# Prefix for percent-encoded names. File names cannot contain a slash, so it is unambiguous.
_ESCAPED = "./"
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
# Any other error, such as a storage outage, fails the task so that Spark retries it.
_PERMANENT_ERRNOS = (
    errno.ENOENT,
    errno.EACCES,
    errno.EPERM,
    errno.ENAMETOOLONG,
    errno.ELOOP,
)


def resolve_task_filesystem(folder_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to an Arrow filesystem and path, for use in tasks."""
    scheme, _, path = folder_uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEME_ALIASES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )


def _try_file_action[Found](
    file_name: str, action: Callable[[bytes], Found]
) -> Found | None:
    """Call ``action`` with the file name's raw bytes, returning None on a permanent OS error.

    Names may be untrusted, so any that would escape the folder is treated as a missing file.
    """
    unprefixed_name = file_name.removeprefix(_ESCAPED)
    name = (
        file_name.encode()
        if unprefixed_name == file_name
        else unquote_to_bytes(unprefixed_name)
    )
    try:
        return None if b"/" in name or b"\0" in name else action(name)
    except OSError as error:
        if error.errno not in _PERMANENT_ERRNOS:
            raise
        return None


class Folder:
    """Executor-side access to a folder on HDFS or an object store, given its qualified path."""

    def __init__(self, location: str) -> None:
        self._location = location

    @cached_property
    def _store(self) -> fs.FileSystem:
        filesystem, path = resolve_task_filesystem(self._location)
        return fs.SubTreeFileSystem(path, filesystem)

    def entries(self) -> Iterator[tuple[bytes, int | None]]:
        """List file names non-recursively, with sizes where they need no extra I/O."""
        file_infos = self._store.get_file_info(fs.FileSelector(""))
        return (
            (info.base_name.encode(), info.size) for info in file_infos if info.is_file
        )

    def _size(self, name: bytes) -> int | None:
        info = self._store.get_file_info(name.decode(errors="replace"))
        return info.size if info.is_file else None

    def _open(self, name: bytes) -> BinaryIO:
        return self._store.open_input_file(name.decode(errors="replace"))

    def size(self, file_name: str) -> int | None:
        """Return the file size in bytes, or None if the folder has no such file."""
        return _try_file_action(file_name, self._size)

    def open(self, file_name: str) -> BinaryIO | None:
        """Open a file for random-access reads, or return None if it is missing or inaccessible."""
        return _try_file_action(file_name, self._open)

    def write(self, file_name: str, content: bytes | pa.Buffer) -> None:
        """Write a file atomically, even if the task is killed or has concurrent attempts."""
        temp_name = uuid4().hex
        with self._store.open_output_stream(temp_name, compression=None) as sink:
            sink.write(content)
        self._store.move(temp_name, file_name)


class MountedFolder(Folder):
    """A folder mounted on every node. Only this type supports arbitrary bytes in file names."""

    def _path(self, name: bytes = b"") -> bytes:
        return os.path.join(self._location.removeprefix("file:").encode(), name)

    def entries(self) -> Iterator[tuple[bytes, None]]:
        with os.scandir(self._path()) as dir_entries:
            yield from ((entry.name, None) for entry in dir_entries)

    def _size(self, name: bytes) -> int | None:
        file_stat = os.stat(self._path(name))
        return file_stat.st_size if stat.S_ISREG(file_stat.st_mode) else None

    def _open(self, name: bytes) -> BinaryIO:
        return open(self._path(name), "rb")


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve a path as Spark would and return a ``Folder`` that can be sent to executors."""
    location = qualify_path(spark, path)
    return MountedFolder(location) if location.startswith("file:") else Folder(location)


def stored_name(file_name: Column) -> Column:
    """Return a listed name's bytes as ASCII, percent-encoding ``%`` and bytes above 127."""
    unprefixed_name = F.substr(file_name, F.lit(len(_ESCAPED) + 1))
    encoded_name = percent_encode(file_name.cast("binary"))
    return F.when(file_name.startswith(_ESCAPED), unprefixed_name).otherwise(
        encoded_name
    )


def list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """List a folder non-recursively, returning each entry's ``file_name`` and ``length`` if known.

    A single task lists the names as bytes, in batches. A name that is not valid UTF-8 is returned
    as ``./`` followed by its ``stored_name``, so it can be reported and opened like any other.
    """
    if not exists(spark, path):
        raise FileNotFoundError(path)
    folder = resolve_folder(spark, path)

    def list_entry_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"name": pa.binary(), "length": pa.int64()})
        # Consume the input, because Spark discards a Python worker that leaves it unread.
        entries = (entry for _ in batches for entry in folder.entries())
        for page in batched(entries, _NAMES_PER_PAGE):
            yield pa.record_batch(list(zip(*page)), schema=schema)

    name_str = F.col("name").cast("string")
    encoded_name = percent_encode(F.col("name"))
    file_name = F.when(F.is_valid_utf8(name_str), name_str).otherwise(
        F.concat(F.lit(_ESCAPED), encoded_name)
    )
    entries_df = spark.range(0, 1, 1, 1).mapInArrow(
        list_entry_batches, "name binary, length long"
    )
    return entries_df.select(file_name.alias("file_name"), "length")


def with_file_sizes(listing_df: DataFrame, path: str) -> DataFrame:
    """Fetch missing ``length`` values in parallel and drop entries that are not files."""
    spark = listing_df.sparkSession
    folder = resolve_folder(spark, path)

    def fill_missing_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = zip(batch["file_name"].to_pylist(), batch["length"].to_pylist())
            sizes = [
                folder.size(name) if size is None else size for name, size in entries
            ]
            yield pa.record_batch([batch["file_name"], sizes], schema=batch.schema)

    repartitioned_df = listing_df.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    return repartitioned_df.mapInArrow(fill_missing_sizes, LISTING_SCHEMA).dropna()


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return a materialized, non-recursive listing of each file's ``file_name`` and ``length``."""
    return materialize(with_file_sizes(list_file_names(spark, path), path))
