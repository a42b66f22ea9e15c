"""Extract large archived files to shared storage so that many tasks can read them in parallel.

A Parquet value can only be read in full, by a single task. That task only copies it out, leaving
the expensive parsing to parallel tasks that read the copy by byte range. A file archived in blocks
is copied block by block and never reassembled, so no task holds it in memory and its content is
never shuffled.
"""

import io
import sys
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.scratch import materialize, scratch_dir
from deskwatch.sources.folders import Folder, resolve_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _block_name(file_name: str, start: int) -> str:
    """Return a hashed block name to prevent path traversal: archived names may contain ``../``."""
    return sha256(f"{start}:{file_name}".encode()).hexdigest()


class _ConcatenatedBlockReader(io.RawIOBase):
    """A seekable stream over a file's blocks. All but the last must be ``block_size`` bytes."""

    def __init__(self, folder: Folder, file_name: str, block_size: int) -> None:
        self._folder = folder
        self._file_name = file_name
        self._step = block_size
        self._at = 0

    def _block(self, index: int) -> str:
        return _block_name(self._file_name, index * self._step)

    def _length(self) -> int:
        def is_missing(index: int) -> bool:
            return self._folder.size(self._block(index)) is None

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        last_index = bisect_left(range(upper_bound), True, key=is_missing) - 1
        return last_index * self._step + self._folder.size(self._block(last_index))

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence != io.SEEK_CUR:
            self._at = self._length() if whence == io.SEEK_END else 0
        self._at += offset
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        index, offset = divmod(self._at, self._step)
        with self._folder.open(self._block(index)) or io.BytesIO() as block:
            block.seek(offset)
            bytes_read = block.readinto(buffer)
        self._at += bytes_read
        return bytes_read


@dataclass(frozen=True)
class UnpackedFiles:
    """Files whose blocks ``unpack`` has copied to ``folder``, accessed by their archived names."""

    folder: Folder

    def open(self, file_name: str) -> BinaryIO | None:
        """Open a file as a seekable binary stream, or return None if its content was not stored."""
        block_size = self.folder.size(_block_name(file_name, 0))
        if block_size is None:
            return None
        return io.BufferedReader(
            _ConcatenatedBlockReader(self.folder, file_name, max(block_size, 1))
        )


def _validated_length() -> Column:
    """Sum block sizes into a file's ``length``. Fail unless the blocks are aligned and contiguous."""
    start, size = F.col("start"), F.col("size")
    last_start, length = F.max(start), F.sum(size)
    is_aligned = (
        F.coalesce(F.min(F.when(F.try_mod(start, size) != 0, start)), last_start)
        == last_start
    )
    is_evenly_spaced = last_start == (F.count_distinct(start) - 1) * F.max(size)
    is_valid = is_aligned & is_evenly_spaced & (F.max(start + size) == length)
    error = F.raise_error(
        F.format_string("the blocks of %s do not fit together", "file_name")
    )
    return F.when(is_valid | (length == 0), length).otherwise(error).alias("length")


def unpack(blocks: DataFrame) -> tuple[DataFrame, UnpackedFiles]:
    """Copy each (``file_name``, ``start``, ``content``) block to storage in the task that scans it.

    Returns a materialized DataFrame of ``file_name`` and ``length``, and a handle for opening the
    files. All blocks of a file except the last must be the same size. A gap raises an error, as it
    would silently drop rows; only a file with no content at all is treated as unreadable.
    """
    spark = blocks.sparkSession
    folder = resolve_folder(spark, scratch_dir(spark, "unpacked"))

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, content in zip(
                batch["file_name"], batch["start"], batch["content"]
            ):
                if content.is_valid:
                    folder.write(
                        _block_name(name.as_py(), start.as_py()), content.as_buffer()
                    )
            yield batch.drop_columns("content")

    start = F.col("start").cast("long")
    size = F.coalesce(F.length("content"), F.lit(0))
    sized_blocks = blocks.select(
        "file_name", start.alias("start"), size.alias("size"), "content"
    )
    block_metadata = sized_blocks.mapInArrow(
        write_blocks, "file_name string, start long, size int"
    )
    return materialize(
        block_metadata.groupBy("file_name").agg(_validated_length())
    ), UnpackedFiles(folder)
