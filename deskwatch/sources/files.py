"""Distributed reads of files with arbitrary names and sizes.

Files are stored in a folder or an archive: a Parquet table of names and bytes, which is the best
fit for millions of small files. Both support files of any size, and large files are read in blocks.
Files too large for a single value are also archived in blocks, each with its ``start`` offset.
"""

import io
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from math import ceil
from operator import or_
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskwatch.functions.text import null_if_empty
from deskwatch.schemas import require_columns
from deskwatch.scratch import materialize
from deskwatch.settings import FileReading
from deskwatch.sources.folders import (
    Folder,
    resolve_folder,
    list_file_names,
    with_file_sizes,
)
from deskwatch.sources.unpacked import UnpackedFiles, unpack

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_SCHEMA = "file_name string, content binary"
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 1 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST = 128 << 10
_ARCHIVED = "archived"

# Takes a row and its open file (None if it cannot be opened) and yields dicts of new columns.
Reader = Callable[[dict, BinaryIO | None], Iterable[dict]]


def read_range(source: BinaryIO, start: int, stop: int) -> bytes:
    """Read the byte range ``[start, stop)``, stopping early at EOF."""
    source.seek(start)
    return source.read(stop - start)


def require_source(entry: dict, source: BinaryIO | None) -> BinaryIO:
    """Return ``source``, raising if the file was removed mid-read to avoid incomplete results."""
    if source is None:
        raise FileNotFoundError(
            f"{entry['file_name']} was removed while it was being read"
        )
    return source


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(pa.RecordBatch.from_pylist([row], schema))
        buffered_bytes += buffer[-1].get_total_buffer_size()
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    yield from pa.Table.from_batches(buffer, schema).combine_chunks().to_batches()


def _read_entries(
    batches: Iterator[pa.RecordBatch],
    folder: Folder | UnpackedFiles | None,
    reader: Reader,
) -> Iterator[dict]:
    for entry in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        if folder is not None:
            source = folder.open(entry["file_name"])
        else:
            source = None if entry[_ARCHIVED] is None else io.BytesIO(entry[_ARCHIVED])
        with source or nullcontext():
            yield from (entry | new_columns for new_columns in reader(entry, source))


@dataclass(frozen=True)
class FileSet:
    """A file listing (``entries``, with ``file_name`` and ``length``) and its storage location.

    If ``folder`` is None, the entries are archive rows. Otherwise they are read more than once and
    should be materialized.
    """

    entries: DataFrame
    folder: Folder | UnpackedFiles | None
    reading: FileReading = FileReading()

    @cached_property
    def _totals(self) -> Row:
        num_blocks = F.greatest(
            F.ceil(F.col("length") / self.reading.block_bytes), F.lit(1)
        )
        metrics = {
            "files": F.lit(1),
            "blocks": num_blocks,
            "work": F.col("length") + num_blocks * _OPEN_COST,
        }
        totals = (
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in metrics.items()
        )
        return self.entries.agg(*totals).first()

    @cached_property
    def has_large_files(self) -> bool:
        """Whether any file spans multiple blocks."""
        if self.folder is None:
            return not self.entries.where(self.is_large()).isEmpty()
        return self._totals.blocks > self._totals.files

    def is_large(self) -> Column:
        """Return a predicate matching files that span multiple blocks."""
        return F.col("length") > self.reading.block_bytes

    @cached_property
    def large(self) -> "FileSet":
        """The large files, seekable from any task. Archived files are unpacked once."""
        entries = self.entries.where(self.is_large())
        if self.folder is not None:
            return replace(self, entries=entries)
        if not self.has_large_files:
            return replace(self, entries=entries.limit(0))
        blocks = entries.select("file_name", F.lit(0), _ARCHIVED)
        return FileSet(
            *unpack(blocks.toDF("file_name", "start", "content")), self.reading
        )

    def with_blocks(self, entries: DataFrame, offset: Column) -> DataFrame:
        """Explode each file into one row per block from ``offset``, with ``start`` and ``stop``."""
        block_size = self.reading.block_bytes
        length = F.col("length")
        starts = F.when(
            offset < length,
            F.sequence(offset.cast("long"), length - 1, F.lit(block_size)),
        )
        blocks = entries.withColumn("start", F.explode(starts))
        return blocks.withColumn("stop", F.least(F.col("start") + block_size, length))

    def read(self, splits: DataFrame, reader: Reader, reader_schema: str) -> DataFrame:
        """Apply ``reader`` to each row of ``splits``, which holds file entries or their blocks.

        The result has the columns of ``splits`` plus those in ``reader_schema``. File names and
        byte ranges are repartitioned before reading, so file content is never shuffled.
        """
        schema = StructType(
            [*splits.drop(_ARCHIVED).schema, *StructType.fromDDL(reader_schema)]
        )
        folder = self.folder
        arrow_schema = to_arrow_schema(schema)
        if folder is not None:
            parallelism = min(
                self._totals.blocks, splits.sparkSession.sparkContext.defaultParallelism
            )
            num_partitions = max(
                1, parallelism, ceil(self._totals.work / _BYTES_PER_TASK)
            )
            splits = splits.repartition(
                num_partitions, *sorted({"file_name", "start"} & {*splits.columns})
            )

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                _read_entries(batches, folder, reader), arrow_schema
            )

        return splits.mapInArrow(read_files, schema)

    def contents(self, entries: DataFrame) -> DataFrame:
        """Read the given large files as archive blocks: ``file_name``, ``start``, ``content``."""

        def read_block(block: dict, source: BinaryIO | None) -> Iterator[dict]:
            yield {
                "content": source and read_range(source, block["start"], block["stop"])
            }

        blocks = self.with_blocks(entries, F.lit(0))
        block_contents = replace(self.large, entries=entries).read(
            blocks, read_block, "content binary"
        )
        return block_contents.select("file_name", "start", "content")


def is_archive(location: str) -> bool:
    """Return whether ``location`` is a Parquet archive rather than a folder of files."""
    return location.rstrip("/").endswith(".parquet")


def _with_file_name(archive: DataFrame) -> DataFrame:
    name_col = "file_path" if "file_path" in archive.columns else "file_name"
    return require_columns(archive, [name_col, "content"]).withColumn(
        "file_name", F.col(name_col)
    )


def load_archive_files(
    archive: DataFrame, reading: FileReading = FileReading()
) -> FileSet:
    """Build a ``FileSet`` from an archive with ``content`` and ``file_name`` or ``file_path``.

    Each file must have a unique name. If there is a ``start`` column, each row is one file block.
    """
    normalized = _with_file_name(archive)
    if "start" in archive.columns:
        return FileSet(*unpack(normalized), reading)
    length = F.coalesce(F.length("content"), F.lit(0)).cast("long")
    entries = normalized.select("file_name", length, "content")
    return FileSet(entries.toDF("file_name", "length", _ARCHIVED), None, reading)


def has_suffix(suffixes: Sequence[str]) -> Column:
    """Return a case-sensitive predicate for ``file_name`` ending with any of ``suffixes``."""
    return reduce(or_, (F.col("file_name").endswith(suffix) for suffix in suffixes))


def _build_folder_file_set(
    names: DataFrame, path: str, reading: FileReading
) -> FileSet:
    entries = materialize(with_file_sizes(names, path))
    return FileSet(entries, resolve_folder(names.sparkSession, path), reading)


def find_files(
    spark: SparkSession,
    location: str,
    suffixes: Sequence[str] = ("",),
    reading: FileReading = FileReading(),
) -> FileSet:
    """Find the files in a folder or archive, optionally filtered by ``suffixes``."""
    suffix_filter = has_suffix(suffixes)
    if not is_archive(location):
        return _build_folder_file_set(
            list_file_names(spark, location).where(suffix_filter), location, reading
        )
    return load_archive_files(
        _with_file_name(spark.read.parquet(location)).where(suffix_filter), reading
    )


def find_files_by_name(
    names: DataFrame, location: str, reading: FileReading = FileReading()
) -> FileSet:
    """Look up files by name, skipping any that don't exist.

    ``names`` is a materialized single-column DataFrame of any size. Folders are never listed, and
    archive scans are limited to the min/max range of the requested names.
    """
    requested = names.toDF("file_name").dropna().distinct()
    if not is_archive(location):
        return _build_folder_file_set(
            requested.withColumn("length", F.lit(None).cast("long")), location, reading
        )
    min_name, max_name = requested.agg(F.min("file_name"), F.max("file_name")).first()
    archive = _with_file_name(names.sparkSession.read.parquet(location))
    in_range = archive.where(F.col("file_name").between(min_name, max_name))
    return load_archive_files(
        in_range.join(requested, "file_name", "left_semi"), reading
    )


def missing_titles(headers: Mapping[str, str]) -> Column:
    """Return the comma-separated headers with no position in ``places``, or null if none."""
    missing = (
        F.when(F.col("places")[name].isNull(), header)
        for name, header in headers.items()
    )
    return null_if_empty(F.concat_ws(",", *missing))


def rejected_files(statuses: DataFrame) -> DataFrame:
    """Return the files a parser rejected, with the reason for each."""
    return statuses.where(F.col("status") != "ok").select(
        "file_name", "status", "missing_columns"
    )
