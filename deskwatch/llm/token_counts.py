"""Per-document token counts for flat token files that have no index.

Each file is one array of fixed-width token ids, with a separator id after each document. Tasks scan
blocks independently, so one huge file is read with the same parallelism as many small ones.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskwatch.filesystem import qualify_path
from deskwatch.scratch import materialize
from deskwatch.sources.folders import list_folder, resolve_task_filesystem

_BLOCKS_PER_TASK = 8


def _find_separators(
    files: DataFrame,
    folder: str,
    separator: int,
    token_dtype: np.dtype,
    block_tokens: int,
) -> DataFrame:
    """Return one row per block, with each document's end as a token offset into the file."""
    blocks = (
        files.selectExpr(
            "file_name", f"length div {token_dtype.itemsize} AS file_tokens"
        )
        .filter(F.col("file_tokens") > 0)
        .withColumn(
            "block",
            F.explode(F.expr(f"sequence(0L, file_tokens - 1, {block_tokens}L)")),
        )
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(blocks.count() / _BLOCKS_PER_TASK))

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_task_filesystem(folder)
        token_bytes = token_dtype.itemsize
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            file_name, file_tokens, offset = row.to_pylist()[0].values()
            num_tokens = min(block_tokens, file_tokens - offset)
            with filesystem.open_input_file(f"{path}/{file_name}") as source:
                buffer = source.read_at(num_tokens * token_bytes, offset * token_bytes)
            tokens = np.frombuffer(buffer, token_dtype, num_tokens)
            ends = np.flatnonzero(tokens == separator) + offset
            if offset + num_tokens == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            yield row.append_column(
                "ends", pa.ListArray.from_arrays([0, len(ends)], ends)
            )

    schema = "file_name string, file_tokens long, block long, ends array<long>"
    return blocks.repartition(num_partitions, "file_name", "block").mapInArrow(
        scan_blocks, schema
    )


def count_document_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    token_dtype: str = "<u2",
    suffix: str = ".bin",
    block_tokens: int = 4 << 20,
) -> DataFrame:
    """Count the tokens of each document in the files in ``folder`` that end with ``suffix``.

    Returns ``file_name``, ``document``, ``first_token``, ``n_tokens`` and ``terminated``.
    ``token_dtype`` is the NumPy dtype of the token ids. Documents and tokens are numbered from 0 in
    each file, and separators are not counted. A prefix scan over per-block summaries gives each
    block the number of preceding documents and the start offset of the current document, even if
    that document spans many blocks.

    Consecutive separators produce an empty document. Tokens after the last separator form a
    document that is not ``terminated``, and a truncated final id is ignored. Empty files and an
    empty folder produce no rows.
    """
    files = list_folder(spark, folder).filter(F.col("file_name").endswith(suffix))
    qualified_path = qualify_path(spark, folder)
    dtype = np.dtype(token_dtype)
    blocks = materialize(
        _find_separators(files, qualified_path, separator, dtype, block_tokens)
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    summaries = blocks.selectExpr(
        "file_name", "block", "size(ends) AS n", "array_max(ends) AS end"
    )
    block_offsets = summaries.select(
        "file_name",
        "block",
        F.coalesce(F.sum("n").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("end").over(preceding_window), F.lit(-1)).alias("end_before"),
    )
    return (
        blocks.join(block_offsets, ["file_name", "block"])
        .select("*", F.posexplode("ends").alias("place", "end"))
        .withColumn(
            "first_token", F.expr("coalesce(get(ends, place - 1), end_before) + 1")
        )
        .selectExpr(
            "file_name",
            "documents_before + place AS document",
            "first_token",
            "end - first_token AS n_tokens",
            "end < file_tokens AS terminated",
        )
    )
