"""Intermediate tables in the cluster's shared checkpoint directory.

Unlike a cache, a materialized table survives executor loss, truncates the lineage of iterative
jobs, and gives the optimizer accurate size statistics and column pruning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from deskwatch.filesystem import ManagedDirectory

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskwatch-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    return ManagedDirectory(spark, _shared_folder(spark), f"deskwatch-{label}")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a new shared directory, removed when its ``scratch_scope`` or the application ends."""
    directory = _create_scratch_folder(spark, label)
    scope = _SCOPE.get()
    if scope is None:
        directory.remove_at_exit()
    else:
        scope.callback(directory.remove)
    return directory.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove every ``scratch_dir`` that this thread created inside the block.

    This includes tables written by ``materialize``. A streaming query may run indefinitely, so
    each micro-batch must clean up its own scratch data.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return output_dir or scratch_dir(spark, "output")


def _write_and_read(df: DataFrame, directory: str) -> DataFrame:
    path = f"{directory}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a ``scratch_dir`` and read it back. The result is valid until cleanup."""
    return _write_and_read(df, scratch_dir(df.sparkSession, "table"))


def rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` for loops that removes the previous table after each write."""
    directories: list[ManagedDirectory] = []

    def materialize_iteration(df: DataFrame) -> DataFrame:
        directories.append(_create_scratch_folder(df.sparkSession, "pass"))
        directories[-1].remove_at_exit()
        table = _write_and_read(df, directories[-1].path)
        if len(directories) > 1:
            directories.pop(0).remove()
        return table

    return materialize_iteration


@contextmanager
def temporary_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """Like ``scratch_dir``, but the directory is removed when the ``with`` block ends."""
    directory = _create_scratch_folder(spark, label)
    try:
        yield directory.path
    finally:
        directory.remove()


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but the table is removed when the ``with`` block ends."""
    with temporary_dir(df.sparkSession, "table") as directory:
        yield _write_and_read(df, directory)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within the ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
