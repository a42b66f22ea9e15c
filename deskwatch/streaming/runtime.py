"""Shared streaming utilities: file sources, triggers, event time and exactly-once writes."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from deskwatch.functions.clock import to_epoch_seconds, from_epoch_seconds
from deskwatch.schemas import TABLE_SCHEMAS
from deskwatch.scratch import staged
from deskwatch.sinks.reports import (
    collect_partition_values,
    read_stored,
    write_report_table,
)
from deskwatch.sinks.upsert import Merge, upsert
from deskwatch.sinks.versions import VersionedTable


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate limit settings for a file stream.

    Without an ``interval``, the query processes all available files and stops. With one, such as
    ``"30 seconds"``, it keeps polling. ``files_per_batch`` limits the size of each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that applies the ``files_per_batch`` limit."""
        # By default Spark ignores files a week older than the newest, which could skip moved files.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.files_per_batch)

    def start(self, writer: DataStreamWriter, table_path: str) -> StreamingQuery:
        """Start the query that writes to a table, storing its checkpoint next to that table."""
        writer = writer.option("checkpointLocation", f"{table_path}_checkpoint")
        if self.interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=self.interval).start()

    def repeat(
        self, spark: SparkSession, callback: Callable[[], None], query: StreamingQuery
    ) -> Future | None:
        """Run ``callback`` every ``interval``, if set, while the query runs. A failure stops both."""
        if self.interval is None:
            return None
        (poll_interval,) = (
            spark.range(1).select(F.expr(f"INTERVAL '{self.interval}'")).first()
        )

        def poll() -> None:
            try:
                while not query.awaitTermination(
                    max(poll_interval.total_seconds(), 0.01)
                ):
                    callback()
            finally:
                query.stop()

        return ThreadPoolExecutor(1).submit(inheritable_thread_target(spark)(poll))


@dataclass(frozen=True)
class LiveTable:
    """A streaming query, a function to ``read`` its current output, and an optional producer task."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    feeder: Future | None = None

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        if self.feeder is not None:
            self.feeder.result()
        return self.read()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, pace: TriggerOptions
) -> DataFrame:
    """Stream Parquet files from a directory using a table's declared schema."""
    return pace.reader(spark).schema(TABLE_SCHEMAS[table_name]).parquet(input_dir)


def as_event_time(column: str) -> Column:
    """Convert broker time to the zoned timestamp watermarks require, in any session time zone."""
    return F.timestamp_seconds(to_epoch_seconds(F.col(column)))


def as_broker_time(event_time: str) -> Column:
    """Convert event time back to broker time; the inverse of ``as_event_time``."""
    return from_epoch_seconds(F.unix_seconds(event_time))


def append_stream(rows: DataFrame, path: str, pace: TriggerOptions) -> LiveTable:
    """Append a stream to a Parquet table. Spark's own commit log makes this exactly-once."""
    writer = (
        rows.writeStream.format("parquet").outputMode("append").option("path", path)
    )
    query = pace.start(writer, path)
    return LiveTable(query, lambda: read_stored(rows.sparkSession, path, rows.schema))


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch ID as a ``batch_id`` column."""
    return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))


def append_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append a micro-batch idempotently, as its own partition that is overwritten on replay."""
    return write_report_table(rows, f"{path}/batch_id={batch_id}")


def append_new_keys(rows: DataFrame, path: str, batch_id: int, key: str) -> None:
    """Like ``append_batch``, but skip keys already written by earlier batches.

    Keys are also stored in a compacted index table next to the output, so lookups do not slow down
    as batches accumulate. ``rows`` is evaluated more than once, so it should be materialized or
    cheap to recompute.
    """
    key_index = VersionedTable(f"{path}_keys", [key], rows.select(key).schema)
    new_rows = rows.join(key_index.look_up(rows, batch_id), key, "left_anti")
    key_index.write(append_batch(new_rows, path, batch_id), batch_id)


def merge_running_totals(
    deltas: DataFrame, path: str, partition_col: str, batch_id: int, merge: Merge
) -> None:
    """Merge a micro-batch into a table of running totals, exactly once.

    The table itself holds the state, so old keys use no memory and late rows are never dropped.
    Each partition records the ID of the last batch merged into it, so replays are skipped.
    """

    def merge_idempotently(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        merged_partitions = collect_partition_values(
            existing.filter(F.col("batch_id") >= batch_id), partition_col
        )
        return with_batch_id(
            merge(
                existing, incoming.filter(~F.col(partition_col).isin(merged_partitions))
            ),
            batch_id,
        )

    with staged(with_batch_id(deltas, batch_id)) as updates:
        upsert(updates, path, partition_col, merge_idempotently)
