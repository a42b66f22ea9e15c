"""A keyed table for streaming upserts, where each batch writes only its changed rows.

Batches are assigned to partitions by the digits of a base-16 counter. Fifteen consecutive batches
each write their own partition. The sixteenth compacts them into one partition at the next level,
after which the lower-level partitions are reused. A batch never writes to a partition it reads, so
it can be interrupted or replayed at any point. The partition count grows logarithmically with the
number of batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskwatch.functions.ranges import build_range_filter
from deskwatch.operators.ranking import top_n
from deskwatch.sinks.reports import read_stored

_DIGIT_BITS = 4
_KEY_BUCKETS = 4096
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}
_METADATA_SCHEMA = "version bigint, level int, digit int"


def _digit_at_level(number: int, level: Column) -> Column:
    shifted = F.call_function(
        "shiftright", F.lit(number).cast("long"), level * _DIGIT_BITS
    )
    return shifted % 2**_DIGIT_BITS


def _collect_key_ranges(rows: DataFrame, key: Column) -> list[tuple[int, int]]:
    """Group an integer key into equal-width buckets and collect the min and max key of each."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket = F.floor(
        (key.cast("double") - min_key) / (float(max_key - min_key + 1) / _KEY_BUCKETS)
    )
    bounds = (
        rows.filter(key.isNotNull())
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return [(bucket_min, bucket_max) for _, bucket_min, bucket_max in bounds]


@dataclass(frozen=True)
class VersionedTable:
    """A table with ``schema`` at ``path``, deduplicated to the latest version per ``keys``."""

    path: str
    keys: Sequence[str]
    schema: StructType

    def _versions(self, spark: SparkSession) -> DataFrame:
        return read_stored(
            spark, self.path, f"{self.schema.toNullable().toDDL()}, {_METADATA_SCHEMA}"
        )

    def _versions_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._versions(spark).filter(
            F.col("digit") <= _digit_at_level(batch_id, F.col("level"))
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest = top_n(versions, [F.desc("version")], 1, by=self.keys)
        return latest.select(*self.schema.names, "version")

    def _sorted_writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.sortWithinPartitions(*self.keys).write.options(
            **_SMALL_PAGE_OPTIONS
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions(spark)).drop("version")

    def look_up(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest row before ``batch_id`` for each key in ``rows``, even on replay.

        ``rows`` should be materialized. Files are sorted by key and use small Parquet pages, so
        only pages overlapping the requested key ranges are read.
        """
        leading_key = F.col(self.keys[0])
        range_filter = build_range_filter(
            _collect_key_ranges(rows, leading_key), leading_key.between
        )
        candidates = self._versions_before(rows.sparkSession, batch_id).filter(
            range_filter
        )
        # Comparing structs makes the join null-safe for the non-leading key columns.
        lookup_keys = rows.select(F.struct(*self.keys).alias("_wanted"))
        matches = candidates.join(
            lookup_keys, F.struct(*self.keys) == F.col("_wanted"), "left_semi"
        )
        return self._newest(matches).drop("version")

    def add_missing(self, rows: DataFrame) -> None:
        """Insert rows for missing keys at version 0, so that any batch supersedes them."""
        missing_rows = rows.join(
            self._versions(rows.sparkSession), list(self.keys), "left_anti"
        )
        if not missing_rows.isEmpty():
            initial_rows = missing_rows.select(
                *self.schema.names, F.expr("0L AS version")
            )
            self._sorted_writer(initial_rows).parquet(
                f"{self.path}/level=0/digit=0", "append"
            )

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows. Must be called for every batch, including empty ones."""
        version = batch_id + 1
        level = ((version & -version).bit_length() - 1) // _DIGIT_BITS
        rows = updates.select(
            *self.schema.names, F.lit(version).cast("long").alias("version")
        )
        if level:
            prior_versions = self._versions_before(updates.sparkSession, batch_id)
            rows_to_compact = prior_versions.filter(
                (F.col("level") < level) & (F.col("digit") > 0)
            )
            rows = self._newest(
                rows.unionByName(rows_to_compact.drop("level", "digit"))
            )
        digit = (version >> level * _DIGIT_BITS) % 2**_DIGIT_BITS
        partition_path = f"{self.path}/level={level}/digit={digit}"
        self._sorted_writer(rows).parquet(partition_path, "overwrite")
