"""Idempotent writers for report tables and CSV exports."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskwatch import filesystem
from deskwatch.scratch import staged
from deskwatch.session import run_concurrently

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table in ``schema`` column order. Return an empty DataFrame if missing."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    if not filesystem.exists(spark, path):
        return empty_df
    return spark.read.schema(empty_df.schema).parquet(path).select(*empty_df.columns)


def list_stored_partitions(
    spark: SparkSession, path: str, partition_col: str
) -> list[str]:
    """List a table's partition values as strings, based on its directory names."""
    prefix = f"{partition_col}="
    names = filesystem.list_directory(spark, path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def collect_partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect distinct partition values. Cardinality is always low (days, months or buckets)."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]


def write_report_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path``, preserving row order, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report_tables(
    output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the named tables under ``output_dir`` concurrently with ``write_report_table``."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_report_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_partitions(
    df: DataFrame, path: str, partition_col: str, sort_col: str | None = None
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table.

    Rebalancing produces one file per small partition and splits large partitions across tasks.
    Sorting files by ``sort_col`` lets readers skip Parquet pages when filtering on that column.
    """
    rebalanced = df.hint("rebalance", partition_col)
    writer = (
        rebalanced.sortWithinPartitions(partition_col, sort_col)
        if sort_col
        else rebalanced
    ).write.partitionBy(partition_col)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return read_stored(df.sparkSession, path, df.schema)


def refresh_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    should_refresh: Callable[[str], bool],
    sort_col: str | None = None,
) -> DataFrame:
    """Like ``write_partitions``, but also truncate in-scope partitions with no rows in ``df``.

    ``should_refresh`` takes a partition value as a string and returns whether it is in scope for
    this run.
    """
    target_partitions = {
        value
        for value in list_stored_partitions(df.sparkSession, path, partition_col)
        if should_refresh(value)
    }
    if not target_partitions:
        return write_partitions(df, path, partition_col, sort_col)
    with staged(df) as staged_df:
        for value in target_partitions.difference(
            map(str, collect_partition_values(staged_df, partition_col))
        ):
            write_report_table(
                staged_df.drop(partition_col).limit(0),
                f"{path}/{partition_col}={value}",
            )
        return write_partitions(staged_df, path, partition_col, sort_col)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path`` with one file per partition, each with a header."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
