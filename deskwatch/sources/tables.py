"""Read Parquet tables from a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.clock import TimestampLike, in_time_range, to_year_month
from deskwatch.schemas import TABLE_SCHEMAS, require_columns


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast columns to match a table's declared schema. Raise if any are missing."""
    schema = TABLE_SCHEMAS[table_name]
    require_columns(df, schema.names)
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)), table_name
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several of the declared tables, in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def scan_monthly_ledger(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike | None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Read ledger rows with a close time between ``start`` and ``end``, inclusive.

    If the ledger is partitioned by ``close_month``, partitions outside the range are pruned.
    """
    ledger = spark.read.parquet(table_path(data_dir, "trade_ledger"))
    if "close_month" in ledger.columns:
        if start is not None:
            ledger = ledger.filter(F.col("close_month") >= to_year_month(start))
        if end is not None:
            ledger = ledger.filter(F.col("close_month") <= to_year_month(end))
    return conform_to_schema(ledger, "trade_ledger").filter(
        in_time_range("close_time", start, end)
    )
