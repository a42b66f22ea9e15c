"""Load daily client snapshots, emailed as CSV files or XLSX workbooks, into one typed table."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.csv_text import csv_fields
from deskwatch.functions.text import parse_spreadsheet_number, parse_integer
from deskwatch.schemas import LOTS, MONEY
from deskwatch.scratch import materialize
from deskwatch.settings import FileReading
from deskwatch.sinks.reports import write_report_table
from deskwatch.sources.files import (
    FileSet,
    find_files,
    has_suffix,
    missing_titles,
    rejected_files,
)
from deskwatch.sources.records import read_headers, read_records
from deskwatch.sources.sheet_pieces import read_first_sheets

# Snapshot columns mapped to their headers in a file's first row. Headers may appear in any order.
SNAPSHOT_HEADERS = {
    "sid": "SID",
    "login": "Login",
    "account_group": "Group",
    "volume_lots": "Volume - Lots",
    "net_profit": "Net Profit",
}
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_HEADERS)


def _with_column_positions(files: DataFrame, titles: Column) -> DataFrame:
    """Add ``places``, ``missing_columns`` and ``status``. Null ``titles`` means unreadable."""
    positions = (
        (F.nullif(F.array_position("titles", header), F.lit(0)) - 1)
        .cast("int")
        .alias(name)
        for name, header in SNAPSHOT_HEADERS.items()
    )
    missing = F.when(F.isnotnull("titles"), missing_titles(SNAPSHOT_HEADERS))
    status = (
        F.when(F.isnull("titles"), "unreadable")
        .when(F.isnotnull("missing_columns"), "missing_columns")
        .otherwise("ok")
    )
    return (
        files.withColumn("titles", titles)
        .withColumn("places", F.struct(*positions))
        .withColumn("missing_columns", missing)
        .withColumn("status", status)
        .drop("titles")
    )


def _parse_typed_rows(blocks: DataFrame, cells: Column) -> DataFrame:
    raw_fields = {
        name: F.get("cells", F.col("places")[name]) for name in SNAPSHOT_COLUMNS
    }
    records = F.posexplode_outer(F.when(F.col("status") == "ok", F.col("records")))
    rows = blocks.select("*", records.alias("place", "record"))
    return rows.withColumn("cells", cells).select(
        "file_name",
        "status",
        "missing_columns",
        (F.col("first_row") + F.col("place")).cast("int").alias("row_idx"),
        F.coalesce(*raw_fields.values()).isNotNull().alias("has_data"),
        raw_fields["sid"].alias("sid"),
        parse_integer(raw_fields["login"]).alias("login"),
        raw_fields["account_group"].alias("account_group"),
        parse_spreadsheet_number(raw_fields["volume_lots"], LOTS).alias("volume_lots"),
        parse_spreadsheet_number(raw_fields["net_profit"], MONEY).alias("net_profit"),
    )


def _check_csv_headers(heads: DataFrame) -> DataFrame:
    has_text = F.isnotnull("encoding") & (F.col("length") > 0)
    return _with_column_positions(
        heads, F.when(has_text, csv_fields(F.coalesce("header", F.lit(""))))
    )


def _parse_csv(files: FileSet) -> DataFrame:
    blocks = read_records(files, F.lit("csv"), F.lit(0), _check_csv_headers)
    return _parse_typed_rows(blocks, csv_fields(F.col("record")))


def _parse_workbooks(files: FileSet) -> DataFrame:
    return _parse_typed_rows(
        _with_column_positions(read_first_sheets(files), F.col("header")),
        F.col("record"),
    )


def parse_snapshots(files: FileSet, suffix: str) -> DataFrame:
    """Validate and parse either ``.csv`` or ``.xlsx`` files in the same tasks that read them.

    Every file yields at least one row with its ``status`` and ``missing_columns``, so a single read
    serves both ``extract_snapshot_rows`` and ``summarize_snapshot_statuses``.
    """
    parsers = {".csv": _parse_csv, ".xlsx": _parse_workbooks}
    if suffix not in parsers:
        raise ValueError(f"snapshots are .csv or .xlsx files, not {suffix}")
    return parsers[suffix](
        replace(files, entries=files.entries.filter(has_suffix([suffix])))
    )


def extract_snapshot_rows(parsed: DataFrame) -> DataFrame:
    """Return rows with any of the five fields populated, using the file name as ``snapshot_id``.

    Non-numeric logins and amounts become null, and their rows are kept.
    """
    snapshot_id = F.col("file_name").alias("snapshot_id")
    return parsed.filter("has_data").select(snapshot_id, *SNAPSHOT_COLUMNS)


def summarize_snapshot_statuses(parsed: DataFrame) -> DataFrame:
    """Return each file's status (``ok``, ``unreadable`` or ``missing_columns``) and row count."""
    return parsed.groupBy("file_name", "status", "missing_columns").agg(
        F.count_if("has_data").alias("row_count")
    )


def _read_snapshots(
    files: FileSet, suffix: str, rejected_path: str | None
) -> DataFrame:
    parsed = parse_snapshots(files, suffix)
    if rejected_path is not None:
        parsed = materialize(parsed)
        write_report_table(rejected_files(parsed).distinct(), rejected_path)
    return extract_snapshot_rows(parsed)


def read_snapshots_csv(
    spark: SparkSession,
    location: str,
    rejected_path: str | None = None,
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Read ``.csv`` snapshot rows, reporting rejected files to ``rejected_path`` if set."""
    return _read_snapshots(
        find_files(spark, location, [".csv"], reading), ".csv", rejected_path
    )


def snapshot_column_places(
    spark: SparkSession, location: str, reading: FileReading = FileReading()
) -> DataFrame:
    """Return the positions of the five columns in each ``.csv`` snapshot, to detect schema drift.

    Only headers are read, so checking an entire archive is much faster than loading it. Positions
    are zero-based, and null for missing columns.
    """
    files = find_files(spark, location, [".csv"], reading)
    positions = (
        F.col("places")[name].alias(f"{name}_place") for name in SNAPSHOT_COLUMNS
    )
    headers = read_headers(files, F.lit("csv"), F.lit(0), _check_csv_headers)
    return headers.select("file_name", "status", "missing_columns", *positions)


def read_snapshots_xlsx(
    spark: SparkSession,
    location: str,
    rejected_path: str | None = None,
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Read ``.xlsx`` snapshot rows, reporting rejected files to ``rejected_path`` if set."""
    return _read_snapshots(
        find_files(spark, location, [".xlsx"], reading), ".xlsx", rejected_path
    )
