"""Read MT4 and MT5 account statements, exported as HTML or CSV, into ordered rows of strings."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.cell_runs import (
    build_cell_runs,
    let,
    find_cell_position,
    get_cell_text,
)
from deskwatch.functions.csv_text import csv_fields
from deskwatch.functions.html_tables import parse_row_runs
from deskwatch.schemas import STATEMENT_FIELDS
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
from deskwatch.sources.records import read_records


@dataclass(frozen=True)
class Layout:
    """The location of each trade field in a platform's statements. Indexes are zero-based.

    A field is located by the first header cell matching its title, or by a fixed position.
    """

    platform: str
    suffixes: tuple[str, ...]
    header_row: int
    titles: Mapping[str, str]
    fixed_places: Mapping[str, int] = field(default_factory=dict)


MT4 = Layout(
    platform="mt4",
    suffixes=(".htm",),
    header_row=2,
    titles={
        "ticket": "Ticket",
        "symbol": "Item",
        "type": "Type",
        "open_time": "Open Time",
        "close_time": "Close Time",
        "volume": "Volume",
        "profit": "Profit",
    },
)

# MT5 trade rows contain a wide hidden cell that the header lacks. It shifts the volume under the
# "Profit" header, and the close time and profit past the last header column.
MT5 = Layout(
    platform="mt5",
    suffixes=(".html", ".csv"),
    header_row=8,
    titles={
        "ticket": "Position",
        "symbol": "Symbol",
        "type": "Type",
        "open_time": "Time",
        "volume": "Profit",
    },
    fixed_places={"close_time": 16, "profit": 20},
)

LAYOUTS = (MT4, MT5)
_RUN_COLUMNS = ("cells", "first_places", "spans", "width")


def _detect_platform() -> Column:
    return F.coalesce(
        *(F.when(has_suffix(layout.suffixes), layout.platform) for layout in LAYOUTS)
    )


def _select_by_layout(selector: Callable[[Layout], Column | int]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("platform") == layout.platform, selector(layout))
            for layout in LAYOUTS
        )
    )


def _parse_cell_runs(record: Column) -> Column:
    return F.when(has_suffix([".csv"]), build_cell_runs(csv_fields(record))).otherwise(
        parse_row_runs(record)
    )


def _field_positions(layout: Layout) -> Column:
    positions = {
        name: find_cell_position(F.col("titles"), title)
        for name, title in layout.titles.items()
    }
    positions |= {
        name: F.lit(position).cast("long")
        for name, position in layout.fixed_places.items()
    }
    return F.struct(*(positions[name].alias(name) for name in STATEMENT_FIELDS))


@cache
def _header_checks() -> dict[str, Column]:
    """Return header validation columns in dependency order. Cached, as they are slow to build."""
    missing = _select_by_layout(lambda layout: missing_titles(layout.titles))
    status = (
        F.when(F.isnull("platform"), "unknown_suffix")
        .when(F.isnull("encoding"), "unreadable")
        .when(F.isnotnull("missing_columns"), "missing_columns")
        .when(F.isnull("header") | ~F.col("is_complete"), "no_header")
        .otherwise("ok")
    )
    return {
        "platform": _detect_platform(),
        "titles": _parse_cell_runs(F.col("header")),
        "places": _select_by_layout(_field_positions),
        "missing_columns": F.when(F.isnotnull("header"), missing),
        "status": status,
    }


def _check_headers(heads: DataFrame) -> DataFrame:
    for name, column in _header_checks().items():
        heads = heads.withColumn(name, column)
    return heads.drop("titles")


def read_statement_blocks(files: FileSet, keep_rejected: bool = False) -> DataFrame:
    """Run ``read_records`` on statements, adding ``platform``, ``status`` and ``missing_columns``.

    The file suffix determines the layout. The status is ``ok``, ``unknown_suffix``,
    ``missing_columns``, ``no_header`` (which also covers truncated tables), or ``unreadable`` if
    the file cannot be opened.
    """
    dialect = F.when(has_suffix([".csv"]), "csv").when(
        F.isnotnull(_detect_platform()), "html"
    )
    header_row = F.coalesce(
        *(F.when(has_suffix(layout.suffixes), layout.header_row) for layout in LAYOUTS)
    )
    return read_records(files, dialect, header_row, _check_headers, keep_rejected)


def parse_record(record: Column) -> Column:
    """Parse one record of a statement block into a struct of its cell runs and trade fields."""

    def with_trade_fields(runs: Column) -> Column:
        fields = (
            get_cell_text(runs, F.col("places")[name]).alias(name)
            for name in STATEMENT_FIELDS
        )
        return F.struct(*(runs[name].alias(name) for name in _RUN_COLUMNS), *fields)

    return let(_parse_cell_runs(record), with_trade_fields)


def _read_rows(
    files: FileSet, columns: Sequence[str], rejected_path: str | None
) -> DataFrame:
    metadata_columns = ["file_name", "status", "missing_columns"]
    rows = (
        read_statement_blocks(files)
        .select("*", F.posexplode_outer("records").alias("place", "record"))
        .withColumn("row", parse_record(F.col("record")))
        .select(
            *metadata_columns,
            "platform",
            "row.*",
            (F.col("first_row") + F.col("place")).cast("int").alias("row_idx"),
        )
        .select(*metadata_columns, "row_idx", *columns)
    )
    if rejected_path is not None:
        rows = materialize(rows)
        write_report_table(rejected_files(rows), rejected_path)
    statement_id = F.col("file_name").alias("statement_id")
    return rows.filter(F.isnotnull("row_idx")).select(statement_id, "row_idx", *columns)


def read_statement_rows(
    spark: SparkSession,
    location: str,
    suffixes: Sequence[str],
    rejected_path: str | None = None,
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Read the rows below the header, with all their cells, from files with the given suffixes.

    The file name is used as the ``statement_id``. ``cells``, ``first_places`` and ``spans`` have
    one element per cell, regardless of how many of the row's ``width`` columns the cell spans.

    Rejected files produce no rows. If ``rejected_path`` is set, they are listed there with the
    rejection reason and the names of any missing columns.
    """
    files = find_files(spark, location, suffixes, reading)
    return _read_rows(
        files, ["platform", *_RUN_COLUMNS, *STATEMENT_FIELDS], rejected_path
    )


def read_statements(
    spark: SparkSession,
    location: str,
    rejected_path: str | None = None,
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Read the trade fields and platform of every statement in a mixed-format directory."""
    files = find_files(spark, location, MT4.suffixes + MT5.suffixes, reading)
    return _read_rows(files, ["platform", *STATEMENT_FIELDS], rejected_path)


def read_mt4_statements(
    spark: SparkSession,
    location: str,
    rejected_path: str | None = None,
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Read the trade fields of every ``.htm`` statement, with each row's column count.

    ``cell_count`` is the sum of the row's column spans, or null on integer overflow.
    """
    files = find_files(spark, location, [".htm"], reading)
    rows = _read_rows(files, [*STATEMENT_FIELDS, "width"], rejected_path)
    return rows.withColumn("cell_count", F.col("width").try_cast("int")).drop("width")


def read_mt5_statements(
    spark: SparkSession,
    location: str,
    rejected_path: str | None = None,
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Read the trade fields of every ``.html`` statement, realigning the shifted columns."""
    files = find_files(spark, location, [".html"], reading)
    return _read_rows(files, STATEMENT_FIELDS, rejected_path)


def read_csv_statements(
    spark: SparkSession,
    location: str,
    rejected_path: str | None = None,
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Read the trade fields of every ``.csv`` statement using the MT5 layout."""
    files = find_files(spark, location, [".csv"], reading)
    return _read_rows(files, STATEMENT_FIELDS, rejected_path)
