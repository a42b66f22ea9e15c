"""Helpers for building small test tables and data directories from Python rows."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskwatch.schemas import TABLE_SCHEMAS

SCHEMAS = {name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()} | {
    "statement_files": pa.schema(
        [("file_name", pa.string()), ("content", pa.binary())]
    ),
    "attachment_files": pa.schema(
        [("file_path", pa.string()), ("content", pa.binary())]
    ),
}


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_table_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's declared schema."""
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows as Parquet tables. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def load_rows(data_dir: str, name: str) -> list[dict]:
    """Load a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_files(data_dir: str, name: str) -> dict[str, bytes]:
    """Load an archive table from a data directory as a mapping of file name to content."""
    return dict(tuple(row.values()) for row in load_rows(data_dir, name))


def write_files(output_dir: Path, files: dict[str, bytes]) -> str:
    """Write files to a directory from a mapping of file name to content."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def make_trade(
    ticket: int, closed: str, hold: int = 30, profit: str = "1", **overrides
) -> dict:
    """Build a default ledger row for the tracked trading robot, recorded at its close time."""
    close_time = datetime.fromisoformat(closed)
    return {
        "ticket": ticket,
        "login": 1,
        "open_time": close_time - timedelta(seconds=hold),
        "cmd": 1,
        "symbol": "AAA",
        "lots": Decimal(1),
        "std_lots": Decimal(1),
        "open_price": Decimal(100),
        "close_time": close_time,
        "close_price": Decimal(101),
        "business_group": "North",
        "profit_usd": Decimal(profit),
        "comment": "期迹-1",
        "ticket_time": hold,
        "recorded_at": close_time,
    } | overrides
