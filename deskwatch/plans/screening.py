"""Extract closed trades from statement files for the screening jobs.

The task that reads a file or file block also parses its rows and locates its end marker. Only
buy and sell trades are stored, and neither markup nor trades are shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.statement_trades import (
    prepare_extracted_trades,
    propagate_marker_indices,
    extract_block_trades,
)
from deskwatch.scratch import staged
from deskwatch.settings import ScalpingRules
from deskwatch.sources.files import FileSet
from deskwatch.sources.statements import parse_record, read_statement_blocks

_STATUS_COLUMNS = ("status", "missing_columns")


@dataclass(frozen=True)
class ScreeningResult:
    """Parse results for ``files``: one metadata row per file in ``heads``, plus the ``trades``."""

    files: FileSet
    heads: DataFrame
    trades: DataFrame

    @property
    def statuses(self) -> DataFrame:
        """The layout and parse status of each file."""
        return self.heads.select(
            "file_name", F.col("platform").alias("layout"), *_STATUS_COLUMNS
        )

    @property
    def quarantine(self) -> DataFrame:
        """Rejected files with rejection reasons and raw content, as an archive for reprocessing."""
        return self.heads.filter(F.col("status") != "ok").select(
            "file_name", *_STATUS_COLUMNS, "content"
        )

    def quarantine_blocks(self) -> DataFrame:
        """Return the raw content of rejected files too large to inline in ``quarantine``."""
        large_rejected_files = self.heads.filter(
            (F.col("status") != "ok") & self.files.is_large()
        )
        return self.files.contents(large_rejected_files.select("file_name", "length"))


def parse_statement_files(
    files: FileSet, rules: ScalpingRules, keep_rejected: bool = False
) -> DataFrame:
    """Apply ``extract_block_trades`` to all files. This is the only stage that processes markup."""
    return extract_block_trades(
        read_statement_blocks(files, keep_rejected), parse_record, rules
    ).drop("places")


@contextmanager
def screen_files(
    files: FileSet, rules: ScalpingRules, keep_rejected: bool = False
) -> Iterator[ScreeningResult]:
    """Parse statements once and stage the result for reuse within the ``with`` block.

    The raw content of rejected files is available for quarantine only if ``keep_rejected`` is set.
    """
    with staged(parse_statement_files(files, rules, keep_rejected)) as staged_rows:
        rows = staged_rows.withColumnRenamed("file_name", "statement_id")
        if files.has_large_files:
            large_file_rows = propagate_marker_indices(rows.filter(files.is_large()))
            rows = rows.filter(~files.is_large()).unionByName(large_file_rows)
        trades = prepare_extracted_trades(
            rows.drop("length", "is_head", "content", *_STATUS_COLUMNS), rules
        )
        yield ScreeningResult(files, staged_rows.filter("is_head"), trades)
