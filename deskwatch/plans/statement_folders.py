"""Scalping detection jobs for a folder of exported account statements.

Unreadable files never fail a run. They are left in place and reported with a rejection reason.
A rerun overwrites all of the job's output tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.amounts import count_or_zero
from deskwatch.operators.profit_share import compute_profit_shares
from deskwatch.operators.scalping import (
    ReasonLabels,
    measure_symbols,
    order_scalping_report,
    select_platform_report,
    build_scalping_report,
    scalping_verdict,
)
from deskwatch.operators.statement_trades import select_big_win_evidence
from deskwatch.plans.screening import screen_files
from deskwatch.scratch import resolve_output_dir, staged
from deskwatch.settings import FileReading, ScalpingRules
from deskwatch.sinks.reports import write_report_table, write_report_tables
from deskwatch.sources.files import FileSet, find_files, rejected_files
from deskwatch.sources.folders import stored_name
from deskwatch.sources.statements import MT4, MT5, Layout


def _build_report_table(report: DataFrame, layout: Layout) -> dict[str, DataFrame]:
    platform = layout.platform
    return {
        f"{platform}_report": order_scalping_report(
            select_platform_report(report, platform)
        )
    }


def _write_platform_report(
    files: FileSet,
    output_path: str,
    layout: Layout,
    rules: ScalpingRules,
    labels: ReasonLabels | None,
) -> DataFrame:
    with screen_files(files, rules) as screening:
        tables = _build_report_table(
            build_scalping_report(screening.trades, rules, labels), layout
        ) | {
            f"{layout.platform}_big_wins": select_big_win_evidence(screening.trades),
            f"{layout.platform}_rejected_files": rejected_files(screening.statuses),
        }
        return write_report_tables(output_path, tables)[
            f"{layout.platform}_report"
        ].drop("report_rank")


def scalping_report_mt4(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    rules: ScalpingRules = ScalpingRules(),
    labels: ReasonLabels | None = None,
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Report the scalping verdict and reason for each MT4 statement and symbol.

    Writes ``mt4_report`` (most suspicious symbols first within each statement), ``mt4_big_wins``
    (supporting evidence), ``mt4_profit_share`` (chart data) and ``mt4_rejected_files``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    files = find_files(spark, folder, MT4.suffixes, reading)
    report = _write_platform_report(files, output_path, MT4, rules, labels)
    profit_shares = compute_profit_shares(
        report.withColumn("platform", F.lit(MT4.platform))
    )
    write_report_table(profit_shares, f"{output_path}/mt4_profit_share")
    return report


def scalping_report_mt5(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    rules: ScalpingRules = ScalpingRules(),
    labels: ReasonLabels | None = None,
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Report the scalping verdict and reason for each MT5 statement (HTML or CSV) and symbol.

    Writes ``mt5_report`` (most suspicious symbols first within each statement), ``mt5_big_wins``
    (supporting evidence) and ``mt5_rejected_files``.
    """
    files = find_files(spark, folder, MT5.suffixes, reading)
    return _write_platform_report(
        files, resolve_output_dir(spark, output_dir), MT5, rules, labels
    )


def statement_folder_screening(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    rules: ScalpingRules = ScalpingRules(),
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Screen a folder of mixed MT4 and MT5 statements and report the status of every file.

    Writes ``mt4_report``, ``mt5_report`` and ``file_status``. Returns ``file_status``, which
    includes trade and flagged symbol counts for each accepted file. Rejected files are copied to
    ``quarantine.parquet``; the contents of those larger than one block are stored in
    ``quarantine_blocks.parquet``. Both are archives that can be screened again.
    """
    output_path = resolve_output_dir(spark, output_dir)
    files = find_files(spark, folder, reading=reading)
    count_exprs = {
        "trades": F.sum("total_trades"),
        "symbols": F.count("*"),
        "flagged_symbols": F.count_if("is_scalping"),
    }
    with (
        screen_files(files, rules, keep_rejected=True) as screening,
        staged(build_scalping_report(screening.trades, rules)) as report,
    ):
        counts_by_file = report.groupBy(F.col("statement_id").alias("file_name")).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        statuses = screening.statuses.join(
            counts_by_file, "file_name", "left"
        ).withColumns(
            {
                name: F.when(F.col("status") == "ok", count_or_zero(name))
                for name in count_exprs
            }
        )
        tables = {
            "file_status": statuses,
            "quarantine.parquet": screening.quarantine,
            "quarantine_blocks.parquet": screening.quarantine_blocks(),
        }
        tables |= _build_report_table(report, MT4) | _build_report_table(report, MT5)
        return write_report_tables(output_path, tables)["file_status"]


def legacy_statement_import(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    rules: ScalpingRules = ScalpingRules(),
    reading: FileReading = FileReading(),
) -> DataFrame:
    """Import and screen old statements whose contents and file names may use legacy encodings.

    Each file is decoded with its declared encoding, falling back to ``reading.encoding``. File name
    encodings are unknown, so files are identified by ``stored_name``, which hex-escapes the percent
    sign and bytes above 127. Writes ``legacy_trades``, ``legacy_verdicts`` (all metrics and the
    reason) and ``legacy_rejected_files``. Returns the summary columns of the verdicts.
    """
    group_keys = ["stored_name", "encoding", "symbol"]

    def replace_with_stored_name(df: DataFrame, name_col: str) -> DataFrame:
        return df.select(stored_name(F.col(name_col)).alias("stored_name"), "*").drop(
            name_col
        )

    with screen_files(find_files(spark, folder, reading=reading), rules) as screening:
        trades = replace_with_stored_name(screening.trades, "statement_id")
        tables = {
            "legacy_trades": trades,
            "legacy_verdicts": scalping_verdict(
                measure_symbols(trades, group_keys), rules
            ),
            "legacy_rejected_files": replace_with_stored_name(
                rejected_files(screening.statuses), "file_name"
            ),
        }
        verdicts = write_report_tables(resolve_output_dir(spark, output_dir), tables)[
            "legacy_verdicts"
        ]
    return verdicts.select(*group_keys, "total_trades", "total_profit", "is_scalping")
