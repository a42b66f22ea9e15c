"""Streaming ingestion that screens each new statement in a landing folder for scalping."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators.scalping import build_scalping_report
from deskwatch.plans.screening import screen_files
from deskwatch.scratch import scratch_scope, staged
from deskwatch.session import run_concurrently
from deskwatch.settings import FileReading, ScalpingRules
from deskwatch.sinks.reports import read_stored
from deskwatch.sources.files import (
    ARCHIVE_SCHEMA,
    FileSet,
    load_archive_files,
    is_archive,
)
from deskwatch.sources.folders import (
    LISTING_SCHEMA,
    resolve_folder,
    list_file_names,
    with_file_sizes,
)
from deskwatch.streaming.runtime import LiveTable, TriggerOptions, append_batch

_FINDINGS_SCHEMA = """
    statement_id string, symbol string, layout string, total_trades bigint, short_trades_2m bigint,
    total_profit decimal(28,2), trades_2m_profit decimal(28,2), has_1m_big_win boolean
"""


def _register_new_files(
    spark: SparkSession, folder: str, arrivals: str, per_part: int | None
) -> None:
    """Append the names and sizes of newly discovered files to the stream's source table."""
    registered_files = read_stored(spark, arrivals, LISTING_SCHEMA)
    unregistered_files = list_file_names(spark, folder).join(
        registered_files, "file_name", "left_anti"
    )
    with staged(with_file_sizes(unregistered_files, folder)) as new_files:
        mode = "ignore" if new_files.isEmpty() else "append"
        writer = new_files.hint("rebalance").write.option(
            "maxRecordsPerFile", per_part or 0
        )
        writer.parquet(arrivals, mode)


def statement_intake_stream(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    rules: ScalpingRules = ScalpingRules(),
    pace: TriggerOptions = TriggerOptions(),
    reading: FileReading = FileReading(),
) -> LiveTable:
    """Screen each statement once as it arrives in a folder or in an archive's new part files.

    Flagged symbols are written to ``statement_findings``. Rejected files are copied, with the
    rejection reason, to ``intake_quarantine.parquet``, and the contents of large ones to
    ``intake_quarantine_blocks.parquet``. Files must be added atomically, for example by a move.
    In an archive, each file must be a single row.

    New file names are registered in ``intake_arrivals``, and each micro-batch reads only its own
    files. Each poll lists the folder in a Spark task and fetches sizes only for new files.
    """
    findings_path = f"{output_dir}/statement_findings"
    quarantine_prefix = f"{output_dir}/intake_quarantine"
    read_findings = partial(read_stored, spark, findings_path, _FINDINGS_SCHEMA)

    @scratch_scope()
    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_archive(folder):
            files = load_archive_files(batch_df, reading)
        else:
            files = FileSet(batch_df, resolve_folder(spark, folder), reading)
        with screen_files(files, rules, keep_rejected=True) as result:
            report = build_scalping_report(result.trades, rules).withColumnRenamed(
                "platform", "layout"
            )
            outputs = {
                findings_path: report.filter("is_scalping"),
                f"{quarantine_prefix}.parquet": result.quarantine,
            }
            if files.has_large_files:
                outputs[f"{quarantine_prefix}_blocks.parquet"] = (
                    result.quarantine_blocks()
                )
            append_jobs = (
                partial(append_batch, df, path, batch_id)
                for path, df in outputs.items()
            )
            run_concurrently(batch_df.sparkSession, *append_jobs)

    if is_archive(folder):
        archive_stream = pace.reader(spark).schema(ARCHIVE_SCHEMA).parquet(folder)
        return LiveTable(
            pace.start(
                archive_stream.writeStream.foreachBatch(screen_batch), findings_path
            ),
            read_findings,
        )

    arrivals_path = f"{output_dir}/intake_arrivals"
    poll_folder = partial(
        _register_new_files, spark, folder, arrivals_path, pace.files_per_batch
    )
    poll_folder()
    arrivals_trigger = TriggerOptions(files_per_batch=pace.files_per_batch and 1)
    arrivals_stream = (
        arrivals_trigger.reader(spark).schema(LISTING_SCHEMA).parquet(arrivals_path)
    )
    query = pace.start(
        arrivals_stream.writeStream.foreachBatch(screen_batch), findings_path
    )
    return LiveTable(query, read_findings, pace.repeat(spark, poll_folder, query))
