"""Streaming job that upserts workbooks from incoming email into a snapshot table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskwatch.operators import mail
from deskwatch.scratch import scratch_scope, staged
from deskwatch.settings import SNAPSHOT_SENDER, SNAPSHOT_SUBJECT
from deskwatch.sinks.reports import read_stored
from deskwatch.sinks.upsert import upsert
from deskwatch.sources.files import find_files_by_name
from deskwatch.sources.snapshots import parse_snapshots
from deskwatch.streaming.runtime import LiveTable, TriggerOptions, read_parquet_stream

_DELIVERY_SCHEMA = "mailbox string, received_date date, message_id bigint"
_SNAPSHOT_SCHEMA = f"""
    {_DELIVERY_SCHEMA}, sid string, login bigint, account_group string, volume_lots decimal(18,4),
    net_profit decimal(18,2), has_data boolean
"""
_STATUS_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, file_name string, status string, missing_columns string"
)


def _table(output_dir: str) -> str:
    return f"{output_dir}/mail_snapshots"


def _keep_latest_mail_rows(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Keep the latest email's rows per mailbox and date. Each window holds at most two sheets."""
    combined = stored.withColumn("_stored", F.lit(True)).unionByName(
        arrived.withColumn("_stored", F.lit(False))
    )
    sort_key = F.struct(mail.recency_sort_key().alias("recency"), "_stored")
    is_latest = sort_key == F.max(sort_key).over(
        Window.partitionBy(*mail.MAILBOX_DATE_KEY)
    )
    return (
        combined.withColumn("_wins", is_latest).filter("_wins").drop("_stored", "_wins")
    )


def read_mail_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the snapshot rows loaded by ``mail_snapshot_stream``."""
    return (
        read_stored(spark, _table(output_dir), _SNAPSHOT_SCHEMA)
        .filter("has_data")
        .drop("has_data")
    )


def read_rejected_workbooks(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each mailbox and date whose latest email has no valid workbook, with the reason."""
    return read_stored(spark, _table(output_dir), _STATUS_SCHEMA).filter(
        F.col("status") != "ok"
    )


def mail_snapshot_stream(
    spark: SparkSession,
    mail_dir: str,
    attachments: str,
    output_dir: str,
    sender: str = SNAPSHOT_SENDER,
    subject: str = SNAPSHOT_SUBJECT,
    pace: TriggerOptions = TriggerOptions(),
) -> LiveTable:
    """Upsert emailed workbooks into ``mail_snapshots``, keeping the latest per mailbox and date.

    ``attachments`` is a directory or archive. An email without a valid workbook is stored as a
    tombstone row with the rejection reason, which clears that mailbox and date and prevents an
    older email from repopulating it.
    """
    path = _table(output_dir)
    messages = read_parquet_stream(spark, mail_dir, "mail_messages", pace)

    @scratch_scope()
    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        with staged(
            mail.choose_snapshots(batch).drop("matching_mails")
        ) as latest_messages:
            files = find_files_by_name(latest_messages.select("file_path"), attachments)
            with staged(
                mail.join_parsed_snapshots(
                    latest_messages, parse_snapshots(files, ".xlsx")
                )
            ) as snapshots:
                upsert(snapshots, path, "received_date", _keep_latest_mail_rows)

    writer = mail.filter_messages(messages, subject, sender).writeStream.foreachBatch(
        upsert_batch
    )
    return LiveTable(
        pace.start(writer, path), lambda: read_mail_snapshots(spark, output_dir)
    )
