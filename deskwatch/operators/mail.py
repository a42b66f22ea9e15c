"""Select the daily client snapshot from each desk's email and report missing deliveries.

Only a desk's latest matching message per day is used. If it has no usable attachment, there is
no fallback to an earlier message, because the latest one may have been sent to retract it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import count_or_zero
from deskwatch.functions.clock import DAY, seconds_interval

MAILBOX_DATE_KEY = ("mailbox", "received_date")


def filter_messages(
    messages: DataFrame,
    subject: str | None = None,
    sender: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Filter by subject substring, case-insensitive sender and received date, where given."""
    if subject:
        messages = messages.filter(F.col("subject").contains(subject))
    if sender:
        messages = messages.filter(F.lower("sender") == sender.lower())
    if day:
        received = F.col("received_time")
        midnight = F.lit(day).cast("timestamp_ntz")
        messages = messages.filter(
            (received >= midnight) & (received < midnight + seconds_interval(DAY))
        )
    return messages


def recency_sort_key() -> Column:
    """Return a sort key that is highest for the latest message, breaking ties by lowest id."""
    return F.struct("received_time", F.bitwise_not("message_id").alias("lower_id"))


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per mailbox and date, with the ``matching_mails`` count."""
    message = F.struct("message_id", "received_time", "attachments")
    return (
        messages.groupBy("mailbox", F.to_date("received_time").alias("received_date"))
        .agg(
            F.count("*").alias("matching_mails"),
            F.max_by(message, recency_sort_key()).alias("newest"),
        )
        .select(*MAILBOX_DATE_KEY, "matching_mails", "newest.*")
    )


def _with_first_attachment(newest: DataFrame, suffix: Column | str) -> DataFrame:
    matches = F.filter(
        "attachments", lambda attachment: attachment["file_name"].endswith(suffix)
    )
    other_cols = (name for name in newest.columns if name != "attachments")
    return newest.withColumn("attachment", F.get(matches, 0)).select(
        *other_cols, "attachment.*"
    )


def get_latest_attachments(messages: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Return the latest message's first matching attachment per mailbox, date and suffix."""
    return (
        get_latest_messages(messages)
        .withColumn("suffix", F.explode(F.lit(list(suffixes))))
        .transform(_with_first_attachment, F.col("suffix"))
        .filter(F.col("file_name").isNotNull())
        .select(
            *MAILBOX_DATE_KEY,
            "suffix",
            "message_id",
            "received_time",
            "file_name",
            "file_path",
        )
    )


def choose_snapshots(messages: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """Return ``get_latest_messages`` with the first matching file's name and path, or nulls."""
    return _with_first_attachment(get_latest_messages(messages), suffix)


def join_parsed_snapshots(selected_messages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Join the selected messages to their parsed attachments and derive each ``status``.

    ``parsed`` has ``file_name`` and ``status``, per file or per row. A message without a snapshot
    is ``no_attachment``, and one whose file was not saved is ``unreadable``.
    """
    has_file = F.col("file_path").isNotNull()
    parsed_by_path = parsed.withColumnRenamed("file_name", "file_path")
    status = F.when(F.col("file_name").isNull(), "no_attachment").otherwise(
        F.coalesce("status", F.lit("unreadable"))
    )
    # Messages without a file bypass the join to avoid skew on the null join key.
    return (
        selected_messages.filter(has_file)
        .join(parsed_by_path, "file_path", "left")
        .unionByName(selected_messages.filter(~has_file), allowMissingColumns=True)
        .withColumn("status", status)
    )


def build_mailbox_calendar(messages: DataFrame) -> DataFrame:
    """Build a date spine per mailbox from its first message to its last, including empty days."""
    day = F.to_date("received_time")
    return (
        messages.groupBy("mailbox")
        .agg(F.sequence(F.min(day), F.max(day)).alias("days"))
        .select("mailbox", F.explode("days").alias("received_date"))
    )


def reconcile_deliveries(expected: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the snapshot status per expected mailbox and date, or ``no_mail`` if none arrived.

    ``deliveries`` holds the selected messages with their workbook's ``status`` and ``row_count``.
    """
    return expected.join(deliveries, list(MAILBOX_DATE_KEY), "left").select(
        *MAILBOX_DATE_KEY,
        count_or_zero("matching_mails").alias("matching_mails"),
        "message_id",
        F.coalesce("status", F.lit("no_mail")).alias("status"),
        F.when(F.col("status") == "ok", F.col("row_count")).alias("row_count"),
    )
