"""Load client snapshots from email attachments for the leaderboard reports."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.operators import mail
from deskwatch.scratch import staged
from deskwatch.sources.files import find_files_by_name
from deskwatch.sources.snapshots import parse_snapshots, summarize_snapshot_statuses
from deskwatch.sources.tables import table_path


@dataclass(frozen=True)
class MailedSnapshots:
    """The selected email per mailbox and date (``chosen``) and its attachment data (``parsed``)."""

    chosen: DataFrame
    parsed: DataFrame

    def rows(self) -> DataFrame:
        """Return the snapshot rows with their mailbox and date."""
        return mail.join_parsed_snapshots(self.chosen, self.parsed).filter("has_data")

    def missing(self, expected: DataFrame) -> DataFrame:
        """Return the expected mailbox and date pairs with no usable snapshot, and the reason."""
        deliveries = mail.join_parsed_snapshots(
            self.chosen, summarize_snapshot_statuses(self.parsed)
        )
        reconciled = mail.reconcile_deliveries(expected, deliveries)
        return reconciled.filter(F.col("status") != "ok").drop("row_count")


def resolve_attachment_dir(data_dir: str, attachment_dir: str | None) -> str:
    """Return ``attachment_dir``, defaulting to the attachment archive under ``data_dir``."""
    return attachment_dir or table_path(data_dir, "attachment_files")


@contextmanager
def load_snapshots(
    messages: DataFrame, location: str, suffix: str
) -> Iterator[MailedSnapshots]:
    """Select snapshot emails and parse only their attachments, staging them to avoid reparsing."""
    with staged(mail.choose_snapshots(messages, suffix)) as selected_messages:
        files = find_files_by_name(selected_messages.select("file_path"), location)
        with staged(parse_snapshots(files, suffix)) as parsed:
            yield MailedSnapshots(selected_messages, parsed)
